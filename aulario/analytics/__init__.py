"""Student, subject and enrollment reports that supplement the final dataset.

Each report pre-aggregates grades before joins and window functions. A window partition therefore has
one row per term or subject for a student, or per distinct score for a group, regardless of input size.
"""

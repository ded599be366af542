"""Structured Streaming jobs that incrementally update tables as records arrive.

Each job stores its tables and checkpoint in one folder. ``start`` runs the job on a streaming
DataFrame with any trigger, and ``read`` returns the current results.
Corrections can arrive months late, so no job drops rows with a watermark. Writes are idempotent, so
a batch replayed after a failure takes effect exactly once.
"""

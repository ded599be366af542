"""Core transformations: clean the three sources and consolidate them per student."""

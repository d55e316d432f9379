"""Batch operations on stored tables: loads, incremental models, maintenance and project runs."""

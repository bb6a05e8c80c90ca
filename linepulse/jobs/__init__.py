"""Batch jobs that write or update stored tables. Each is safe to rerun after a failure."""

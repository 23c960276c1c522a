"""Stored tables and the batch jobs that maintain them. All jobs are idempotent."""

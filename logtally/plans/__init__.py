"""Batch jobs that read stored tables, apply operators and publish the results."""

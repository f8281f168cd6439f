"""Batch jobs that read from and write to the given storage locations."""

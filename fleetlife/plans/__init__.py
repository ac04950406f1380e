"""Batch jobs that chain operators and write the results to storage."""

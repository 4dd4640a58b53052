"""Idempotent batch jobs that chain operators and write the results."""

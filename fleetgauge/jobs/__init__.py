"""Batch jobs that read input, transform it and write the result."""

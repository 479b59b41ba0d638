"""Batch jobs that connect analyses to their input and output locations."""

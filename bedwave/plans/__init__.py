"""Batch jobs that take settings and output targets, compose operators and write tables."""

"""Batch jobs that read and write files. Every job is safe to rerun after a failure."""

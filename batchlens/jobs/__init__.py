"""Batch jobs that read and write files or incrementally update a stored table.

Jobs never overwrite data: a job fails before processing if its output directory already exists.
"""

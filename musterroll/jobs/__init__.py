"""Batch jobs: read source files, apply transformations and commit the result to stored tables."""

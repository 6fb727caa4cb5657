"""Pipelines built from operators: the lazily evaluated study and the jobs that publish its results."""

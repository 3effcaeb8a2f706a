"""Batch jobs that build, publish, export and refresh the layers of a lake."""

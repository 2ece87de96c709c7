"""Batch jobs that build and refresh the data lake and warehouse layers."""

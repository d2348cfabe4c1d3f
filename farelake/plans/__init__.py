"""Batch jobs that build and maintain the data lake, each from a source to a target directory."""

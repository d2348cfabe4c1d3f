"""Readers and writers for the landing directory, lake layers, CSV files and scratch space."""

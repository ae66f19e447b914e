"""Readers and writers for input tables, CSV files and stored results."""

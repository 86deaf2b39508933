"""Readers and writers for input tables, CSV files, uploads and stored results."""

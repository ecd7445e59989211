"""Readers and writers for input folders, source CSV files and stored tables."""

"""Readers and writers for typed tables, raw text files, reports and versioned tables."""

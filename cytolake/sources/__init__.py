"""Readers and writers for study tables, input files, stored datasets and CSV exports."""

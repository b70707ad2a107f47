"""Readers and writers for landing files, tables, the warehouse and CSV exports."""

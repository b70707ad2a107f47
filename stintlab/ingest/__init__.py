"""Timing feed ingestion and warehouse table maintenance."""

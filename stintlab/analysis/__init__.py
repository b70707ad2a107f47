"""Lap, stint and result analyses, implemented as DataFrame transformations."""

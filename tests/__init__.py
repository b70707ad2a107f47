"""Tests for the stintlab library."""

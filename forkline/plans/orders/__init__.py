"""Casting and publishing the daily order extracts."""

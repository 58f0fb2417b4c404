"""Readers for tables, JSON Lines files and SQL templates, and access to shared storage."""

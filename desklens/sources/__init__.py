"""Readers for tables and raw files, and writers for tables and reports."""

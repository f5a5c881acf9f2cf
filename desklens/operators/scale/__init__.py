"""Skew-resistant joins, row numbering, ordered windows and medians."""

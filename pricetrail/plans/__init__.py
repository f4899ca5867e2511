"""Skew-resistant joins, windows and searches that spread hot keys across multiple tasks."""

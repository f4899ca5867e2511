"""Retail price monitoring on Spark: collect listings, track price history and find deals."""

__version__ = "0.1.0"

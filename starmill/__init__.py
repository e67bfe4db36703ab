"""Starmill: an audited star-schema order warehouse, built from messy extracts with PySpark."""

__version__ = "0.1.0"

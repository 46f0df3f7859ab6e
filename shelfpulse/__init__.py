"""Catalog and price-history analytics for online shops, on PySpark."""

__version__ = "0.1.0"

"""Shared column expressions for time, money, identifiers, text and JSON."""

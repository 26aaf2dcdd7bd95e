"""Shared column expressions, implemented using only Spark built-in functions."""

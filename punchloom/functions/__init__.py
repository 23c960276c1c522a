"""Spark SQL expression builders shared by all operators."""

"""Reusable DataFrame transformations for building reports and analyses."""

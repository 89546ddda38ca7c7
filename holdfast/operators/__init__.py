"""Reusable DataFrame transformations. Column names are passed as arguments, so none is tied to a specific table."""

"""Auditing, validating and cleaning the raw customer table."""

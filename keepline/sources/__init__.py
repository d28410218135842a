"""Readers and writers for input tables, the data lake and the warehouse."""

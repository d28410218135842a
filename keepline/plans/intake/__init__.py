"""Ingestion of downloaded CSV files into the bronze and silver layers and the warehouse."""

"""Structured Streaming jobs.

``streams`` starts each query on any streaming DataFrame. ``jobs`` runs them over stored tables
using ``replay``. The queries use no watermarks, so late-arriving rows are never dropped.
"""

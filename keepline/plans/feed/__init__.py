"""Batch jobs that process the customer update feed."""

"""Evaluation of model runs from their logged scores."""

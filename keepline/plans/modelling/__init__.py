"""Training, comparing and serving churn models."""

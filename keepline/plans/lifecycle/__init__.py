"""Analysis of customer behaviour over time and churn warning lead times."""

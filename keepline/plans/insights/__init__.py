"""Model-free analysis of churn drivers."""

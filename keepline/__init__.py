"""Customer-retention analytics on Spark, from raw CSV extracts to churn predictions."""

__version__ = "0.1.0"

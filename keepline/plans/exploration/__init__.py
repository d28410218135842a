"""Distribution and outlier analysis of the cleaned customer data."""

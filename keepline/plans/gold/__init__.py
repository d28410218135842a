"""Customer records enriched with predictions, for the dashboard and the retention team."""

"""Feature engineering, class rebalancing and Spark ML models. Training and scoring run entirely on the cluster."""

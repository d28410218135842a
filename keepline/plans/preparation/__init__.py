"""Training data preparation: train/test splitting, class balancing and feature encoding."""

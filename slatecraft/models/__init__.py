"""Click model training, persistence, pair scoring and recommendation."""

"""Build training and validation datasets from the raw logs."""

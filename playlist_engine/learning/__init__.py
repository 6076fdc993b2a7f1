"""Models trained on the catalog. Those with ground truth report metrics on held-out data."""

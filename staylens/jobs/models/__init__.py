"""Jobs that train models and evaluate them on held-out data."""

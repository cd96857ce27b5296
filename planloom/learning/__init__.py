"""Models trained on lineage data. Predictions are deterministic for a given input."""

"""Statistical models trained on or applied to data lake tables."""

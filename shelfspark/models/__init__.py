"""Models that are trained on data up to a cutoff date, published, and loaded for scoring."""

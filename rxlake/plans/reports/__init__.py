"""Cost, volume and cross-feed comparison reports."""

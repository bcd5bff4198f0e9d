"""Model preparation, boosted-tree training with early stopping, metrics and scoring."""

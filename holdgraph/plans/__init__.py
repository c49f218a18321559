"""Query plan utilities for long, large-scale jobs: checkpoints, skew joins and sliced windows."""

"""Statistical models trained on purchases: prediction, segmentation, scoring and matching."""

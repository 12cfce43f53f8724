"""Topic analysis and outlier detection for articles."""

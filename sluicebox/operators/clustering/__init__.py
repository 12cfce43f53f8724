"""K-means, Ward and spectral clustering, and cluster evaluation metrics."""

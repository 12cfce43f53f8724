"""Cluster quality metrics for labelled embeddings."""

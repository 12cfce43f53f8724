"""Exact Jaccard similarity self-join on word shingles, based on partitioning the shingle universe."""

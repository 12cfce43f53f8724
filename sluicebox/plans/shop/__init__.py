"""Market basket analysis jobs and queries."""

"""Movie recommendation jobs and queries."""

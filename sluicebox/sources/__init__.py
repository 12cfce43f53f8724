"""Table I/O: declared schemas, CSV ingestion and resumable pipeline stages."""

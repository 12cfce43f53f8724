"""Nearest-neighbour search: exact for binary codes, approximate for dense vectors."""

"""Bit-packed binary storage for token ids, with random access."""

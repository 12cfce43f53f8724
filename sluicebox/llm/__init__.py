"""Corpus preprocessing for language model training: filtering, deduplication, search, mixing and tokenization.

The rest of the library does not depend on this package. See README.md in this folder.
"""

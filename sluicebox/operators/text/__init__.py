"""Tokenization, vocabularies and weighted bag-of-words features for tables of `doc_id` and `text`."""

"""Deduplicate substrings using suffix arrays and longest previous factors."""

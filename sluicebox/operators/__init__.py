"""Operators take DataFrames and return DataFrames or fitted models; they do not depend on input paths."""

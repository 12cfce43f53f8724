"""Jobs and queries, organized as one package per domain.

`job` contains the entry point that writes a domain's outputs to a directory. `queries` contains functions
that take a SparkSession and a directory of input tables and return one DataFrame each. `sql` contains
DuckDB SQL equivalents of the exact queries, which the tests use as a reference.
"""

"""Helpers for column names derived from data, such as headers, categories and genres."""

from __future__ import annotations

import re
from collections.abc import Iterable


def to_snake_case(name: str) -> str:
    """Lowercase `name` and replace each run of spaces and commas with one underscore."""
    return re.sub("[ ,]+", "_", name).lower()


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate names. Names are compared case-insensitively, as in Spark."""
    names = list(names)
    reserved = {name.lower() for name in names}
    assigned: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in assigned or (
            suffix > 1 and candidate.lower() in reserved
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        assigned[candidate.lower()] = candidate
    return list(assigned.values())

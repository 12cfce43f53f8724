"""Checkpointed pipeline stages that let an interrupted job resume."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluicebox.sources.tables import (
    is_table_complete,
    read_stored_table,
    read_manifest_details,
    write_table,
)


class StageRunner:
    """Run a sequence of dependent stages, storing each one's output as a table in `folder`.

    A stored stage is reused if it is complete, has the same settings and was built from the current
    version of its upstream stage. With `rebuild`, every stage is recomputed and overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str, rebuild: bool):
        self._spark = spark
        self._folder = folder
        self._rebuild = rebuild
        self._upstream: str | None = None
        self.actions: dict[str, str] = {}

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        settings: Mapping | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Build or reuse the next stage's table, recording 'built' or 'reused' in `actions[name]`."""
        path = f"{self._folder}/{name}"
        cache_key = json.dumps([self._upstream, settings], sort_keys=True, default=str)
        may_reuse = not self._rebuild and is_table_complete(self._spark, path)
        details = read_manifest_details(self._spark, path) if may_reuse else {}
        if details.get("origin") == cache_key:
            table = read_stored_table(self._spark, path)
            action = "reused"
        else:
            details = {"origin": cache_key, "version": uuid.uuid4().hex}
            table = write_table(build(), path, partition_by, details)
            action = "built"
        self._upstream = details["version"]
        self.actions[name] = action
        return table

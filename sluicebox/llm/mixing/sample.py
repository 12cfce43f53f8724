"""Sample a document mix in which every source closely matches its target size.

If a source's target is 2.4 times its size, each document is included twice, and a third time with
probability 0.4. The fractional part is sampled with the cube method, balanced on the source's word and
document counts. To scale to any size, each source is hash-partitioned into blocks. Each block decides all
but a few of its units, and the rest are repartitioned into fewer blocks until a single block remains to
run the landing phase.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluicebox.functions.arrays import column, find_run_starts
from sluicebox.functions.naming import quoted
from sluicebox.llm.mixing import cube
from sluicebox.llm.mixing.targets import WeightFunction, add_source_targets
from sluicebox.llm.tasks import map_groups
from sluicebox.operators.blocks import ColumnBatches
from sluicebox.operators.joins import lookup_join
from sluicebox.storage import materialize

# Approximate number of units per block, and the maximum number of undecided units it passes to the next round.
BLOCK_UNITS = 4096
OPEN_UNITS = 64

_UNIT_SCHEMA = (
    "doc_id BIGINT, source STRING, size BIGINT, n_rows BIGINT, source_size BIGINT, target DOUBLE, "
    "certain BIGINT, blocks BIGINT, chance DOUBLE"
)


def word_count(text: str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


@dataclass(frozen=True)
class TrainingMix:
    """A mix sized at `share` times the corpus word count, with at most `max_repeats` copies of any document.

    The input needs `doc_id`, `text` and `source` columns. A null source is treated as a separate source,
    null or empty text has size 0, and a source with no words contributes no rows. Rows with the same id
    (null-safe), source and size form one sampling unit and get the same number of copies. Empty input
    produces an empty mix. The sample depends only on the rows and the seed, not on row order or partitioning.
    """

    weighting: WeightFunction
    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `source`, `size`, `source_size`, the source's `target` and `copies` for each input row."""
        rows = self._draw(documents).withColumn(
            "row", F.expr("explode(sequence(1, n_rows))")
        )
        return rows.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows with all input columns, each repeated once per sampled copy."""
        sampled = (
            self._draw(documents)
            .filter("copies > 0")
            .selectExpr("struct(doc_id, source, size) AS unit", "copies")
        )
        row_struct = F.struct(*map(quoted, documents.columns))
        rows = documents.select(
            F.struct(*_unit_columns()).alias("unit"), row_struct.alias("document")
        )
        repeated = lookup_join(rows, sampled, "unit").selectExpr(
            "document", "explode(sequence(1, copies))"
        )
        return repeated.select("document.*")

    def _draw(self, documents: DataFrame) -> DataFrame:
        units = self._expected_copies(documents)
        decided_dfs = []
        while True:
            block_index = F.pmod(
                F.xxhash64("doc_id", "size", "blocks"), F.col("blocks")
            )
            keyed = units.withColumn(
                "block", F.xxhash64(F.lit(self.seed), "source", "blocks", block_index)
            )
            updated = materialize(
                map_groups(
                    keyed,
                    "block",
                    partial(_run_block_flight_phase, left=OPEN_UNITS),
                    _UNIT_SCHEMA,
                )
            )
            decided_dfs.append(updated.filter("chance IN (0, 1)"))
            units = updated.filter("chance NOT IN (0, 1)")
            if units.isEmpty():
                return reduce(DataFrame.union, decided_dfs).withColumn(
                    "copies", F.expr("certain + bigint(chance)")
                )
            units = units.withColumn(
                "blocks", F.ceil(F.col("blocks") * OPEN_UNITS / BLOCK_UNITS)
            )

    def _expected_copies(self, documents: DataFrame) -> DataFrame:
        units = materialize(
            documents.groupBy(*_unit_columns()).agg(F.count("*").alias("n_rows"))
        )
        agg_exprs = (
            F.expr("sum(size * n_rows) AS source_size"),
            F.expr(f"ceil(count(*) / {BLOCK_UNITS}) AS blocks"),
        )
        sources = self.weighting(materialize(units.groupBy("source").agg(*agg_exprs)))
        # Wrap the source in a struct to make the join key null-safe.
        join_key = F.struct("source")
        targets = (
            add_source_targets(sources, self.share, self.max_repeats)
            .withColumn("origin", join_key)
            .drop("source")
        )
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        sampling_cols = (
            F.floor(rate).alias("certain"),
            "blocks",
            (rate % 1).alias("chance"),
        )
        units_with_targets = lookup_join(
            units.withColumn("origin", join_key), targets, "origin"
        )
        return units_with_targets.select(
            *units.columns, "source_size", "target", *sampling_cols
        )


def _unit_columns() -> list[Column]:
    return [
        F.expr("bigint(doc_id) AS doc_id"),
        F.expr("string(source) AS source"),
        word_count("text").alias("size"),
    ]


def _run_block_flight_phase(rows: pa.RecordBatch, left: int) -> ColumnBatches:
    rows = rows.sort_by(
        [("block", "ascending"), ("size", "descending"), ("doc_id", "ascending")]
    )
    block_ids = column(rows, "block")
    is_final_round = column(rows, "blocks") == 1
    probs = column(rows, "chance").copy()
    balancing_vars = (
        np.column_stack([column(rows, "size"), np.ones(len(rows))])
        * column(rows, "n_rows")[:, None]
    )
    starts = find_run_starts(block_ids)
    for block_slice in map(slice, starts, np.append(starts[1:], len(rows))):
        rng = np.random.default_rng(block_ids[block_slice.start].astype(np.uint64))
        probs[block_slice] = cube.run_flight_phase(
            probs[block_slice], balancing_vars[block_slice], left, rng
        )
        if is_final_round[block_slice.start]:
            probs[block_slice] = cube.finalize_sample(
                probs[block_slice], balancing_vars[block_slice], rng
            )
    yield [*rows.drop_columns(["chance", "block"]).columns, probs]

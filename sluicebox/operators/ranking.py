"""Top-N selection and row numbering that never sort a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluicebox.operators.joins import lookup_join
from sluicebox.storage import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above them.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1 in `rank_col`.

    Spark limits each group to `count` rows per partition before the shuffle, so large groups
    do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {count:d}")


def top_n_rows(
    df: DataFrame, order_by: SortOrder, count: int, rank_col: str
) -> DataFrame:
    """Return the top `count` rows overall, numbered from 1 in `rank_col`. Intended for small reports."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 in `order_by` order, restarting for each group of the non-null `within` columns.

    Rows are range-partitioned, numbered per partition and offset by the row count of the preceding
    partitions, so a large group can span many partitions. `order_by` must not produce ties.
    """
    sort_cols = [*within, *order_by]
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id_sql = f"CAST(shiftright({output_col}, {_ROW_BITS}) AS INT)"
    partition_sizes = dict(
        indexed_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    numbered_df = indexed_df.withColumn(
        output_col,
        F.expr(
            f"array({offsets_sql})[{partition_id_sql}] + {output_col} % {1 << _ROW_BITS}"
        ),
    )
    if not within:
        return numbered_df
    group_starts = numbered_df.groupBy(*within).agg(F.min(output_col).alias("_start"))
    return (
        lookup_join(numbered_df, group_starts, within)
        .withColumn(output_col, F.expr(f"{output_col} - _start + 1"))
        .drop("_start")
    )

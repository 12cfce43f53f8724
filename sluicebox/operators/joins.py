"""Joins and aggregations that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sluicebox.functions.naming import quoted
from sluicebox.storage import is_plain_scan, materialize

# Broadcast threshold, applied to the in-memory size. Compressed size on disk is not a reliable estimate.
BROADCAST_BYTES = 32 << 20


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `fact_df`, whose join keys may be skewed, to `lookup_df`, which has one row per key.

    The lookup table is measured and broadcast if it is small. Otherwise it is sort-merge joined from
    its materialized rows, which lets adaptive query execution split a hot key across tasks. Either
    way `fact_df` is computed once. `how` is inner, left, left_semi or left_anti.
    """
    lookup_df, size_bytes = _materialize_with_size(lookup_df)
    keys = [keys] if isinstance(keys, str) else list(keys)
    return fact_df.join(
        lookup_df.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge"),
        keys,
        how,
    )


def _materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` unless it is a plain scan, and return it with its decoded size in bytes."""
    row_size_sql = " + ".join(
        _decoded_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    total_size = F.expr(f"coalesce(sum({row_size_sql}), 0) AS size")
    if is_plain_scan(df):
        return df, df.agg(total_size).collect()[0].size
    observation = Observation()
    return materialize(df.observe(observation, total_size)), observation.get["size"]


def _decoded_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for a value's size in bytes: an 8-byte slot plus any variable-length payload."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType):
        payload_size = f"aggregate({expr}, 0L, (total, item) -> total + {_decoded_size_sql('item', data_type.elementType)})"
    elif isinstance(data_type, StructType):
        payload_size = " + ".join(
            _decoded_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        payload_size = _decoded_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    else:
        return "8L"
    return f"(8L + coalesce({payload_size}, 0))"


def sum_by(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their names."""
    return frame.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in frame.columns if name not in keys)
    )


def fill_template(template_df: DataFrame, values_df: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns of `template_df` with those of the matching row in `values_df`, joining on `key`.

    No rows or columns are added or removed. Unmatched rows keep their original values.
    """
    update_cols = [
        name
        for name in template_df.columns
        if name != key and name in values_df.columns
    ]
    joined_df = template_df.join(
        values_df.select(key, F.struct(*update_cols).alias("_new")), key, "left"
    )
    new_values = F.col("_new")
    updates = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in update_cols
    }
    return joined_df.withColumns(updates).select(template_df.columns)

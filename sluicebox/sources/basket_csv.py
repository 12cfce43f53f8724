"""Read and write baskets as CSV, with each item set in one field as a Python set literal: {'Jam', 'Tea'}."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox.sources.csv_files import (
    CORRUPT_RECORD_COLUMN,
    LoadResult,
    load_records,
    read_csv,
    write_csv,
)
from sluicebox.sources.tables import table_path

_FILE_SCHEMA = "order_id BIGINT, items STRING"

# Line breaks are escaped too, so each basket stays on one line and the files are splittable.
_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}

# An item is a single- or double-quoted string or an unquoted number. Possessive quantifiers prevent backtracking.
_ITEM_PATTERN = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?:\.\d++)?+)"""
_ITEM_SET_PATTERN = rf"(?s)\A\{{{_ITEM_PATTERN}(?:, *+{_ITEM_PATTERN})*+\}}\z"
_HEX_ESCAPE_PATTERN = r"(?<!\\)((?:\\\\)*+)\\x"
_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def format_item_set(items: Column) -> Column:
    """Serialize a non-empty string array as a set literal."""

    def escape_item(item: Column) -> Column:
        for character, escape_sequence in _ESCAPES.items():
            item = F.replace(item, F.lit(character), F.lit(escape_sequence))
        return item

    return F.concat(
        F.lit("{'"), F.array_join(F.transform(items, escape_item), "', '"), F.lit("'}")
    )


def parse_item_set(text: Column) -> Column:
    """Parse a set literal into a sorted array of distinct strings (numbers included), or null if malformed."""
    inner = text.substr(F.lit(2), F.length(text) - 2)
    inner = F.when(
        text.contains("\\x"), F.regexp_replace(inner, _HEX_ESCAPE_PATTERN, r"$1\\u00")
    ).otherwise(inner)
    items = F.from_json(
        F.concat(F.lit("["), inner, F.lit("]")), "ARRAY<STRING>", _LENIENT_JSON_OPTIONS
    )
    return F.when(text.rlike(_ITEM_SET_PATTERN), F.sort_array(F.array_distinct(items)))


def write_baskets(baskets: DataFrame, path: str) -> None:
    write_csv(
        baskets.select("order_id", format_item_set(F.col("items")).alias("items")), path
    )


def load_baskets(spark: SparkSession, path: str, folder: str) -> LoadResult:
    """Load basket CSV files into the `baskets` table in `folder`; corrupt records go to `baskets_rejects`."""
    raw_df = read_csv(spark, path, StructType.fromDDL(_FILE_SCHEMA), multi_line=False)
    parsed_df = raw_df.withColumn("parsed", parse_item_set(F.col("items")))
    corrupt_record_expr = "IF(order_id IS NULL OR parsed IS NULL, concat_ws(',', string(order_id), items), NULL)"
    flagged_df = parsed_df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.expr(f"coalesce({CORRUPT_RECORD_COLUMN}, {corrupt_record_expr})"),
    )
    return load_records(
        flagged_df,
        lambda valid_df: valid_df.selectExpr("order_id", "parsed AS items"),
        table_path(folder, "baskets"),
        table_path(folder, "baskets_rejects"),
    )

"""CSV layouts of the input tables, and ingestion of those files into typed tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluicebox.functions.naming import quoted, to_snake_case
from sluicebox.operators.ranking import add_row_numbers
from sluicebox.session import run_concurrently
from sluicebox.sources.csv_files import (
    HeaderMismatchError,
    LoadResult,
    load_records,
    read_csv,
    read_header,
    write_csv,
)
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.sources.tables import require_columns, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvLayout:
    """The CSV layout of a table. Timestamps are always whole seconds since the Unix epoch.

    `headers` maps column names to CSV headers where they differ. `row_number` names an optional key
    column; if the files omit it, records are numbered from 0 in file order. `ignored` lists
    headers that are allowed but not loaded.
    """

    headers: Mapping[str, str] = field(default_factory=dict)
    row_number: str | None = None
    ignored: Sequence[str] = ()

    def column_for(self, header: str) -> str:
        return next(
            (name for name, csv_header in self.headers.items() if csv_header == header),
            to_snake_case(header),
        )


_INCOME_LAYOUT = CsvLayout(
    headers={
        "record_id": "record id",
        "marital_status": "marital status",
        "ability_to_speak_english": "ability to speak english",
        "gave_birth_this_year": "gave birth this year",
    },
    row_number="record_id",
)

CSV_LAYOUTS = {
    "shop_orders": CsvLayout(),
    "order_products": CsvLayout(),
    "products": CsvLayout(),
    "aisles": CsvLayout(),
    "departments": CsvLayout(),
    "movie_ratings": CsvLayout(
        {"user_id": "userId", "movie_id": "movieId", "rated_at": "timestamp"}
    ),
    "movies": CsvLayout({"movie_id": "movieId"}),
    "target_users": CsvLayout(
        {"user_id": "userId"},
        ignored=[f"recommendation{rank}" for rank in range(1, 11)],
    ),
    "articles": CsvLayout(),
    "word_lists": CsvLayout(),
    "income_train": _INCOME_LAYOUT,
    "income_test": _INCOME_LAYOUT,
}


def export_csv(df: DataFrame, name: str, path: str) -> None:
    """Write `df` as CSV using the layout of table `name`."""
    select_exprs = []
    for column in df.schema.fields:
        expr = column.name
        if isinstance(column.dataType, TimestampType):
            expr = f"unix_seconds({expr})"
        select_exprs.append(
            f"{expr} AS {quoted(CSV_LAYOUTS[name].headers.get(column.name, column.name))}"
        )
    write_csv(df.selectExpr(*select_exprs), path)


def load_csv(
    spark: SparkSession,
    name: str,
    path: str,
    folder: str,
    one_line_records: bool = False,
) -> LoadResult:
    """Load the CSV files at `path` into the input table `name` in `folder`.

    Columns may appear in any order. A missing or unknown column raises an error. Records that do not
    match the schema go to the `<name>_rejects` table. A file with string columns is read by a single
    task, unless `one_line_records` is set to declare that no field contains a line break.
    """
    layout = CSV_LAYOUTS[name]
    table_schema = StructType.fromDDL(SCHEMAS[name])
    column_types = {column.name: column.dataType for column in table_schema.fields}
    timestamp_columns = [
        column
        for column, data_type in column_types.items()
        if isinstance(data_type, TimestampType)
    ]
    csv_types = {
        **column_types,
        **dict.fromkeys(timestamp_columns, LongType()),
        **dict.fromkeys(layout.ignored, StringType()),
    }

    headers = _validate_headers(
        read_header(spark, path), layout, table_schema.names, path
    )
    csv_schema = StructType(
        [StructField(header, csv_types[column]) for column, header in headers.items()]
    )
    records = read_csv(
        spark,
        path,
        csv_schema,
        multi_line=StringType() in column_types.values() and not one_line_records,
    )
    records = records.withColumnsRenamed(
        {header: column for column, header in headers.items()}
    )
    if layout.row_number and layout.row_number not in headers:
        records = _number_in_file_order(records, layout.row_number)

    def conform_to_schema(valid_df: DataFrame) -> DataFrame:
        return valid_df.withColumns(
            {column: F.timestamp_seconds(column) for column in timestamp_columns}
        ).select(table_schema.names)

    result = load_records(
        records,
        conform_to_schema,
        table_path(folder, name),
        table_path(folder, f"{name}_rejects"),
    )
    if result.reject_count:
        log.warning(
            "%d records in %s do not fit the schema of %s",
            result.reject_count,
            path,
            name,
        )
    return result


def load_csv_tables(
    spark: SparkSession, paths: Mapping[str, str], folder: str
) -> dict[str, LoadResult]:
    """Load several tables concurrently; `paths` maps each table name to its CSV path."""
    results = run_concurrently(
        spark,
        [partial(load_csv, spark, name, path, folder) for name, path in paths.items()],
    )
    return dict(zip(paths, results))


def _validate_headers(
    file_headers: list[str], layout: CsvLayout, columns: list[str], path: str
) -> dict[str, str]:
    """Check for unknown, duplicate or missing columns and return a column-to-header mapping in file order."""
    headers = {layout.column_for(header): header for header in file_headers}
    unknown_headers = [
        header
        for column, header in headers.items()
        if column not in (*columns, *layout.ignored)
    ]
    if unknown_headers or len(headers) < len(file_headers):
        raise HeaderMismatchError(
            f"{path} has unknown or repeated columns: {unknown_headers or file_headers}"
        )
    require_columns(
        list(headers),
        [column for column in columns if column != layout.row_number],
        path,
    )
    return headers


def _number_in_file_order(records: DataFrame, name: str) -> DataFrame:
    # The IDs increase in record order within each file split.
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    numbered_df = add_row_numbers(
        records.withColumn("_place", position), ["file", "_place"], name
    )
    return numbered_df.withColumn(name, F.col(name) - 1).drop("_place")

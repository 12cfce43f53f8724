"""Read and write Parquet tables: job inputs, and outputs that later runs depend on."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sluicebox.functions.naming import quoted
from sluicebox.sources.schemas import SCHEMAS
from sluicebox.storage import StoragePath

# Written last as a commit marker, so a table without it is incomplete. Spark ignores underscore-prefixed files.
MANIFEST_FILE = "_table.json"


class IncompleteTableError(RuntimeError):
    """Raised when a stored table is missing or its write did not complete."""


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the input table `name` from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of settings or results whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def require_columns(
    columns: Sequence[str], required: Sequence[str], source: str
) -> None:
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the columns {missing}")


def require_stored_columns(
    spark: SparkSession, folder: str, name: str, required: Sequence[str]
) -> None:
    """Check the Parquet files for required columns, since a declared schema reads missing columns as null."""
    path = table_path(folder, name)
    require_columns(spark.read.parquet(path).columns, required, path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    details: Mapping | None = None,
) -> DataFrame:
    """Overwrite the table at `path`, mark it complete and return a DataFrame that reads it.

    `details` is small JSON metadata stored in the manifest and returned by `read_manifest_details`.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    manifest = {"schema": df.schema.jsonValue(), "details": details or {}}
    StoragePath(df.sparkSession, f"{path}/{MANIFEST_FILE}").publish_text(
        json.dumps(manifest)
    )
    return _read_parquet(df.sparkSession, path, df.schema)


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by `write_table`, raising `IncompleteTableError` if it is missing or incomplete."""
    return _read_parquet(
        spark, path, StructType.fromJson(_manifest(spark, path)["schema"])
    )


def read_manifest_details(spark: SparkSession, path: str) -> dict:
    return _manifest(spark, path)["details"]


def is_table_complete(spark: SparkSession, path: str) -> bool:
    return StoragePath(spark, f"{path}/{MANIFEST_FILE}").exists()


def _manifest(spark: SparkSession, path: str) -> dict:
    manifest_path = StoragePath(spark, f"{path}/{MANIFEST_FILE}")
    if not manifest_path.exists():
        raise IncompleteTableError(f"the table at {path} is missing or unfinished")
    return json.loads(manifest_path.read_text())


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Spark moves partition columns to the end; restore the schema's column order.
    return (
        spark.read.schema(schema).parquet(path).selectExpr(*map(quoted, schema.names))
    )

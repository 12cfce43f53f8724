"""Lossless CSV I/O: UTF-8, a header row, quotes escaped by doubling, and null as an unquoted empty field."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sluicebox.sources.tables import write_table

# Holds the raw text of a record that does not match the schema; null for valid records.
CORRUPT_RECORD_COLUMN = "unfit_record"

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # With the default value, the parser drops NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_HEADER_ERROR_MESSAGES = (
    "CSV header does not conform",
    "Number of column in CSV header",
)


class HeaderMismatchError(ValueError):
    """Raised when a CSV header does not match the declared schema."""


@dataclass(frozen=True)
class LoadResult:
    """The typed table and rejected records produced by a CSV load."""

    table: DataFrame
    rejects: DataFrame
    reject_count: int


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as CSV, overwriting the directory at `path`."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, lineSep="\n", partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one of the files at `path`."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool
) -> DataFrame:
    """Read the CSV files at `path` with `schema`, adding the `CORRUPT_RECORD_COLUMN` and `file` columns.

    With `multi_line`, each file is read by a single task; otherwise files are splittable.
    """
    reader = spark.read.schema(
        StructType([*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    )
    # The parser substitutes nullValue for unquoted empty fields. Use a unique sentinel, because the
    # default (an empty string) would turn quoted empty fields into null as well.
    records = reader.options(
        **_CSV_OPTIONS,
        multiLine=multi_line,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        nullValue=uuid.uuid4().hex,
    ).csv(path)
    return records.withColumn("file", F.col("_metadata.file_path"))


def load_records(
    records: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    rejects_path: str,
) -> LoadResult:
    """Write transformed valid records to `path`, and corrupt records with their source file to `rejects_path`.

    Corrupt records are counted during the first write, so clean input is parsed only once.
    """
    is_corrupt = F.col(CORRUPT_RECORD_COLUMN).isNotNull()
    observation = Observation()
    observed_df = records.observe(
        observation, F.count(CORRUPT_RECORD_COLUMN).alias("unfit")
    )
    with _translate_header_errors():
        table = write_table(transform(observed_df.filter(~is_corrupt)), path)
    reject_count = observation.get["unfit"]
    rejects = records.filter(is_corrupt) if reject_count else records.limit(0)
    return LoadResult(table, write_table(rejects, rejects_path), reject_count)


@contextmanager
def _translate_header_errors() -> Iterator[None]:
    """Re-raise header validation failures from Spark's read tasks as `HeaderMismatchError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        message = str(error)
        for prefix in _HEADER_ERROR_MESSAGES:
            if prefix in message:
                raise HeaderMismatchError(
                    message[message.index(prefix) :].split("\n\tat ")[0]
                ) from error
        raise

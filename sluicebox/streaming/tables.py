"""Plain Parquet tables with exactly-once updates per micro-batch.

Each table's directory contains only its current rows, so any tool can read it between batches.
Before modifying rows, a batch backs them up to the table `<name>_before`. A batch that is replayed after
a failure starts from that backup and writes the same result. At most these two versions exist at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluicebox.sources.tables import (
    is_table_complete,
    read_stored_table,
    create_small_table,
    read_manifest_details,
    write_table,
)
from sluicebox.storage import StoragePath, materialize

# Number of consecutive key values that share a bucket, so monotonically increasing IDs touch few buckets per batch.
BATCH_IDS_PER_RUN = 4_096


class SnapshotTable:
    """A table that each batch fully overwrites, such as running totals or a small report."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def read(self) -> DataFrame:
        return self._stored(self._schema)

    def rows_before(self, batch_id: int) -> DataFrame:
        """Return the table's contents from before this batch, backing them up on the first attempt."""
        return self._keep(batch_id, self.read())

    def replace(self, rows: DataFrame) -> DataFrame:
        return write_table(rows, self._path)

    def _stored(self, schema: str) -> DataFrame:
        empty_df = create_small_table(self._spark, [], schema)
        if not StoragePath(self._spark, self._path).exists():
            return empty_df
        return (
            self._spark.read.schema(schema).parquet(self._path).select(empty_df.columns)
        )

    def _keep(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Back up `rows` and return the backup, reusing one written by a previous attempt at this batch."""
        backup_path = f"{self._path}_before"
        if (
            is_table_complete(self._spark, backup_path)
            and read_manifest_details(self._spark, backup_path)["batch"] == batch_id
        ):
            return read_stored_table(self._spark, backup_path)
        return write_table(rows, backup_path, details={"batch": batch_id})

    def _replace_partitions(self, rows: DataFrame, partition_col: str) -> None:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(partition_col).parquet(self._path)


class AppendOnlyTable(SnapshotTable):
    """A table to which each batch appends one partition. Partitions from earlier batches are never rewritten."""

    def add(self, batch_id: int, rows: DataFrame) -> None:
        self._replace_partitions(rows.withColumn("batch", F.lit(batch_id)), "batch")


class BucketedMergeTable(SnapshotTable):
    """A table bucketed by the integer `key`, with rows combined by `merge_fn`. A batch rewrites only affected buckets.

    As with Spark's state store, the bucket count is fixed to the number of shuffle partitions at creation time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._key, self._merge = key, merge_fn

    def add(self, batch_id: int, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Merge a batch into the table. Return the materialized batch and the previous rows of the affected buckets."""
        batch_rows = materialize(rows)
        return batch_rows, self._rewrite(batch_id, batch_rows)[0]

    def revise(self, batch_id: int, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like `add`, but return all rows of the affected buckets before and after the merge."""
        return self._rewrite(batch_id, materialize(rows))

    def _rewrite(
        self, batch_id: int, batch_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        bucket = F.expr(
            f"int(pmod(xxhash64({self._key} DIV {BATCH_IDS_PER_RUN}), {self._bucket_count()}))"
        )
        is_affected = F.col("bucket").isin(
            [
                bucket_id
                for (bucket_id,) in batch_rows.select(bucket).distinct().collect()
            ]
        )

        def read_affected_buckets() -> DataFrame:
            return (
                self._stored(f"{self._schema}, bucket INT")
                .filter(is_affected)
                .drop("bucket")
            )

        before = self._keep(batch_id, read_affected_buckets())
        self._replace_partitions(
            self._merged(before.unionByName(batch_rows), bucket), "bucket"
        )
        return before, read_affected_buckets()

    def _merged(self, rows: DataFrame, bucket: Column) -> DataFrame:
        """Return the merged rows with a `bucket` column, rebalanced so that each task writes few buckets."""
        return (
            self._merge(rows).withColumn("bucket", bucket).hint("rebalance", "bucket")
        )

    def _bucket_count(self) -> int:
        metadata_file = StoragePath(self._spark, f"{self._path}/_buckets")
        if not metadata_file.exists():
            metadata_file.publish_text(
                self._spark.conf.get("spark.sql.shuffle.partitions")
            )
        return int(metadata_file.read_text())


class UniqueKeyTable(BucketedMergeTable):
    """A merge table with one row per key, both in storage and in each batch.

    `merge_fn` must repartition by `bucket` and preserve that column. Unique keys rule out hot keys,
    so a single shuffle serves both the merge and the write.
    """

    def _merged(self, rows: DataFrame, bucket: Column) -> DataFrame:
        return self._merge(rows.withColumn("bucket", bucket))

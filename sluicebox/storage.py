"""Shared cluster storage and materialization of intermediate tables.

Intermediate results are written as Parquet under `spark.checkpoint.dir`. Materializing a table truncates
its lineage, protects it against executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ScratchFolder]] = ContextVar("scoped_folders")


class StoragePath:
    """A file or directory on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"cannot create {self._path.toString()}")


class ScratchFolder(StoragePath):
    """A unique temporary directory in shared storage, deleted when its `scratch_scope` or the application exits.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.path = f"{get_shared_folder(spark)}/sluicebox-{purpose}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        _scoped_folders.get([]).append(self)

    def discard(self) -> None:
        """Delete this directory. Call only once nothing reads from it any more."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

    def store(self, frame: DataFrame) -> DataFrame:
        """Append `frame` to this directory as Parquet and return a DataFrame that reads it back."""
        frame.write.mode("append").parquet(self.path)
        return frame.sparkSession.read.schema(frame.schema).parquet(self.path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluicebox-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete intermediate tables created in this scope on exit. All results must be written elsewhere first."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def create_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Create an empty `ScratchFolder` and return its path."""
    return ScratchFolder(spark, purpose).path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` for persistent query output, or a new scratch directory if none is given."""
    return output_dir or create_scratch_path(spark, "output")


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once, write it to a scratch directory and return a DataFrame that reads the result."""
    return ScratchFolder(frame.sparkSession, "table").store(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` for repeated reads and unpersist it on exit. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def ensure_rereadable(frame: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache `frame` for multiple passes, but re-read plain scans, since a decoded file split can take gigabytes."""
    return nullcontext(frame) if is_plain_scan(frame) else cached(frame)


def is_plain_scan(frame: DataFrame) -> bool:
    """Return whether `frame` is a scan with only projections and filters, and therefore cheap to re-read."""
    plan = frame._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return plan.children().isEmpty()

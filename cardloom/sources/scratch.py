"""Scratch storage in the cluster's shared checkpoint directory.

Writing a table there truncates its lineage, so intermediate results survive executor loss.
"""

import logging
from itertools import count
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from cardloom.session import CHECKPOINT_SETTING, with_setting
from cardloom.sources import files
from cardloom.sources.sinks import write_parquet

_LOG = logging.getLogger(__name__)

# Makes Spark delete shuffle files when a query ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the SQL warehouse in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/cardloom-{purpose}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return ``folder`` if given, otherwise a new output path under the shared directory."""
    if folder is None:
        folder = _unique_folder_path(spark, "output")
        _LOG.info("saving to %s", folder)
    return folder


class ScratchSpace:
    """A temporary directory for intermediate tables.

    As a context manager, it is deleted on exit. Otherwise it is kept until the application ends,
    so lazily evaluated DataFrames can still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = _unique_folder_path(spark, "scratch")
        self._numbers = count()
        self._file_system, self._location = files.locate(spark, self._path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def save_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Materialize ``rows`` and return the result with ``row_count`` and the given metrics."""
        path = f"{self._path}/{next(self._numbers)}"
        with with_setting(self._spark, _SHUFFLE_CLEANUP, "true"):
            observed_metrics = write_parquet(rows, path, **metrics)
        return self._spark.read.schema(rows.schema).parquet(path), observed_metrics

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` by writing them to Parquet and reading them back."""
        return self.save_measured(rows)[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in scratch storage so they can be reused without recomputation."""
    return ScratchSpace(rows.sparkSession).save(rows)

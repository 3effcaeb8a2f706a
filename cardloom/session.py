"""Spark session setup and utilities."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A build exceeds the default codegen cache size of 100 classes, and loops reuse cached classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds its own classes, so all can share one class loader and its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI and tests.

    The library works with any session: results do not depend on its time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("cardloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    prepare_local_session(spark)
    return spark


def prepare_local_session(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory in local mode if none is configured."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardloom-"))


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Other threads see it, so it must not affect results."""
    if (previous_value := spark.conf.get(name)) == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_parallel_by_key(spark: SparkSession, keys: Iterable, action: Callable) -> dict:
    """Run one independent Spark action per key concurrently and return the results by key.

    Executors left idle by one action can run tasks from the others. Exceptions are raised only
    after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


def run_parallel(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions via ``run_parallel_by_key`` and return their results in argument order."""
    return list(
        run_parallel_by_key(
            spark, range(len(actions)), lambda index: actions[index]()
        ).values()
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], ddl: str
) -> DataFrame:
    """Create a small report DataFrame that can be collected without triggering a Spark job."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )

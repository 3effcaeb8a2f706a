"""Storage layout of the data lake's layers."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from cardloom.sources import files
from cardloom.sources.scratch import resolve_output_folder
from cardloom.sources.store import MissingTablesError, TableStore


@dataclass(frozen=True)
class Lake:
    """A folder on shared storage with one subfolder per layer.

    Stages share no other state, so each can run independently and a build can restart at any stage.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Self:
        """Return the lake at ``folder``, or by default an empty one in the shared checkpoint folder."""
        return cls(spark, resolve_output_folder(spark, folder))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def tables(self, layer: str) -> TableStore:
        """Return a store for the current state of a layer's Parquet tables."""
        return TableStore(self.spark, self.path(layer))

    def write_report(self, layer: str, report: dict) -> None:
        """Write a layer's ``report.json``."""
        files.write_report(self.spark, self.path(layer, "report.json"), report)

    def require_written(self, layer: str, *names: str) -> None:
        """Raise ``MissingTablesError`` listing any named outputs without a ``_SUCCESS`` marker."""
        markers = {name: self.path(layer, name, "_SUCCESS") for name in names}
        if missing := [
            name for name in names if not files.exists(self.spark, markers[name])
        ]:
            raise MissingTablesError(self.path(layer), missing)

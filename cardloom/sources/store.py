"""A Parquet table store with atomic multi-table commits.

Each table consists of a base snapshot plus the deltas written since. A commit stages new
directories alongside the live ones, then publishes them in a small manifest. Until then, readers
see the previous state. Files left by an interrupted commit are overwritten by the next one.
Concurrent writers are not supported.
"""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    lit,
    pmod,
    xxhash64,
)

from cardloom.operators.conform import TableSpec
from cardloom.operators.joins import fits_broadcast
from cardloom.operators.narrowing import split_by_keys
from cardloom.session import run_parallel_by_key
from cardloom.sources import files
from cardloom.sources.sinks import write_parquet

# Cost of opening a delta directory and of rewriting one base row, in units of rows read.
FOLDER_COST = 1_000
REWRITE_COST = 1

# Tables with a lookup key have their base snapshot partitioned by hash bucket.
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 2**14

_APPEND_SQL = "SELECT {columns} FROM {base} UNION ALL SELECT {columns} FROM {changes}"
_UPSERT_SQL = """
    WITH latest AS (SELECT {key}, max(_change) AS _change FROM {changes} GROUP BY {key})
    SELECT {columns} FROM {base} LEFT ANTI JOIN latest USING ({key})
    UNION ALL
    SELECT {columns} FROM {changes} LEFT SEMI JOIN latest USING ({key}, _change) WHERE _is_row
"""


class MissingTablesError(LookupError):
    """Raised when a job requires tables that no upstream job has committed."""

    def __init__(self, root: str, names: list[str]):
        super().__init__(f"missing in {root}: {', '.join(names)}")
        self.names = names


@dataclass(frozen=True)
class Replace:
    """Overwrite the table with ``rows``, optionally bucketed by the lookup ``key``.

    Bucketing requires a full shuffle, which only pays off over many lookups. ``defer_buckets``
    postpones it until the second commit that changes the table.
    """

    rows: DataFrame
    key: Sequence[str] = ()
    defer_buckets: bool = False


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to the table. A new table is bucketed as with ``Replace``."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Delete existing rows that match ``keys`` and insert ``rows``.

    Keys must be non-null. A table supports either upserts or appends, and all of its upserts must
    use the same key columns.
    """

    rows: DataFrame
    keys: DataFrame

    @property
    def key(self) -> list[str]:
        """The key columns used to match rows and to bucket a new table."""
        return self.keys.columns


Write = Replace | Append | Upsert
# A callable is evaluated in parallel with the other writes in its commit.
PlannedWrite = Write | Callable[[], Write]


@dataclass(frozen=True)
class ManifestEntry:
    """A table's manifest entry. ``changes`` counts its delta directories, numbered from 1."""

    columns: dict[str, str]
    generation: int
    base_rows: int
    bucket_key: Sequence[str]
    buckets: int
    changes: int = 0
    changed_rows: int = 0
    upsert_key: Sequence[str] = ()

    @property
    def bucket(self) -> Column:
        """The expression that hashes the bucket key to a bucket ID."""
        return pmod(xxhash64(*self.bucket_key), lit(self.buckets)).cast("int")

    @property
    def lacks_buckets(self) -> bool:
        """Whether the base snapshot is large and has a lookup key but is not yet bucketed."""
        return (
            bool(self.bucket_key)
            and self.buckets <= 1
            and self.base_rows > ROWS_PER_BUCKET
        )

    @property
    def is_mostly_untouched(self) -> bool:
        """Whether the base snapshot is large and upserts have replaced under half of its rows."""
        row_threshold = max(ROWS_PER_BUCKET, 2 * self.changed_rows)
        return bool(self.upsert_key) and self.base_rows > row_threshold

    @property
    def should_fold(self) -> bool:
        """Whether compaction is due: the cumulative delta read cost exceeds a base rewrite."""
        read_cost = self.changed_rows + FOLDER_COST * self.changes
        return self.changes * read_cost / 2 > REWRITE_COST * self.base_rows


class TableStore:
    """The tables under one root directory, as of the latest commit.

    Attributes:
        last_batch: The ID of the last committed micro-batch, or -1 if there is none.
        stream_id: The ID of the streaming query that produced those batches, if any.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        manifest = self._newest_manifest()
        self._commits = manifest["commits"]
        self.last_batch = manifest["last_batch"]
        self.stream_id = manifest["stream_id"]
        self._tables = {
            name: ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising ``MissingTablesError`` with all missing names."""
        missing = [
            name
            for name in names
            if name not in self or not files.exists(self.spark, self.folder(name))
        ]
        if missing:
            raise MissingTablesError(self.root, missing)

    def folder(self, name: str) -> str:
        """Return the base Parquet directory, which holds the entire table after a ``Replace``."""
        return self._base_folder(name, self._tables[name])

    def read(self, name: str) -> DataFrame:
        """Read the table's current rows."""
        if name not in self:
            raise MissingTablesError(self.root, [name])
        return self._rows(name, self._tables[name])

    def lookup(
        self, name: str, keys: DataFrame, predicate: Column | str = "true"
    ) -> DataFrame:
        """Return the rows that match ``keys``, pruning the base snapshot to the relevant buckets.

        ``predicate`` enables Parquet data skipping and must hold for every matching row.
        """
        rows = self._rows(name, self._tables[name], keys)
        return rows.where(predicate).join(keys, keys.columns, "left_semi")

    def unseen(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        predicate: Column | str = "true",
    ) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if name not in self:
            return rows
        existing_keys = self.lookup(name, rows.select(*key), predicate).select(*key)
        return rows.join(existing_keys, key, "left_anti")

    def select_sql(self, name: str) -> str:
        """Return SQL that reads the table's current rows directly from its Parquet files."""
        table = self._tables[name]
        paths = self.folder(name), self._change_folders(name, table)
        return _build_table_query(table, *(f"parquet.`{path}`" for path in paths))

    def commit(
        self,
        writes: Mapping[str, PlannedWrite],
        batch: int | None = None,
        forget: Iterable[str] = (),
    ) -> dict[str, ManifestEntry]:
        """Atomically apply ``writes`` and drop the tables in ``forget`` from the manifest."""
        staged = run_parallel_by_key(
            self.spark, writes, lambda name: self.prepare(name, writes[name])
        )
        tables = {
            name: table for name, table in self._tables.items() if name not in forget
        }
        tables |= staged
        last_batch = self.last_batch if batch is None else batch
        manifest = {
            "commits": self._commits + 1,
            "last_batch": last_batch,
            "stream_id": self.stream_id,
            "tables": {name: asdict(table) for name, table in tables.items()},
        }
        files.write_report(self.spark, self._manifest_path(self._commits + 1), manifest)
        self._commits, self.last_batch, self._tables = (
            self._commits + 1,
            last_batch,
            tables,
        )
        return staged

    def prepare(self, name: str, planned_write: PlannedWrite) -> ManifestEntry:
        """Stage the files for one write without making them visible to readers."""
        write = planned_write() if callable(planned_write) else planned_write
        table = self._tables.get(name)
        if isinstance(write, Replace) and write.defer_buckets:
            generation = table.generation + 1 if table else 0
            return self._write_base(
                name, write.rows, write.key, generation, expected_rows=0
            )
        if table is None:
            # Bucketing depends on the row count, which is unknown until a new table is written.
            table = self._write_base(
                name, write.rows, write.key, generation=0, expected_rows=0
            )
            return self._fold(name, table) if table.lacks_buckets else table
        if isinstance(write, Replace):
            generation = table.generation + 1
            return self._write_base(
                name, write.rows, write.key, generation, table.base_rows
            )
        table = self._write_change(name, table, write)
        needs_compaction = table.should_fold or (
            table.lacks_buckets and table.changes > 1
        )
        return self._fold(name, table) if needs_compaction else table

    def _fold(self, name: str, table: ManifestEntry) -> ManifestEntry:
        rows = self._rows(name, table)
        max_rows = table.base_rows + table.changed_rows
        return self._write_base(
            name, rows, table.bucket_key, table.generation + 1, max_rows
        )

    def _write_base(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        generation: int,
        expected_rows: int,
    ) -> ManifestEntry:
        num_buckets = (
            min(math.ceil(expected_rows / ROWS_PER_BUCKET), MAX_BUCKETS) if key else 1
        )
        table = ManifestEntry(dict(rows.dtypes), generation, 0, key, num_buckets)
        partition_columns = ["_bucket"] if num_buckets > 1 else []
        if partition_columns:
            rows = rows.withColumn("_bucket", table.bucket).hint("rebalance", "_bucket")
        metrics = write_parquet(
            rows, self._base_folder(name, table), partition_by=partition_columns
        )
        return replace(table, base_rows=metrics["row_count"])

    def _write_change(
        self, name: str, table: ManifestEntry, write: Append | Upsert
    ) -> ManifestEntry:
        if dict(write.rows.dtypes) != table.columns:
            raise ValueError(
                f"{name} has the columns {table.columns}, not {write.rows.dtypes}"
            )
        delta = write.rows.withColumn("_is_row", lit(True))
        version = table.changes + 1
        if isinstance(write, Upsert):
            table = replace(table, upsert_key=write.key)
            delta = delta.unionByName(write.keys, allowMissingColumns=True)
        delta_path = f"{self._base_folder(name, table)}/_changes/{version}"
        versioned_delta = delta.withColumn("_change", lit(version))
        counts = write_parquet(versioned_delta, delta_path, new=count("_is_row"))
        if not (
            changed_rows := max(counts["new"], counts["row_count"] - counts["new"])
        ):
            return table
        return replace(
            table, changes=version, changed_rows=table.changed_rows + changed_rows
        )

    def _rows(
        self, name: str, table: ManifestEntry, keys: DataFrame | None = None
    ) -> DataFrame:
        ddl = TableSpec(table.columns).ddl
        base = self.spark.read.schema(ddl).parquet(self._base_folder(name, table))
        if keys is not None and "_bucket" in base.columns:
            bucket_ids = keys.agg(collect_set(table.bucket)).scalar()
            base = base.where(array_contains(bucket_ids, col("_bucket")))
        if not table.changes:
            return base.drop("_bucket")
        reader = self.spark.read.schema(f"{ddl}, _change int, _is_row boolean")
        changes = reader.parquet(self._change_folders(name, table))
        query = _build_table_query(table, "{base}", "{changes}")
        key = table.upsert_key
        if (
            keys is None
            and table.is_mostly_untouched
            and not fits_broadcast(changes.select(*key))
        ):
            # Shuffle only the base rows that may match a changed key.
            base, unchanged_rows = split_by_keys(
                base.drop("_bucket"), changes, key, table.changed_rows
            )
            return self.spark.sql(query, base=base, changes=changes).unionByName(
                unchanged_rows
            )
        return self.spark.sql(query, base=base, changes=changes)

    def _base_folder(self, name: str, table: ManifestEntry) -> str:
        """Return the base path. Two directories alternate, keeping only the last two generations."""
        return f"{self.root}/{name}/{'ab'[table.generation % 2]}"

    def _change_folders(self, name: str, table: ManifestEntry) -> str:
        version_glob = (
            "{" + ",".join(str(index + 1) for index in range(table.changes)) + "}"
        )
        return f"{self._base_folder(name, table)}/_changes/{version_glob}"

    def _manifest_path(self, commits: int) -> str:
        return f"{self.root}/manifest-{commits % 2}.json"

    def _newest_manifest(self) -> dict:
        """Load the latest valid manifest. Two files alternate so one survives a crash mid-write."""
        manifests = [{"commits": 0, "last_batch": -1, "stream_id": None, "tables": {}}]
        for path in map(self._manifest_path, (0, 1)):
            if files.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    manifests.append(json.loads(files.read_text(self.spark, path)))
        return max(manifests, key=lambda manifest: manifest["commits"])


def _build_table_query(table: ManifestEntry, base: str, changes: str) -> str:
    columns = ", ".join(table.columns)
    if not table.changes:
        return f"SELECT {columns} FROM {base}"
    template = _UPSERT_SQL if table.upsert_key else _APPEND_SQL
    return template.format(
        columns=columns, key=", ".join(table.upsert_key), base=base, changes=changes
    )

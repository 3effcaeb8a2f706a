"""Helpers shared by the staging and warehouse layers for writing sorted tables and previews."""

from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame

from cardloom.model.specs import key_order
from cardloom.operators.conform import TableSpec
from cardloom.operators.ranges import IdRanges
from cardloom.plans.lake import Lake
from cardloom.session import run_parallel_by_key
from cardloom.sources.sinks import PREVIEW_ROWS, in_key_order, write_preview
from cardloom.sources.store import Replace


def plan_sorted_overwrites(
    tables: Mapping[str, DataFrame],
    specs: Mapping[str, TableSpec],
    dedup_tables: Collection[str] = (),
    card_ranges: IdRanges | None = None,
) -> dict[str, Replace]:
    """Plan an overwrite of each table, sorted by key and deduplicated if in ``dedup_tables``.

    Tables with a ``card_key`` column are sorted using ``card_ranges``, if provided.
    """

    def plan_overwrite(name: str, spec: TableSpec) -> Replace:
        sort = (
            card_ranges.sort
            if card_ranges and "card_key" in spec.columns
            else in_key_order
        )
        return Replace(sort(tables[name], key_order(spec), name in dedup_tables))

    return {name: plan_overwrite(name, spec) for name, spec in specs.items()}


def write_previews(lake: Lake, layer: str, specs: Mapping[str, TableSpec]) -> None:
    """Write the first rows of each sorted table in a layer as CSV."""
    store = lake.tables(layer)

    def write_table_preview(name: str) -> None:
        df = store.read(name)
        order = key_order(specs[name])
        path, (first_file, *other_files) = lake.path("previews", layer, name), sorted(
            df.inputFiles()
        )
        first_file_df = lake.spark.read.schema(df.schema).parquet(unquote(first_file))
        if write_preview(first_file_df, order, path) < PREVIEW_ROWS and other_files:
            write_preview(df, order, path)

    run_parallel_by_key(lake.spark, specs, write_table_preview)

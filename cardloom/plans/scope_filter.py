"""Stage 2: filter to in-scope cards and sets, preserving nested fields and counting exclusions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col

from cardloom.model.scope import (
    PAPER_CONSTRUCTED,
    ScopeRules,
    card_exclusions,
    set_exclusions,
)
from cardloom.operators.aggregates import alias_columns
from cardloom.operators.conform import TableSpec
from cardloom.operators.rules import KEPT, first_match, outcome_counts
from cardloom.plans.lake import Lake
from cardloom.session import create_report_df, run_parallel
from cardloom.sources.schemas import FACES_TYPE, RAW_SETS
from cardloom.sources.sinks import write_json_lines

FILTERED_SPECS = {
    "cards": TableSpec({"card_key": "string", "faces": FACES_TYPE}),
    "sets": RAW_SETS,
}


def filter_scope(
    lake: Lake, cards: DataFrame, sets: DataFrame, rules: ScopeRules = PAPER_CONSTRUCTED
) -> DataFrame:
    """Overwrite the filtered layer and return record counts by dataset and outcome."""
    card_counts, set_counts = run_parallel(
        lake.spark,
        lambda: _write_in_scope(lake, "cards", cards, card_exclusions(rules)),
        lambda: _write_in_scope(lake, "sets", sets, set_exclusions(rules)),
    )
    lake.write_report(
        "filtered",
        {
            "card_counts": card_counts,
            "set_counts": set_counts,
            "rules": _rules_to_lists(rules),
        },
    )
    rows = (
        {"dataset": dataset, "outcome": outcome, "records": record_count}
        for dataset, counts in (("cards", card_counts), ("sets", set_counts))
        for outcome, record_count in counts.items()
    )
    return create_report_df(
        lake.spark, rows, "dataset string, outcome string, records bigint"
    )


def read_filtered(lake: Lake) -> dict[str, DataFrame]:
    """Read the filtered ``cards`` and ``sets``. Malformed lines fail instead of becoming nulls."""
    lake.require_written("filtered", *FILTERED_SPECS)
    return {
        name: lake.spark.read.json(
            lake.path("filtered", name), spec.ddl, mode="FAILFAST"
        )
        for name, spec in FILTERED_SPECS.items()
    }


def _write_in_scope(
    lake: Lake, dataset: str, df: DataFrame, exclusions: Mapping[str, Column]
) -> dict:
    """Write the rows that match no exclusion rule, counting every outcome in the same pass."""
    observation = Observation()
    classified = df.withColumn("verdict", first_match(exclusions)).observe(
        observation, *alias_columns(outcome_counts(col("verdict"), exclusions))
    )
    in_scope = classified.where(col("verdict") == KEPT).select(
        *FILTERED_SPECS[dataset].columns
    )
    write_json_lines(in_scope, lake.path("filtered", dataset), gzip=True)
    return observation.get


def _rules_to_lists(rules: ScopeRules) -> dict[str, list[str]]:
    return {
        "formats": sorted(rules.formats),
        "supertypes": sorted(rules.supertypes),
        "types": sorted(rules.types),
        "subtypes": sorted(rules.subtypes),
        "set_codes": sorted(rules.joke_sets + rules.excluded_sets),
    }

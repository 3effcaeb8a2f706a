"""Stage 3: flatten the filtered layer into the five staging tables and report on data quality.

Validation errors never block the write or drop rows.
"""

from pyspark.sql import DataFrame

from cardloom.model.specs import STAGING
from cardloom.model.staging import stage_sets, build_staging_tables, with_card_id
from cardloom.operators.quality import check_schema, count_problems
from cardloom.operators.ranges import IdRanges
from cardloom.plans.lake import Lake
from cardloom.plans.layers import plan_sorted_overwrites, write_previews
from cardloom.plans.scope_filter import read_filtered
from cardloom.session import create_report_df, run_parallel
from cardloom.sources.scratch import ScratchSpace

# Predicates that detect failed casts. Missing mana values are filled, so null means a failed cast.
_VALUE_FAILURE_CHECKS = {
    "cards": ("mana_value", "mana_value IS NULL"),
    "faces": ("mana_value", "mana_value IS NULL"),
    "sets": ("release_date", "bad_date"),
}
_SUMMARY_SCHEMA = (
    "table_name string, row_count bigint, missing_keys bigint, repeated_keys bigint,"
    " failed_values bigint, validation_passed boolean"
)


def build_staging(lake: Lake) -> DataFrame:
    """Overwrite the staging layer and return row and validation error counts for each table."""
    filtered = read_filtered(lake)
    store = lake.tables("staging")
    with ScratchSpace(lake.spark) as scratch:
        # Parse the JSON once; each of the four card tables then reads only the columns it needs.
        cards = scratch.save(with_card_id(filtered["cards"]))
        tables = build_staging_tables(cards, filtered["sets"])
        id_ranges = IdRanges.of(cards.select("card_id"))
        manifest_entries = store.commit(
            plan_sorted_overwrites(tables, STAGING, card_ranges=id_ranges)
        )

    # The raw sets are needed to distinguish missing dates from dates that failed to parse.
    flagged_sets = stage_sets(
        filtered["sets"], failure_flags={"bad_date": "release_date"}
    )
    tables_to_validate = {name: store.read(name) for name in STAGING} | {
        "sets": flagged_sets
    }
    sorted_table_names = STAGING.keys() - {"sets"} if id_ranges else ()
    findings, _ = run_parallel(
        lake.spark,
        lambda: count_problems(
            tables_to_validate,
            STAGING,
            _VALUE_FAILURE_CHECKS,
            in_order=sorted_table_names,
        ),
        lambda: write_previews(lake, "staging", STAGING),
    )
    summary = [
        _summarize(name, manifest_entries[name].base_rows, findings) for name in STAGING
    ]
    lake.write_report(
        "staging",
        _build_validation_report(
            summary, check_schema(tables_to_validate, STAGING), findings
        ),
    )
    return create_report_df(lake.spark, summary, _SUMMARY_SCHEMA)


def _summarize(table_name: str, row_count: int, findings: list[dict]) -> dict:
    counts = dict.fromkeys(("missing_keys", "repeated_keys", "failed_values"), 0)
    for finding in findings:
        if finding["table_name"] == table_name:
            counts[finding["problem"]] += finding["found"]
    passed = counts["missing_keys"] == counts["repeated_keys"] == 0
    return {
        "table_name": table_name,
        "row_count": row_count,
        **counts,
        "validation_passed": passed,
    }


def _build_validation_report(
    summary: list[dict], schema_findings: list[dict], findings: list[dict]
) -> dict:
    keys_are_valid = all(table["validation_passed"] for table in summary)
    return {
        "validation_passed": keys_are_valid and not schema_findings,
        "findings": schema_findings + findings,
        "row_counts": {table["table_name"]: table["row_count"] for table in summary},
        "total_errors": len(schema_findings)
        + sum(finding["found"] for finding in findings),
    }

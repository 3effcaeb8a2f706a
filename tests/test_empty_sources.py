"""Tests that jobs with data-dependent logic handle empty source tables."""

import pytest

from cardloom.directory import discover_queries
from cardloom.sources.schemas import SOURCE_TABLES
from tests.made_up import append_source_files

EMPTY_INPUT_ROW_COUNTS = {
    "filter_scope_layer": 11,
    "set_metric_baseline": 11,
    "check_missing_keys": 7,
    "export_analyses": 7,
    "full_rebuild": 0,
    "reconcile_delivery": 0,
    "build_warehouse_layer": 5,
    "profile_warehouse": 81,
    "set_outlier_significance": 0,
    "refresh_warehouse": 0,
    "rules_readability_trend": 0,
    "popularity_correlations": 0,
    "preview_card_faces": 0,
    "frequent_trait_sets": 0,
    "mechanic_centrality": 0,
    "masked_set_outliers": 0,
    "reprint_lineages": 0,
    "set_family_profile": 0,
    "rules_text_themes": 0,
    "set_theme_or_drift": 0,
    "set_archetypes": 0,
    "predict_card_color": 0,
    "creature_cost_model": 0,
    "estimate_design_year": 0,
    **{name: 0 for name in discover_queries() if name.startswith("stream_")},
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return append_source_files(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(SOURCE_TABLES, [])
    )


@pytest.mark.parametrize("name", EMPTY_INPUT_ROW_COUNTS)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert (
        len(discover_queries()[name](spark, empty_dir).collect())
        == EMPTY_INPUT_ROW_COUNTS[name]
    )

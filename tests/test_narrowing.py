"""Test that join prefilters produce no false negatives and few false positives."""

import pytest

from cardloom.operators.narrowing import prefilter_by_array_ids, bloom_filter_by_keys
from tests.comparing import executed_plans
from tests.made_up import make_df


def collect_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


@pytest.fixture
def rows(harsh_spark):
    return harsh_spark.range(20_000).selectExpr(
        "id", "string(nullif(id, 0)) AS key", "1 AS _bits"
    )


@pytest.mark.parametrize(
    ("max_blocks", "most_others"), [(1000, 200), (125, 4000), (100, 18_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_load(rows, max_blocks, most_others):
    filtered_df = bloom_filter_by_keys(
        rows, rows.where("id % 10 = 0"), ["key"], 2000, max_blocks
    )
    ids = collect_ids(filtered_df)
    assert filtered_df.columns == rows.columns
    assert [row_id for row_id in ids if row_id % 10 == 0] == list(range(0, 20_000, 10))
    assert len(ids) - 2000 <= most_others


def test_bloom_filter_shuffles_only_blocks_and_is_skipped_when_oversized(
    harsh_spark, rows
):
    with executed_plans(harsh_spark) as plans:
        bloom_filter_by_keys(rows, rows.where("id < 9"), ["key"], 9).collect()
    shuffles = [line for line in plans[0].splitlines() if "hashpartitioning(" in line]
    assert shuffles and not any("key#" in line or "id#" in line for line in shuffles)
    assert bloom_filter_by_keys(rows, rows, ["key"], 20_000, max_blocks=100) is rows


def test_bloom_filter_returns_no_rows_for_empty_keys_and_rejects_type_mismatch(rows):
    assert bloom_filter_by_keys(rows, rows.limit(0), ["key"], 0).collect() == []
    with pytest.raises(ValueError, match="same types"):
        bloom_filter_by_keys(rows, rows.selectExpr("int(id) AS id"), ["id"], 20_000)


def test_array_prefilter_avoids_explode_and_shuffle(spark):
    arrays = [["A", "B"], ["b"], [], None, [None, "it's"], ["C", "C"]]
    df = make_df(spark, enumerate(arrays), "id int, listed array<string>")
    codes_df = make_df(
        spark, [(code,) for code in ("B", "it's", *"0123456789")], "code string"
    )
    filtered_df = prefilter_by_array_ids(df, "listed", codes_df)
    with executed_plans(spark) as plans:
        assert collect_ids(filtered_df) == [0, 4]
    assert "Generate" not in plans[0] and "Exchange" not in plans[0]
    assert collect_ids(prefilter_by_array_ids(df, "listed", codes_df.limit(0))) == []
    assert prefilter_by_array_ids(df, "listed", codes_df, max_ids=11) is df

"""Check that batched and row-by-row string counting produce the same column profile."""

import pytest

from cardloom.operators import text_counts
from cardloom.operators.profiling import profile_columns
from tests.comparing import executed_plans


@pytest.mark.parametrize("names", [("mixed", "texts", "empty"), ("texts",)])
def test_batched_counting_preserves_profile_statistics(harsh_spark, monkeypatch, names):
    df = harsh_spark.range(0, 3000, numPartitions=4)
    mixed_df = df.selectExpr(
        "id % 7 AS number",
        "concat('card ', id % 1100) AS name",
        "elt(int(id % 5) + 1, '', NULL, 'é🂡', 'A', 'a') AS odd",
        "concat(repeat('long ', 20), id % 13) AS long",
        "string(NULL) AS missing",
    )
    tables = {
        "mixed": mixed_df,
        "texts": mixed_df.select("name", "odd"),
        "empty": mixed_df.limit(0),
    }
    tables = {name: tables[name] for name in names}
    expected = sorted(profile_columns(tables).collect())

    monkeypatch.setattr(text_counts, "SHARE_TEXTS", 1000)
    with executed_plans(harsh_spark) as plans:
        actual = sorted(profile_columns(tables).collect())
    assert actual == expected
    assert any("hashpartitioning(share" in plan for plan in plans)
    assert not any("sha2" in plan for plan in plans)
    edge_case_profile = next(row for row in actual if row[:2] == ("texts", "odd"))
    assert edge_case_profile[2:] == (3000, 600, 600, 4, 600, 0.0, 1.0, 2.0)

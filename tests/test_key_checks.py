"""Test key validation on a table stored in key order, using synthetic rows."""

from cardloom.operators.conform import TableSpec
from cardloom.operators.quality import count_problems
from cardloom.operators.ranges import find_duplicate_candidates
from cardloom.session import with_setting
from tests.made_up import make_df

SPEC = TableSpec(
    {"id": "string", "part": "int", "cost": "int"}, ("id", "part"), ("id", "part")
)


def test_sorted_key_check_matches_full_check_using_few_candidate_rows(spark, tmp_path):
    rows = [
        (None, 1, 1),
        (None, 1, 1),
        ("", 1, 1),
        ("", 2, 1),
        ("a", None, 1),
        ("b", 1, None),
    ]
    rows += [(f"c{i:03}", 1, 1) for i in [*range(900), 93, 250, 250, 393]]
    rows[6:] = sorted(rows[6:])
    # The c093 duplicates span two Arrow batches, and the c393 duplicates span two files.
    split = rows.index(("c393", 1, 1)) + 1
    for part in (rows[:split], rows[split:]):
        make_df(spark, part, SPEC.ddl).coalesce(1).write.parquet(
            str(tmp_path / "t"), mode="append"
        )
    sorted_df = spark.read.parquet(str(tmp_path / "t"))
    check_args = {"t": sorted_df}, {"t": SPEC}, {"t": ("cost", "cost IS NULL")}
    with with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        problems = count_problems(*check_args, in_order=["t"])
        assert find_duplicate_candidates(sorted_df, SPEC.key, also="false").count() < 40
    assert problems == count_problems(*check_args)
    assert [problem["found"] for problem in problems] == [4, 4, 1, 1]

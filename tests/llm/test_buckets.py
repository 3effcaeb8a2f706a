"""Tests for finding items that share a bucket."""

from cardloom.llm.buckets import find_shared_buckets
from tests.comparing import index_by_key


def test_hot_bucket_is_salted_and_members_stay_colocated(harsh_spark):
    keys_expr = (
        "array(if(id % 3 = 0, -1, id), if(id IN (1, 2, 3), -2, id + 10000)) AS keys"
    )
    items = harsh_spark.range(3000).selectExpr("id AS number", keys_expr)
    actual = index_by_key(find_shared_buckets(items), "number")
    assert actual.keys() == {1, 2, *range(0, 3000, 3)}
    assert actual[2] == {"number": 2, "home": 1, "buckets": [{"key": -2, "_salts": 1}]}
    assert actual[6]["buckets"] == [{"key": -1, "_salts": 3}]
    assert len({actual[item_id]["home"] for item_id in range(0, 3000, 3)}) == 1

"""Reports brought together per key."""

from __future__ import annotations

from enrollview.operators.nesting import one_row_per_key


def test_one_row_per_key(spark):
    totals = spark.createDataFrame([("a", 3, None), ("b", 0, 1.5)], "key string, n int, share double")
    ranks = spark.createDataFrame([("a", 2, "y"), ("a", 1, None), ("a", 2, "y")], "key string, rank int, name string")
    row = {r["key"]: r.asDict(recursive=True) for r in one_row_per_key("key", {"totals": totals}, {"ranks": (ranks, ["rank", "name"])}).collect()}
    assert row["a"] == {"key": "a", "totals": {"n": 3, "share": None}, "ranks": [{"rank": 1, "name": None}, {"rank": 2, "name": "y"}, {"rank": 2, "name": "y"}]}
    assert row["b"] == {"key": "b", "totals": {"n": 0, "share": 1.5}, "ranks": []}
    assert one_row_per_key("key", {"totals": totals.limit(0)}, {"ranks": (ranks.limit(0), ["rank"])}).count() == 0

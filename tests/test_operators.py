"""Operators not exercised through a query."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators.relational import latest_per_key, union_distinct_branches


def test_union_distinct_branches_keeps_cross_branch_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    b = spark.createDataFrame([(2,), (3,), (3,)], "k int")
    assert Counter(r.k for r in union_distinct_branches(a, b).collect()) == Counter({1: 1, 2: 2, 3: 1})


def test_latest_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("x", 3, "b"), ("x", 3, "c"), ("y", None, "d")],
                               "k string, v int, tag string")
    got = {r.k: r.tag for r in latest_per_key(df, ["k"], [F.col("v").desc_nulls_last(),
                                                            F.col("tag")]).collect()}
    assert got == {"x": "b", "y": "d"}


def test_pairs_of_a_key_split_over_parts(spark):
    from tillroll.operators.relational import salted_pairs

    members = {"a": range(23), "b": [1], "c": [1, 2]}
    df = spark.createDataFrame([(k, m) for k, ms in members.items() for m in ms], "k string, m int")
    found = [tuple(r) for r in salted_pairs(df, "k", "m", "x", "y", part_rows=5).select("k", "x", "y").collect()]
    assert sorted(found) == sorted((k, x, y) for k, ms in members.items() for x in ms for y in ms)

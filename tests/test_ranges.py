"""Balanced key ranges of skewed keys, against the most even split there is."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.jobs.warehouse import balanced_import_ranges
from tillroll.sources.ranges import balanced_predicates, read_ranges


def best_largest(keys: list, parts: int) -> int:
    """Rows of the largest range in the most even split, by trying every limit that matters."""
    counts = [n for _, n in sorted(Counter(keys).items())]
    low, high = max(counts), len(keys)
    while low < high:
        most, used, rows = (low + high) // 2, 1, 0
        for n in counts:
            used, rows = (used + 1, n) if rows + n > most else (used, rows + n)
        low, high = (low, most) if used <= parts else (most + 1, high)
    return low


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_import_is_balanced(spark, request, which):
    tables = request.getfixturevalue(which)
    keys = [r[0] for r in spark.read.parquet(f"{tables}/scan_lines.parquet").select("item_id").collect()]
    known = [k for k in keys if k is not None]
    ranges = sorted(balanced_import_ranges(spark, tables).collect())
    assert sum(r.rows for r in ranges) == len(keys)
    assert [r.range_no for r in ranges] == [*([0] if len(known) < len(keys) else []), *range(1, ranges[-1].range_no + 1)]
    ranges = [r for r in ranges if r.range_no]
    assert len(ranges) <= 10 and all(a.high_item_id < b.low_item_id for a, b in zip(ranges, ranges[1:]))
    assert all(r.rows == sum(r.low_item_id <= k <= r.high_item_id for k in known) for r in ranges)
    assert max(r.rows for r in ranges) <= 1.1 * best_largest(known, 10)


def test_hot_keys_text_keys_and_empty_tables(spark):
    keys = ["it's"] * 5000 + [f"k{i:05}" for i in range(10_000)] + [None] * 7
    rows = spark.createDataFrame([(k,) for k in keys], "key string").withColumn("number", F.when(F.col("key") == "it's", 7).otherwise(F.expr("cast(substr(key, 2) as int)")))
    for n, most in ((4, 5000), (1, 15_000)):
        found = {r.range_no: r["count"] for r in read_ranges(rows, "number", n).groupBy("range_no").count().collect()}
        assert sum(found.values()) == len(keys) and found[0] == 7 and max(found.values()) <= 1.1 * most and len(found) <= n + 1
    assert balanced_predicates(rows.limit(0), "number", 4) == []

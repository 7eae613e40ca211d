"""Rows that contradict each other, and filters that keep a batch to its own partitions."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators.relational import one_per_key
from tillroll.streaming.sinks import partition_filter


def test_repeated_rows_collapse_and_different_ones_fail(spark):
    rows = [(1, "a"), (1, "a"), (2, None)]
    schema = "id int, name string"
    assert sorted(map(tuple, one_per_key(spark.createDataFrame(rows, schema), ["id"]).collect())) == [(1, "a"), (2, None)]
    with pytest.raises(Exception, match="different rows for one key"):
        one_per_key(spark.createDataFrame([*rows, (1, "b")], schema), ["id"]).collect()


def test_partition_filter_keeps_the_touched_partitions(spark):
    parts = [("a", 1), ("b", None), ("c", 3), ("a", 4)]
    table = spark.createDataFrame(parts, "topic string, day int")
    kept = table.where(partition_filter(["topic", "day"], parts[:2])).select(F.col("topic"), "day")
    assert set(map(tuple, kept.collect())) == set(parts[:2])
    assert table.where(partition_filter(["topic", "day"], [])).count() == 0

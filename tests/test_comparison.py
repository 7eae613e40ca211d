"""Differences between a table and a copy of it."""

from tillroll.plans.comparison import table_differences


def test_equal_counts_with_other_contents(spark):
    def table(*rows):
        return spark.createDataFrame(rows, "day string, a int, b int, c string")

    source = table(("x", 1, None, "t"), ("x", 1, None, "t"), (None, 1, 2, "t"), ("y", 5, 6, "t"), ("z", 1, 1, "only here"))
    copy = table(("y", 5, 6, "t"), ("x", None, 1, "t"), (None, 1, 2, "t "), ("x", 1, None, "t"), ("v", 1, 1, "new"), ("v", 1, 1, "new"))
    found = {tuple(r) for r in table_differences(source, copy, ["day"]).collect()}
    assert found == {("x", 2, 2, 1, 1), (None, 1, 1, 1, 1), ("z", 1, 0, 1, 0), ("v", 0, 2, 0, 2)}
    assert table_differences(source, source.repartition(5), ["day"]).count() == 0

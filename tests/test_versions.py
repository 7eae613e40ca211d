"""Versioned tables: overlapping loads, conflicts, failed loads and outdated data."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.sinks.versions import ConflictError, VersionedTable


def rows(spark, *values):
    return spark.createDataFrame(values, "part string, n int")


def content(df):
    return sorted(((r.part or "", r.n) for r in df.collect()))


@pytest.fixture()
def table(spark, scratch_dir):
    return VersionedTable(spark, f"{scratch_dir}/table", F.col("part"), keep=2)


def test_overlapping_loads_both_take_effect(spark, table):
    assert table.versions() == {} and table.append(rows(spark, ("2024-01", 1), (None, 2))) == 1
    one, other = table.stage(rows(spark, ("2024-02", 3))), table.stage(rows(spark, ("2024-01", 4)))
    assert (table.commit(other), table.commit(one)) == (2, 3)
    assert content(table.read()) == [("", 2), ("2024-01", 1), ("2024-01", 4), ("2024-02", 3)]
    assert content(table.read(2)) == [("", 2), ("2024-01", 1), ("2024-01", 4)]
    with pytest.raises(ValueError):
        table.read(1)


def test_two_loads_cannot_both_replace_a_partition(spark, table):
    table.append(rows(spark, ("a", 1), ("b", 1)))
    first, second, apart = (table.stage(rows(spark, (part, n)), replace=True) for part, n in (("a", 2), ("a", 3), ("b", 4)))
    table.commit(first)
    with pytest.raises(ConflictError):
        table.commit(second)
    table.commit(apart)
    assert content(table.read()) == [("a", 2), ("b", 4)]


def test_only_one_writer_gets_a_version(spark, table):
    assert table._log(1, "{}") and not table._log(1, "{}") and table._log(2, "{}")
    assert sorted(f for f in os.listdir(f"{table.path}/log") if f[0] not in "._") == ["0000000001.json", "0000000002.json"]


def test_data_of_outdated_versions_is_removed(spark, table):
    table.append(rows(spark, ("a", 1)))
    first = os.listdir(f"{table.path}/data")
    table.stage(rows(spark, ("a", 99)))  # a load that never commits leaves no trace in any version
    for n in (2, 3):
        table.replace(rows(spark, ("a", n)))
    assert content(table.read()) == [("a", 3)] and content(table.read(2)) == [("a", 2)]
    assert not set(first) & set(os.listdir(f"{table.path}/data")) and len(os.listdir(f"{table.path}/data")) == 3
    later = VersionedTable(spark, table.path, F.col("part"), keep=1)  # another run lists, and leaves, what it didn't write
    later.append(rows(spark, ("b", 4)))
    assert len(later.outdated_folders()) == 2 and content(later.read()) == [("a", 3), ("b", 4)]


def test_other_columns_are_refused(spark, table):
    table.append(rows(spark, ("a", 1)))
    with pytest.raises(ValueError):
        table.append(rows(spark, ("a", 1)).withColumn("more", F.lit(1)))

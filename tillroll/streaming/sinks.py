"""Idempotent micro-batch sinks: the target table is the stream's durable state.

A micro-batch may run twice (a restart replays the last uncommitted batch), so every
sink here gives the same table whether a batch ran once or more:

* :func:`append_new_by_key` appends only rows whose key is not yet in the target;
* :func:`rewrite_partitions` recomputes whole partitions from durable data and
  overwrites just those partitions.

Both read only the target partitions the batch touches: the batch's distinct
partition values (a handful of days or topics, control values) become a literal
filter, so the scan prunes partitions statically.  No stream keeps an unbounded
in-memory state: deduplication and aggregation state lives in these tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import cut_lineage
from tillroll.sinks.tables import (overwrite_partitions, parallel_write, rebalanced,
                                   table_exists_at)


def touched_partitions(batch: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """Distinct partition values present in a micro-batch."""
    return [tuple(r) for r in batch.select(*partition_by).distinct().collect()]


def partition_filter(partition_by: Sequence[str], values: list[tuple]) -> Column:
    """A literal predicate that prunes the scan to the given values of each partition column.

    With several columns it may also let through other combinations of those values.
    """
    out = F.lit(bool(values))
    for name, seen in zip(partition_by, zip(*values)):
        term = F.col(name).isin(sorted({x for x in seen if x is not None}))
        out = out & (term | F.col(name).isNull() if None in seen else term)
    return out


def append_new_by_key(batch: DataFrame, path: str, keys: Sequence[str],
                      partition_by: Sequence[str] = (), fmt: str = "parquet",
                      return_rows: bool = True) -> DataFrame | None:
    """Append the rows of ``batch`` whose ``keys`` are not yet in the table at ``path``.

    Keys must determine the partition columns (copies of a message share them).
    With ``return_rows`` the appended rows are returned, materialised in the shared
    checkpoint folder before the append, so using them afterwards never re-runs the
    anti-join against the grown table; otherwise nothing is returned.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(keys))
    if table_exists_at(spark, path, fmt):
        existing = spark.read.format(fmt).load(path)
        if partition_by:
            existing = existing.where(partition_filter(partition_by,
                                                       touched_partitions(fresh, partition_by)))
        fresh = fresh.join(existing.select(*keys), list(keys), "left_anti")
    fresh = fresh.select(*batch.columns)
    if return_rows:
        fresh = cut_lineage(fresh)
    w = rebalanced(fresh, partition_by).write.format(fmt).mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with parallel_write(spark, partition_by):
        w.save(path)
    return fresh if return_rows else None


def rewrite_partitions(spark: SparkSession, values: list[tuple], source_path: str,
                       target_path: str,
                       partition_by: Sequence[str],
                       compute: Callable[[DataFrame], DataFrame], fmt: str = "parquet") -> None:
    """Recompute the partitions ``values`` of the target from the durable source table.

    ``compute`` maps the source rows of those partitions to target rows carrying the
    partition columns.  Only those partitions of the target are replaced.
    """
    if not values:
        return
    rows = spark.read.format(fmt).load(source_path).where(partition_filter(partition_by, values))
    overwrite_partitions(compute(rows), target_path, partition_by, fmt)

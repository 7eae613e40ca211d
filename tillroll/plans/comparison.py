"""Compare two tables that should be equal by checksums, and read again only what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(source: DataFrame, copy: DataFrame, group_by: Sequence[str], parts: int = 64) -> DataFrame:
    """Groups whose rows differ between two tables of the same columns, with the rows that only one side has.

    Rows are equal if all columns are; repeated rows count as often as they occur.  The first pass
    sums two hashes of every row over ``parts`` parts of each group, which doesn't depend on order or files.
    Sums that differ lead to the parts that the second pass compares row by row.
    """
    names = source.columns
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in names])  # hashes skip nulls

    def signed(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(*names, F.lit(side).alias("_side"), F.xxhash64(nulls, *names).alias("_hash"))

    both = signed(source, 1).unionByName(signed(copy, -1)).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    sums = [F.sum((F.col("_side") * h).cast("decimal(38,0)")).alias(name) for name, h in (
        ("_one", F.col("_hash").cast("decimal(20,0)")), ("_two", F.xxhash64(F.lit(1), nulls, *names).cast("decimal(20,0)")))]
    rows = [F.sum(F.when(F.col("_side") == side, 1).otherwise(0)).alias(name) for name, side in (("source_rows", 1), ("copy_rows", -1))]
    checked = both.groupBy(*group_by, "_part").agg(*sums, *rows)
    unequal = (F.col("_one") != 0) | (F.col("_two") != 0) | (F.col("source_rows") != F.col("copy_rows"))

    suspects = checked.where(unequal).select(*[F.col(c).alias(f"_{c}") for c in group_by], F.col("_part").alias("_at"))
    same = F.col("_part") == F.col("_at")
    for c in group_by:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    net = both.join(suspects, same, "left_semi").groupBy(*names).agg(F.sum("_side").alias("_net"))
    found = net.groupBy(*group_by).agg(F.sum(F.greatest("_net", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("_net"), F.lit(0))).alias("extra_rows"))
    totals = checked.groupBy(*group_by).agg(F.sum("source_rows").alias("source_rows"), F.sum("copy_rows").alias("copy_rows"), F.max(unequal).alias("_unequal"))
    keyed = found.select(*[F.col(c).alias(f"_{c}") for c in group_by], "missing_rows", "extra_rows")
    match = F.lit(True)
    for c in group_by:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (totals.where("_unequal").join(keyed, match).where("missing_rows + extra_rows > 0")
            .select(*group_by, "source_rows", "copy_rows", "missing_rows", "extra_rows"))

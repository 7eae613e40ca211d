"""Reusable relational building blocks with scale-aware plans.

Nothing here collects data to the driver.  Global rankings are computed over distinct
values with a bounded ``limit`` (a distributed top-k), never with an unpartitioned
window over the data; pair joins within a key are restricted to anchors and
pre-aggregated; joins carry no hints, as Spark picks their strategy from measured sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (a unique position, ties broken by order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` with repeated rows once; different rows for one key are an error."""
    rest = [c for c in df.columns if c not in keys]
    rows = (df.distinct().groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*rest)).alias("_row")))
    clash = F.raise_error(F.concat(F.lit("different rows for one key: "), F.to_json(F.struct(*keys))))
    return (rows.withColumn("_row", F.when(F.col("_n") == 1, F.col("_row")).otherwise(clash))
            .select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]))


def top_n_per_group(df: DataFrame, part: Sequence[str], order: Sequence[Column], n: int,
                    ties: bool = False, rank_col: str | None = None) -> DataFrame:
    """Best ``n`` rows per group; with ``ties`` every row tied with the n-th stays.

    The rank filter sits right above the window so Spark plans a per-group limit
    before the shuffle.
    """
    w = Window.partitionBy(*part).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    name = rank_col or "_rank"
    out = df.withColumn(name, fn.over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def top_k_distinct(df: DataFrame, measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` greatest distinct values, with dense rank.

    The distinct values are aggregated in parallel and cut with a distributed top-k
    (``orderBy().limit(k)``); only those k values are joined back to the rows.
    """
    tops = (df.where(F.col(measure).isNotNull()).select(measure).distinct()
            .orderBy(F.col(measure).desc()).limit(k))
    ranked = tops.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(measure).desc())))
    return df.join(ranked, measure)


def any_changed(new: str, old: str, columns: Sequence[str], null_safe: bool) -> Column:
    """True when any column differs between aliases ``new`` and ``old``.

    ``null_safe=False`` compares only where both sides are non-null (a change to or
    from null goes unseen); ``null_safe=True`` treats null as a value.
    """
    terms = []
    for c in columns:
        a, b = F.col(f"{new}.{c}"), F.col(f"{old}.{c}")
        terms.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
    out = terms[0]
    for t in terms[1:]:
        out = out | t
    return out


def changed_columns(new: str, old: str, columns: Sequence[str]) -> Column:
    """Names of the columns that differ null-safely between two aliases, in given order."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{new}.{c}").eqNullSafe(F.col(f"{old}.{c}")), F.lit(c)) for c in columns]))


def salted_pairs(df: DataFrame, key: str, member: str, left: str, right: str,
                 part_rows: int = 2_000) -> DataFrame:
    """All ordered pairs of members sharing ``key`` (self-pairs included).

    The output of a hot key is quadratic by definition, so the work is spread: a key's members
    are dealt by hash to parts of about ``part_rows``, and every pair of parts is joined on
    its own.  So the pairs that one join key makes stay bounded, whatever the key's size.
    """
    parts = df.groupBy(key).agg(F.ceil(F.count("*") / part_rows).alias("_parts"))
    dealt = df.select(key, member).join(parts, key).withColumn("_own", F.pmod(F.xxhash64(member), F.col("_parts")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))
    a = dealt.select(key, F.col(member).alias(left), F.col("_own").alias("_a"), other.alias("_b"))
    b = dealt.select(key, F.col(member).alias(right), F.col("_own").alias("_b"), other.alias("_a"))
    return a.join(b, [key, "_a", "_b"]).drop("_a", "_b")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def union_distinct_branches(*dfs: DataFrame) -> DataFrame:
    """Deduplicate within each input, not across inputs, then concatenate."""
    return union_all(*[d.distinct() for d in dfs])


def conform(df: DataFrame, schema: Sequence[tuple[str, str]], strict: bool = True) -> DataFrame:
    """Select and cast columns to a declared ``(name, type)`` list, in that order.

    ``strict`` casts (a bad value fails the job); otherwise ``try_cast`` gives null.
    """
    cols = []
    for name, typ in schema:
        c = F.col(name)
        cols.append((c.cast(typ) if strict else c.try_cast(typ)).alias(name))
    return df.select(*cols)

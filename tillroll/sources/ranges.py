"""Parallel reads of a source in key ranges of about equal size, however skewed its keys are."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantiles taken for each range: a range ends within about this part of its size from the best place.
PER_RANGE = 20


def _literal(value: object) -> str:
    return "'" + str(value).replace("'", "''") + "'" if isinstance(value, (str, dt.date)) else str(value)


def _ranges(counts: list[int], parts: int) -> list[int]:
    """Last piece of each range when consecutive pieces go into at most ``parts`` ranges with the smallest largest range."""
    def fill(most: int) -> list[int]:
        ends, rows = [], 0
        for i, n in enumerate(counts):
            if rows and rows + n > most:
                ends.append(i - 1)
                rows = 0
            rows += n
        return [*ends, len(counts) - 1]

    low, high = max(counts), sum(counts)
    while low < high:
        most = (low + high) // 2
        low, high = (low, most) if len(fill(most)) <= parts else (most + 1, high)
    return fill(low)


def balanced_predicates(rows: DataFrame, key: str, parts: int) -> list[str]:
    """SQL conditions on ``key`` that split ``rows`` into at most ``parts`` ranges of about equal size.

    The ranges are in ascending order, don't overlap and hold every row whose key isn't null.  A quantile
    sketch proposes keys to cut at.  One count of the rows between them, and of each of these keys on its
    own, then finds the most even ranges, so a key with many rows gets a range to itself.
    """
    points = parts * PER_RANGE
    sketch = rows.where(F.col(key).isNotNull()).agg(F.percentile_approx(key, [i / points for i in range(points + 1)], 100 * points)).first()[0]
    if not sketch:
        return []
    cuts = sorted(set(sketch))

    def piece(low: int, high: int) -> Column:
        """Number of a row's piece, by halving: 2i before cut i, 2i + 1 at it."""
        if low == high:
            return F.lit(2 * low)
        middle = (low + high) // 2
        value = F.lit(cuts[middle])
        return F.when(F.col(key) < value, piece(low, middle)).when(F.col(key) == value, 2 * middle + 1).otherwise(piece(middle + 1, high))

    counted = dict(rows.where(F.col(key).isNotNull()).groupBy(piece(0, len(cuts)).alias("piece")).count().collect())
    pieces = sorted(counted)
    ends = [pieces[i] for i in _ranges([counted[p] for p in pieces], parts)]
    bounds = [f"{key} {'<=' if end % 2 else '<'} {_literal(cuts[end // 2])}" for end in ends[:-1]]
    above = [b.replace(" <= ", " > ") if " <= " in b else b.replace(" < ", " >= ") for b in bounds]
    return [" AND ".join(x for x in pair if x) or f"{key} IS NOT NULL" for pair in zip(["", *above], [*bounds, ""])]


def read_ranges(rows: DataFrame, key: str, parts: int, number: str = "range_no") -> DataFrame:
    """All of ``rows``, each range read on its own; ``number`` counts the ranges from 1 and is 0 for null keys."""
    predicates = [f"{key} IS NULL", *balanced_predicates(rows, key, parts)]
    return reduce(DataFrame.unionByName, [rows.where(p).withColumn(number, F.lit(i)) for i, p in enumerate(predicates)])

"""Place documents into shards by descending a weighted tree of regions, racks and shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, store, uniform

#: A subtree maps names to subtrees; a leaf maps a name to ``(shard number, weight)``.
Tree = Mapping[str, object]


def even_tree(regions: int, racks: int, shards: int) -> dict:
    """Shards of weight 1, numbered in order, ``shards`` to a rack and ``racks`` to a region."""
    return {f"region-{r}": {f"rack-{k}": {f"shard-{s}": ((r * racks + k) * shards + s, 1.0) for s in range(shards)}
                            for k in range(racks)} for r in range(regions)}


def _weight(node) -> float:
    return float(node[1]) if isinstance(node, tuple) else sum(_weight(n) for n in node.values())


def shard_of(tree: Tree, *key: Column) -> Column:
    """The shard number of a key: at each level the child with the smallest weighted draw.

    A child's draw is -ln(u) / weight, with u decided by the key and the child's path.  A
    child therefore wins with a probability equal to its share of the weight.  When a weight
    changes, keys move only into or out of that subtree and the others on its path; a new
    subtree under the root takes keys only into itself.  Children of weight 0 get nothing.
    """
    def descend(node: Mapping, path: str) -> Column:
        draws = []
        for name, child in node.items():
            if (weight := _weight(child)) > 0:
                here = f"{path}/{name}"
                below = F.lit(int(child[0])) if isinstance(child, tuple) else descend(child, here)
                draws.append(F.struct((-F.log(uniform(F.lit(here), *key)) / F.lit(weight)).alias("draw"),
                                      below.alias("shard")))
        return F.array_min(F.array(*draws))["shard"]

    if _weight(tree) <= 0:
        raise ValueError("the tree has no shard of a positive weight")
    return descend(tree, "")


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """``docs`` with the column ``shard``, which replaces a column of that name.

    Only the key and the tree decide.  Rows that share a key share a shard; null is a key
    like any other.  Texts play no part, so empty and very long ones need no special care.
    """
    return docs.withColumn(shard, shard_of(tree, F.col(key)))


def number_slots(rows: DataFrame, shard: str, *order: str, slot: str = "slot", bucket_rows: int = 50_000) -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard's rows are split into hash buckets of about ``bucket_rows`` rows; the buckets
    are numbered side by side and then shifted by the rows of those before them.  No task
    sorts a whole shard.
    """
    bucket, first = free_name(rows, "_bucket"), free_name(rows, "_first")
    buckets = max(1, -(-rows.count() // bucket_rows))
    spread = rows.withColumn(bucket, F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(buckets)))
    counts = spread.groupBy(shard, bucket).count()
    before = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = store(counts.select(shard, bucket, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first)), "sharding")
    within = Window.partitionBy(shard, bucket).orderBy(*order)
    return (spread.withColumn(slot, F.row_number().over(within).cast("long") - 1)
            .join(starts, [shard, bucket]).withColumn(slot, F.col(slot) + F.col(first)).drop(bucket, first))

"""A Merkle tree over a dataset: one root digest for all rows, and a proof for each of them.

Rows are the leaves, in key order within a group such as the language.  Each run of ``fan``
neighbouring nodes is hashed into a parent until a group has one node, its subroot; the
subroots are joined in the same way.  Whoever holds the root can check a single row with its
proof, without the other rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, store

#: Most rows in a window.  Its levels are built without a shuffle in between; each makes Spark's plan longer.
WINDOW_ROWS = 256

PROOF = "array<struct<before:string,after:string>>"


def digest(*values: Column) -> Column:
    """SHA-256, in lower-case hex, of the values as text; each has its length in bytes before it, null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _number(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``_at``, their position in their ``_group``, and ``_of``, the group's number of rows.

    Rows are dealt by ranges of the order, so that no task sorts a whole group.  The ranges are then
    shifted by the rows before them.
    """
    tied = rows.withColumn("_tie", F.monotonically_increasing_id())  # splits ranges of equal rows
    keys = ["_group", *order, "_tie"]
    placed = store(tied.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_tie").withColumn("_row", F.monotonically_increasing_id()), "manifest")
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    ranges = placed.groupBy("_group", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy("_group")
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = store(ranges.select("_group", "_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                                 F.sum("_rows").over(group).alias("_of")), "manifest")
    return placed.join(shifts, ["_group", "_range"]).withColumn("_at", F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def _climb(nodes: DataFrame, fan: int) -> DataFrame:
    """``nodes`` (``_group``, ``_at``, ``_of``, ``_node`` and others) with ``_proof`` and ``_root`` of their group.

    A node lives on the row of its first leaf.  On each level its siblings are therefore a fixed number
    of rows away, and lag and lead fetch them; the slot in the run and the run's length say which
    of them exist.  On the way down, the same lags hand each row its parent's proof.
    """
    depth, most = 1, nodes.agg(F.max("_of")).first()[0] or 0
    while fan ** depth < most and fan ** (depth + 1) <= WINDOW_ROWS:
        depth += 1
    size = fan ** depth
    at, of = F.col("_at"), F.col("_of")
    window = Window.partitionBy("_group", "_block").orderBy("_at")
    rows = nodes.withColumns({"_block": F.floor(at / size), "_level0": F.col("_node")})  # a stored block: one shuffle serves all levels

    def slot(step: int) -> Column:
        return F.floor(at / step) % fan

    for level in range(depth):
        step, node = fan ** level, f"_level{level}"
        first, grows = at % step == 0, of > step
        before = [F.when(first & (slot(step) >= k), F.lag(node, k * step).over(window)) for k in range(fan - 1, 0, -1)]
        after = [F.when(first & (slot(step) + k < fan) & (at + k * step < of), F.lead(node, k * step).over(window)) for k in range(1, fan)]
        rows = rows.withColumns({f"_before{level}": F.concat_ws("", *before), f"_after{level}": F.concat_ws("", *after)})
        parent = F.when(at % (fan * step) == 0, F.sha2(F.concat(node, f"_after{level}"), 256))
        rows = rows.withColumn(f"_level{level + 1}", F.when(grows, parent).otherwise(F.col(node)))
    rows = rows.withColumn("_proof", F.array().cast(PROOF))
    for level in reversed(range(depth)):
        step = fan ** level
        above = reduce(lambda rest, k: F.when(slot(step) == k, F.lag("_proof", k * step).over(window)).otherwise(rest), range(1, fan), F.col("_proof"))
        here = F.array(F.struct(F.col(f"_before{level}").alias("before"), F.col(f"_after{level}").alias("after")))
        rows = rows.withColumn("_proof", F.when(of > step, F.concat(here, above)).otherwise(F.col("_proof")))
    built = store(rows.select(*nodes.columns, "_block", "_proof", F.col(f"_level{depth}").alias("_top")), "manifest")

    tops = store(built.where(at % size == 0).select("_group", F.col("_block").alias("_at"), F.ceil(of / size).alias("_of"), F.col("_top").alias("_node")), "manifest")
    built = built.drop("_top")
    if most <= size:
        return built.drop("_block").join(tops.select("_group", F.col("_node").alias("_root")), "_group")
    upper = store(_climb(tops, fan).select("_group", F.col("_at").alias("_block"), F.col("_proof").alias("_rest"), "_root"), "manifest")
    return (built.join(upper, ["_group", "_block"])
            .withColumn("_proof", F.concat("_proof", "_rest")).drop("_rest", "_block"))


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, fan: int = 2,
                   proof: str = "proof", subroot: str = "subroot", root: str = "root") -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the dataset, and the ``proof`` of their ``leaf`` digest.

    ``proof`` lists, from the leaf up to the root, the digests before and after a node in its run; both are
    empty where a run has one node, which is then hashed alone.  Groups and the order within them
    sort null first and text by its bytes.  Rows that share the order key are sorted by leaf, and equal leaves
    are interchangeable.  The three columns replace columns of those names.  Only pass on
    the columns that are needed: rows are shuffled, so texts should have been hashed before.
    """
    if fan < 2:
        raise ValueError("a parent needs at least two children")
    rows = rows.drop(proof, subroot, root)
    names = [free_name(rows, f"c{i}") for i in range(len(rows.columns))]  # no name of theirs clashes with ours
    kept = rows.toDF(*names)
    at = {c.lower(): n for c, n in zip(rows.columns, names)}
    label = F.col(at[group.lower()]).cast("string")
    nodes = kept.withColumns({"_group": F.coalesce(F.concat(F.lit("="), label), F.lit("")), "_node": F.col(at[leaf.lower()])})
    nodes = _climb(_number(nodes, [at[order.lower()], "_node"]), fan)

    subroots = nodes.groupBy("_group").agg(F.first("_root").alias("_node")).select(F.lit("").alias("_group"), F.col("_group").alias("_name"), "_node")
    whole = store(_climb(_number(subroots, ["_name"]), fan).select(
        F.col("_name").alias("_group"), F.col("_proof").alias("_rest"), F.col("_root").alias("_whole")), "manifest")
    out = nodes.join(whole, "_group")
    return out.select(*[F.col(n).alias(c) for n, c in zip(names, rows.columns)], F.concat("_proof", "_rest").alias(proof),
                      F.col("_root").alias(subroot), F.col("_whole").alias(root))

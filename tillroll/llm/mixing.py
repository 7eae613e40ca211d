"""Mix the sources of a corpus to target weights by repeating or thinning documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import free_name, store, uniform

#: Draws tried per source; the one whose total comes nearest to the target is used.
SEEDS = 32


def source_targets(sources: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    The sources share the sum of all sizes by weight.  No target exceeds ``max_repeat``
    times its source's size; what a source can't take goes to the others by weight.  With
    the sources ordered by limit per unit of weight, the full ones come first, and the
    first source that isn't full gives the share per unit of weight for all that follow.
    Null and negative weights count as 0; sources of weight 0 get a target of 0.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_repeat))
    every = Window.partitionBy()
    order = Window.orderBy(F.col("_fill"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shares = (sources.withColumn("_w", weight).withColumn("_limit", limit)
              .withColumn("_fill", F.when(F.col("_w") > 0, F.col("_limit") / F.col("_w")))
              .withColumn("_total", F.sum("source_size").over(every)))
    weighted = (shares.where("_w > 0")
                .withColumn("_share", (F.col("_total") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                            / F.sum("_w").over(after))
                .withColumn("_open", F.min(F.when(F.col("_share") <= F.col("_fill"), F.struct("_fill", "_share")))
                            .over(every)["_share"])
                .withColumn("target", F.least(F.col("_limit"), F.coalesce(F.col("_open") * F.col("_w"), F.col("_limit")))))
    none = shares.where("_w = 0").withColumn("target", F.lit(0.0))
    return weighted.select(*sources.columns, "target").unionByName(none.select(*sources.columns, "target"))


def plan_copies(docs: DataFrame, weights: DataFrame, size: Column, source: str = "source",
                key: str = "doc_id", max_repeat: float = 3.0, seed: int = 0,
                copies: str = "copies") -> DataFrame:
    """Every row of ``docs`` with the number of ``copies`` that the mix takes of it.

    ``weights`` has one row per source: ``source``, ``weight``; sources that it lacks are
    left out of the mix.  A source's rate is its target over its size.  Each document is
    taken floor(rate) times, and once more when a draw seeded with its key falls below the
    rest of the rate.  Several seeds are tried for each source in one aggregation, and
    the one whose total comes nearest to the target is used, so sources with few or very
    uneven documents come near their targets too.

    Rows also get ``source_size`` and ``target``, which replace columns of those names, as
    ``copies`` does.  A null source is a source of its own.  Repeated rows share one draw.
    Documents of size 0 are taken like the rest.  An empty table gives an empty result.
    """
    drop = [c for c in docs.columns if c.lower() in {copies.lower(), "source_size", "target"}]
    sized = free_name(docs, "_size")
    rows = docs.drop(*drop).withColumn(sized, F.coalesce(size, F.lit(0)).cast("long"))
    sources = (rows.groupBy(F.col(source).alias("source")).agg(F.sum(sized).alias("source_size"))
               .alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
               .select("s.source", "source_size", "weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = store(source_targets(sources, max_repeat)
                  .select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")), "mixing")

    def taken(tried: Column) -> Column:
        rest = F.col("_rate") - F.floor("_rate")
        return (F.floor("_rate") + (uniform(F.lit(seed), tried, F.col(key)) < rest).cast("long")).cast("long")

    on = F.col(source).eqNullSafe(F.col("_source"))
    totals = (rows.select(source, key, sized).join(rates, on)
              .groupBy("_source", "target")
              .agg(*[F.sum(F.col(sized) * taken(F.lit(i))).alias(f"t{i}") for i in range(SEEDS)]))
    misses = F.array(*[F.struct(F.abs(F.col(f"t{i}") - F.col("target")).alias("off"), F.lit(i).alias("seed"))
                       for i in range(SEEDS)])
    best = totals.select(F.col("_source").alias("_of"), F.array_min(misses)["seed"].alias("_seed"))
    chosen = store(rates.join(best, F.col("_source").eqNullSafe(F.col("_of")), "left").drop("_of"), "mixing")
    return (rows.join(chosen, on, "left")
            .withColumn(copies, F.coalesce(taken(F.coalesce("_seed", F.lit(0))), F.lit(0)))
            .drop(sized, "_source", "_rate", "_seed"))


def mix(docs: DataFrame, weights: DataFrame, size: Column, source: str = "source", key: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, whatever their names, each row as often as ``plan_copies`` says."""
    sized = docs.withColumn(free_name(docs, "_size"), size)
    plain = sized.toDF(*[f"c{i}" for i in range(len(sized.columns))])  # no name of theirs clashes with the plan's
    at = {c.lower(): n for c, n in zip(sized.columns, plain.columns)}
    planned = plan_copies(plain, weights, F.col(plain.columns[-1]), at[source.lower()], at[key.lower()], **options)
    times = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return planned.where("copies > 0").withColumn("copies", times).select(*[F.col(at[c.lower()]).alias(c) for c in docs.columns])


def cycled_weights(docs: DataFrame, source: str = "source", cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights for sources without stated ones: ``cycle`` repeated over the sources in order of
    code point, null last."""
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), (at % len(cycle) + 1).cast("int"))
    return docs.select(F.col(source).alias("source")).distinct().select("source", weight.alias("weight"))

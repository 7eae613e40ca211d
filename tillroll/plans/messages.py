"""Topic message analytics: posts, price events, survey batches and delivery counts.

Messages have the topic row shape ``topic, partition, offset, key, value, ts``; a
message is identified by (topic, partition, offset) and redelivered copies are
identical.  Every transform here is a column expression over one message, so the same
code runs on a batch DataFrame and on a stream.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import post_timestamp
from tillroll.functions.numeric import safe_ratio
from tillroll.functions.text import hashtags, strip_chars, whitespace_tokens

POST_SCHEMA = ("struct<created_at:string,id:bigint,text:string,source:string,"
               "user:struct<name:string,screen_name:string,lang:string>>")
PRICE_SCHEMA = "array<struct<ts:string,action:string,sellPrice:double,wasPrice:double>>"
SURVEY_SCHEMA = ("struct<records:array<struct<member_guid:string,transaction_no:bigint,"
                 "survey_id:string,csat_score:int>>>")


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic, each (partition, offset) once."""
    return messages.where(F.col("topic") == topic).dropDuplicates(["partition", "offset"])


def flatten_posts(messages: DataFrame, *keep: str) -> DataFrame:
    """Post JSON to seven clean text columns beside partition and offset.

    Messages that do not parse or lack an id are dropped.  Commas are removed from the
    text, source and user fields and line feeds from the text; a null language is ''.
    The columns ``keep`` of the messages are kept as well.
    """
    p = F.from_json(F.col("value"), POST_SCHEMA).alias("p")
    parsed = messages.select("partition", "offset", *keep, p).where(F.col("p.id").isNotNull())
    return parsed.select(
        "partition", "offset", F.col("p.created_at").alias("created_at"), F.col("p.id").alias("id"),
        strip_chars(F.col("p.text"), ",\n").alias("text"),
        strip_chars(F.col("p.source"), ",").alias("source"),
        strip_chars(F.col("p.user.name"), ",").alias("user_name"),
        strip_chars(F.col("p.user.screen_name"), ",").alias("screen_name"),
        F.coalesce(strip_chars(F.col("p.user.lang"), ","), F.lit("")).alias("user_lang"), *keep)


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Each parsed post with the list of its hashtags (empty when none)."""
    return posts.select("partition", "offset", "id", hashtags(F.col("text")).alias("hashtags"))


def daily_hashtag_counts(posts: DataFrame) -> DataFrame:
    """Per UTC day and lower-cased hashtag: posts using it and total mentions."""
    tagged = (posts.select("partition", "offset",
                           F.to_date(post_timestamp(F.col("created_at"))).alias("day"),
                           F.explode(hashtags(F.col("text"))).alias("tag"))
              .where(F.col("day").isNotNull())
              .withColumn("tag", F.lower("tag")).where(F.col("tag") != ""))
    per_post = tagged.groupBy("day", "tag", "partition", "offset").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"),
                                               F.sum("n").cast("bigint").alias("mentions"))


def matched_terms(text: Column, terms: Sequence[str]) -> Column:
    """Terms (lower case) equal to some token of ``text``: lower-cased, one leading '#' off."""
    tokens = F.transform(whitespace_tokens(text), lambda t: F.regexp_replace(F.lower(t), "^#", ""))
    wanted = F.array(*[F.lit(t) for t in terms])
    return F.filter(wanted, lambda t: F.array_contains(tokens, t))


def keyword_posts(posts: DataFrame, terms: Sequence[str] = ("sale", "discount", "coupon"),
                  *keep: str) -> DataFrame:
    """Posts mentioning a tracked term, with the terms found in the terms' order."""
    return (posts.select("partition", "offset", "id", "text",
                         matched_terms(F.col("text"), terms).alias("matched"), *keep)
            .where(F.size("matched") > 0))


def post_times(posts: DataFrame) -> DataFrame:
    """Posts with their parsed event time; posts whose time does not parse are dropped."""
    return (posts.withColumn("event_ts", post_timestamp(F.col("created_at")))
            .where(F.col("event_ts").isNotNull()))


def tumbling_kpi(posts_with_time: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Posts per language in tumbling event-time windows, with first and last post time."""
    return (posts_with_time.groupBy(F.window("event_ts", size).alias("w"), "user_lang")
            .agg(F.count(F.lit(1)).alias("posts"), F.min("event_ts").alias("first_at"),
                 F.max("event_ts").alias("last_at"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user_lang", "posts", "first_at", "last_at"))


def price_events(messages: DataFrame, *keep: str) -> DataFrame:
    """First element of each message's JSON array as a typed price event.

    Empty arrays and unparsable JSON give no row; missing fields give null.
    """
    first = F.get(F.from_json(F.col("value"), PRICE_SCHEMA), 0)
    return (messages.select("partition", "offset", F.col("key").alias("store_code"),
                            first.alias("e"), *keep)
            .where(F.col("e").isNotNull())
            .select("partition", "offset", "store_code",
                    F.try_to_timestamp(F.col("e.ts")).alias("event_ts"),
                    F.col("e.action").alias("action"), F.col("e.sellPrice").alias("sell_price"),
                    F.col("e.wasPrice").alias("was_price"), *keep))


def _in_interval(start: str, end: str, ts: str = "event_ts") -> Column:
    t = F.col(ts)
    return (t >= F.lit(start).cast("timestamp")) & (t < F.lit(end).cast("timestamp"))


def rollup(df: DataFrame, ts: str, grain: str, start: str, end: str,
           sums: Sequence[str], ratios: Sequence[tuple[str, str, str]] = (),
           where: Column | None = None, fill: bool = False) -> DataFrame:
    """Sums per time bucket of the half-open interval [start, end), with sum ratios.

    ``grain`` is a ``date_trunc`` unit; rows with a null time, outside the interval or
    failing ``where`` are left out; empty buckets are omitted.  Each ratio
    ``(name, numerator, denominator)`` divides two of the sums and is null when the
    denominator is 0 or null.  With ``fill`` every bucket of the interval appears, its
    sums 0 when it holds no rows (buckets are generated, not joined from a second table).
    """
    kept = df.where(F.col(ts).isNotNull() & _in_interval(start, end, ts))
    if where is not None:
        kept = kept.where(where)
    out = kept.groupBy(F.date_trunc(grain, ts).alias(grain)).agg(
        *[F.sum(c).alias(c) for c in sums])
    if fill:
        step = F.expr(f"INTERVAL 1 {grain.upper()}")
        first = F.date_trunc(grain, F.lit(start).cast("timestamp"))
        last = F.lit(end).cast("timestamp") - step
        grid = df.sparkSession.range(1).select(
            F.explode(F.sequence(first, last, step)).alias(grain))
        out = grid.join(out, grain, "left").select(
            grain, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in sums])
    for name, num, den in ratios:
        out = out.withColumn(name, safe_ratio(F.col(num), F.col(den)))
    return out


def timeseries_rollup(events: DataFrame, start: str, end: str, grain: str = "hour",
                      action: str | None = "PENDING") -> DataFrame:
    """Sums of sell and was prices per time bucket of the half-open interval, with ratio.

    Empty buckets are omitted; the ratio is null when the was-price sum is 0 or null.
    """
    return rollup(events, "event_ts", grain, start, end, ["sell_price", "was_price"],
                  [("ratio", "sell_price", "was_price")],
                  None if action is None else F.col("action") == action)


def daily_rollup_filled(events: DataFrame, start: str, end: str) -> DataFrame:
    """Daily event count and price sums per action over every day of [start, end).

    Days without events are filled with 0 for every action seen in the interval.  The
    grid of days is generated per action (a generator, not a join of two tables).
    """
    kept = events.where(F.col("event_ts").isNotNull() & _in_interval(start, end))
    daily = (kept.where(F.col("action").isNotNull())
             .groupBy(F.to_date("event_ts").alias("day"), "action")
             .agg(F.count(F.lit(1)).alias("events"), F.sum("sell_price").alias("s"),
                  F.sum("was_price").alias("w")))
    last_day = (dt.date.fromisoformat(end[:10]) - dt.timedelta(days=1)).isoformat()
    days = F.sequence(F.lit(start[:10]).cast("date"), F.lit(last_day).cast("date"))
    grid = daily.select("action").distinct().select(F.explode(days).alias("day"), "action")
    out = grid.join(daily, ["day", "action"], "left")
    sell = F.coalesce(F.col("s"), F.lit(0.0))
    was = F.coalesce(F.col("w"), F.lit(0.0))
    return out.select("day", "action", F.coalesce(F.col("events"), F.lit(0)).alias("events"),
                      sell.alias("sell_price"), was.alias("was_price"),
                      safe_ratio(sell, was).alias("ratio"))


def survey_batches(messages: DataFrame) -> DataFrame:
    """Each survey batch as aligned arrays of transaction numbers and scores, with a count."""
    parsed = messages.select("partition", "offset", F.col("key").alias("file_name"),
                             F.from_json(F.col("value"), SURVEY_SCHEMA).alias("b"))
    recs = F.col("b.records")
    return (parsed.where(F.col("b.records").isNotNull())
            .select("partition", "offset", "file_name",
                    F.transform(recs, lambda r: r["transaction_no"]).alias("transaction_nos"),
                    F.transform(recs, lambda r: r["csat_score"]).alias("csat_scores"),
                    F.size(recs).cast("int").alias("record_count")))


def delivery_counts(messages: DataFrame) -> DataFrame:
    """Delivered, distinct and redelivered messages per topic and partition."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count_distinct("offset").alias("distinct_messages"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select("topic", "partition", "delivered", "distinct_messages",
                    (F.col("delivered") - F.col("distinct_messages")).alias("redelivered"),
                    "first_offset", "last_offset"))


# the value that each topic's messages must have, as a JSON path
NEEDED_VALUES = {"posts": "$.id", "prices": "$[0].ts", "surveys": "$.records", "experiments": "$.user"}


def unusable_reason() -> Column:
    """Why a message can't be used: unknown_topic, not_json or missing_value; null if it can.

    Experiment messages are log lines whose JSON starts at the first brace.
    """
    value = F.when(F.col("topic") == "experiments", F.regexp_extract("value", r"(?s)\{.*", 0)).otherwise(F.col("value"))
    needed = F.coalesce(*[F.when(F.col("topic") == topic, F.get_json_object(value, path))
                          for topic, path in NEEDED_VALUES.items()])
    malformed = F.get_json_object(value, "$").isNull() & (F.trim(value) != "null")
    return (F.when(~F.col("topic").isin(*NEEDED_VALUES), F.lit("unknown_topic"))
            .when(F.coalesce(malformed, F.lit(True)), F.lit("not_json"))
            .when(needed.isNull(), F.lit("missing_value")))

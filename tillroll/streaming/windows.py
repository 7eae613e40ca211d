"""Windows that are published once, when they are final, with Spark's watermark and state store.

A window is final some time after its end.  The clock is the arrival time of the messages, so a
replay of a recorded topic gives the same windows as the live stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.plans import messages
from tillroll.sinks.tables import table_exists_at
from tillroll.streaming.pipelines import _append_only, run_stream
from tillroll.streaming.topics import MAX_FILE_AGE, TOPIC_SCHEMA, read_topic

WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, user_lang string, posts bigint, first_at timestamp, last_at timestamp"
LATE_SCHEMA = "partition int, offset bigint, id bigint, user_lang string, event_ts timestamp, ts timestamp, window_start timestamp, window_end timestamp"

#: Groups of the state store.  Each holds many open windows, since every group costs a call of Python.
#: A stream must keep this number for as long as it keeps its checkpoint.
SLOTS = 256

_WINDOW = ["window_start", "window_end", "user_lang", "due"]
_TOTALS = {"posts": "sum", "first_at": "min", "last_at": "max"}


def _timed_posts(topic: DataFrame, size: str, grace: str) -> DataFrame:
    """Posts with their window, and ``due``, the moment at which it is final."""
    window = F.window("event_ts", size)
    return (messages.post_times(messages.flatten_posts(topic, "ts"))
            .select("partition", "offset", "id", "user_lang", "event_ts", "ts", window["start"].alias("window_start"), window["end"].alias("window_end"))
            .withColumn("due", F.col("window_end") + F.expr(f"INTERVAL {grace}")))


def final_windows_stream(spark: SparkSession, source: str, table: str, late_table: str, state_dir: str, size: str = "30 seconds",
                         grace: str = "10 minutes", disorder: str = "0 seconds", transport: str = "files", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> None:
    """Append each window of posts per language once to ``table``, when it is final, and late posts to ``late_table``.

    A post is late if its message arrived more than ``grace`` after its window's end.  State is kept only for
    windows that aren't final yet.  Messages may be read in another order than they arrived, by up
    to ``disorder``; windows are then published that much later.  Checkpoints live under
    ``state_dir``: a restart goes on where the stream stopped.
    """
    ends = f"{state_dir}/ends"
    if not table_exists_at(spark, ends):
        spark.createDataFrame([], TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(ends)
    marks = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", MAX_FILE_AGE).parquet(ends)
    topic = read_topic(spark, source, "posts", transport, max_files_per_trigger=max_files_per_trigger)
    posts = _timed_posts(topic, size, grace).where(F.col("ts") <= F.col("due"))
    moments = [F.unix_micros(c).alias(c) for c in ("event_ts", "window_start", "window_end", "due")]
    # the mark's group is null: it only moves the clock
    mark = marks.select("partition", "offset", F.lit(None).cast("string").alias("user_lang"), "ts", *[F.lit(None).cast("long").alias(c) for c in (
        "event_ts", "window_start", "window_end", "due")])
    rows = (posts.select("partition", "offset", "user_lang", "ts", *moments).unionByName(mark)
            .withWatermark("ts", disorder).dropDuplicates(["partition", "offset", "ts"]))

    def count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Add posts to the open windows of a slot, and give out those that are final by now."""
        if pd.isna(key[0]):
            return
        windows = pd.DataFrame(dict(zip([*_WINDOW, *_TOTALS], state.get))) if state.exists else None
        for rows in batches:
            if len(rows):
                posts = rows.assign(posts=1, first_at=rows.event_ts, last_at=rows.event_ts)[[*_WINDOW, *_TOTALS]]
                posts = posts.astype({c: "int64" for c in posts if c != "user_lang"})  # the null times of a mark make them floats
                windows = pd.concat([windows, posts]).groupby(_WINDOW, as_index=False, sort=False).agg(_TOTALS)
        now = state.getCurrentWatermarkMs()
        final = windows.due <= now * 1000
        if final.all():
            state.remove()
        else:
            still = windows[~final]
            state.update(tuple(still[c].tolist() for c in still))
            state.setTimeoutTimestamp(max(int(still.due.min()) // 1000, now + 1))
        if final.any():
            yield windows[final].drop(columns="due")

    counted = (rows.withColumn("slot", F.when(F.col("window_start").isNotNull(), F.pmod(F.hash("window_start", "user_lang"), F.lit(SLOTS))))
               .groupBy("slot").applyInPandasWithState(
                   count, "window_start bigint, window_end bigint, user_lang string, posts bigint, first_at bigint, last_at bigint",
                   ", ".join(f"{c} array<{'string' if c == 'user_lang' else 'bigint'}>" for c in [*_WINDOW, *_TOTALS]), "append",
                   GroupStateTimeout.EventTimeTimeout))
    final = counted.select(*[F.timestamp_micros(c).alias(c) if c not in ("user_lang", "posts") else F.col(c) for c in counted.columns])

    def publish(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, table, ["window_start", "user_lang"])

    def set_aside(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, late_table, ["partition", "offset"])

    late = _timed_posts(read_topic(spark, source, "posts", transport), size, grace).where(F.col("ts") > F.col("due")).drop("due")
    queries = [run_stream(late, set_aside, f"{state_dir}/late", trigger), run_stream(final, publish, f"{state_dir}/windows", trigger)]
    if trigger and "availableNow" not in trigger:
        for query in queries:
            query.awaitTermination()


def end_topic(spark: SparkSession, state_dir: str) -> None:
    """Say that a recorded topic holds no further messages: the next run publishes all windows that are still open."""
    mark = "'clock' AS topic, 0 AS partition, -1L AS offset, null AS key, null AS value, timestamp '2200-01-01' AS ts"
    spark.range(1).selectExpr(*mark.split(", ")).select("topic", "partition", "offset", F.col("key").cast("string"), F.col("value").cast("string"), "ts") \
        .coalesce(1).write.mode("append").parquet(f"{state_dir}/ends")


def windows_with_late_posts(windows: DataFrame, late: DataFrame) -> DataFrame:
    """Published windows beside the number of posts that came too late for them; some windows have only those."""
    keys = ["window_start", "window_end", "user_lang"]
    missed = late.groupBy(*keys).agg(F.count("*").alias("late_posts"))
    return windows.join(missed, keys, "full").select(
        *keys, F.coalesce("posts", F.lit(0)).alias("posts"), "first_at", "last_at", F.coalesce("late_posts", F.lit(0)).alias("late_posts"))

"""Structured Streaming jobs over topic messages and landed files.

Every job runs ``foreachBatch`` with a checkpoint: Spark's checkpoint records which
input (offsets or files) each batch covered, and the idempotent sinks of
:mod:`tillroll.streaming.sinks` make a replayed batch harmless.  A stopped job
restarted on the same checkpoint and tables therefore neither loses nor repeats rows.
Jobs run with ``availableNow`` (process what is there, then stop) by default; pass
``trigger={"processingTime": "1 minute"}`` for a continuously running job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans import messages
from tillroll.plans.retail import distinct_scans
from tillroll.sinks.tables import table_exists_at
from tillroll.streaming.sinks import append_new_by_key, rewrite_partitions, touched_partitions
from tillroll.streaming.topics import MAX_FILE_AGE, read_topic, to_messages, write_topic

TOPIC_KEYS = ["topic", "partition", "offset"]
SURVEY_RECORDS = ("array<struct<member_guid:string,transaction_no:bigint,survey_id:string,"
                  "csat_score:int>>")
SURVEY_FILE_SCHEMA = f"records {SURVEY_RECORDS}"


def stream_source(path: str) -> str:
    """A file-stream path that works for a folder or a single file (a one-character glob)."""
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def run_stream(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``df`` with a foreachBatch ``handler`` and a checkpoint; wait when finite."""
    w = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    q = w.start()
    if trigger is None or "availableNow" in trigger:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def arriving(messages: DataFrame) -> DataFrame:
    """Messages with their UTC arrival day, by which outputs are partitioned.

    A redelivered message has the day of its first copy, so a batch looks for earlier
    copies in its own days only.
    """
    return messages.withColumn("arrival_day", F.to_date("ts"))


def _append_only(batch: DataFrame, path: str, keys: Sequence[str],
                 partition_by: Sequence[str] = ()) -> None:
    """Append unseen rows of a batch when nothing later in the batch needs them."""
    append_new_by_key(batch, path, keys, partition_by, return_rows=False)


def land_messages(spark: SparkSession, source: str, table: str, checkpoint: str,
                  transport: str = "files", trigger: dict | None = None) -> StreamingQuery:
    """Land every message once, partitioned by topic and UTC arrival day."""
    stream = arriving(read_topic(spark, source, transport=transport))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, table, TOPIC_KEYS, ["topic", "arrival_day"])

    return run_stream(stream, handle, checkpoint, trigger)


def quarantine_stream(spark: SparkSession, source: str, usable: str, quarantine: str, checkpoint: str,
                      transport: str = "files", trigger: dict | None = None) -> StreamingQuery:
    """Put each message once into the table ``usable``, or into ``quarantine`` with the reason."""
    stream = arriving(read_topic(spark, source, transport=transport)).withColumn("reason", messages.unusable_reason())

    def handle(batch: DataFrame, _batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull()).drop("reason")
        _append_only(good, usable, TOPIC_KEYS, ["topic", "arrival_day"])
        _append_only(batch.where(F.col("reason").isNotNull()), quarantine, TOPIC_KEYS, ["topic", "arrival_day"])

    return run_stream(stream, handle, checkpoint, trigger)


def flatten_posts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         transport: str = "files", trigger: dict | None = None) -> StreamingQuery:
    """Parse post messages as they arrive and append each (partition, offset) once."""
    posts = messages.flatten_posts(arriving(read_topic(spark, source, "posts", transport)), "arrival_day")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, table, ["partition", "offset"], ["arrival_day"])

    return run_stream(posts, handle, checkpoint, trigger)


def publish_mirrored(batch: DataFrame, topic_path: str, topic: str,
                     key: str | None, value) -> None:
    """Publish one message per row to a files-transport topic, exactly once.

    The output message keeps the (partition, offset) of the input message it came
    from, so a replayed batch finds its messages already published, under their arrival day.
    """
    msgs = batch.select(F.lit(topic).alias("topic"), "partition", "offset", "arrival_day",
                        (F.col(key).cast("string") if key else F.lit(None).cast("string")).alias("key"),
                        value.cast("string").alias("value"), F.current_timestamp().alias("ts"))
    _append_only(msgs, topic_path, ["partition", "offset"], ["arrival_day"])


def publish(batch: DataFrame, target: str, topic: str, key: str | None, value,
            transport: str = "files", kafka_options: dict[str, str] | None = None) -> None:
    """Publish one message per row: exactly once to a files topic (mirrored positions),
    or to Kafka, where the producer's idempotence and retries give at-least-once."""
    if transport == "kafka":
        write_topic(to_messages(batch, topic, key, value), target, "kafka",
                    {"kafka.enable.idempotence": "true", "kafka.acks": "all",
                     **(kafka_options or {})})
    else:
        publish_mirrored(batch, target, topic, key, value)


def keyword_filter_stream(spark: SparkSession, source: str, out_topic: str, checkpoint: str,
                          terms: Sequence[str] = ("sale", "discount", "coupon"),
                          transport: str = "files", trigger: dict | None = None,
                          out_transport: str = "files",
                          kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Forward posts that mention a tracked term to an output topic."""
    posts = messages.flatten_posts(arriving(read_topic(spark, source, "posts", transport)), "arrival_day")
    hits = messages.keyword_posts(posts, terms, "arrival_day")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        value = F.to_json(F.struct("id", "text", "matched"))
        publish(batch, out_topic, "posts_matched", "id", value, out_transport, kafka_options)

    return run_stream(hits, handle, checkpoint, trigger)


KEYWORD_MESSAGE_SCHEMA = "id bigint, text string, matched array<string>"


def replay_prices_stream(spark: SparkSession, source: str, out_topic: str, checkpoint: str,
                         transport: str = "files", trigger: dict | None = None,
                         out_transport: str = "files",
                         kafka_options: dict[str, str] | None = None) -> StreamingQuery:
    """Publish each price message's first array element as its own typed JSON event."""
    events = messages.price_events(arriving(read_topic(spark, source, "prices", transport)), "arrival_day")

    def handle(batch: DataFrame, _batch_id: int) -> None:
        value = F.to_json(F.struct("event_ts", "action", "sell_price", "was_price"))
        publish(batch, out_topic, "price_events", "store_code", value, out_transport, kafka_options)

    return run_stream(events, handle, checkpoint, trigger)


PRICE_EVENT_SCHEMA = "event_ts timestamp, action string, sell_price double, was_price double"


def read_published(spark: SparkSession, topic_path: str, schema: str) -> DataFrame:
    """Messages of a files-transport topic with their JSON value parsed by ``schema``."""
    msgs = spark.read.schema("offset bigint, key string, value string, partition int").parquet(topic_path)
    return msgs.select("partition", "offset", "key", F.from_json("value", schema).alias("v"))


def tumbling_kpi_stream(spark: SparkSession, source: str, posts_table: str, kpi_table: str,
                        checkpoint: str, size: str = "30 seconds", transport: str = "files",
                        trigger: dict | None = None) -> StreamingQuery:
    """Posts per language in tumbling event-time windows, exact however late posts arrive.

    Posts are landed once per (partition, offset) by window day; each batch recomputes
    only the window days it touched from the landed posts, so state lives on storage
    and late posts simply update their own day.
    """
    posts = messages.post_times(messages.flatten_posts(read_topic(spark, source, "posts", transport)))
    # windows are aligned to the epoch and their size divides a day, so no window crosses
    # midnight and the event's UTC day is its window's day
    micros = spark.range(1).select(F.unix_micros(
        F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {size}"))).first()[0]
    if micros <= 0 or 86_400_000_000 % micros:
        raise ValueError(f"windows of {size} don't divide a day")
    posts = posts.withColumn("window_day", F.to_date("event_ts"))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, posts_table, ["partition", "offset"], ["window_day"])
        # all days of the batch: after a stop between the writes its posts are landed, its days not
        days = touched_partitions(batch, ["window_day"])
        rewrite_partitions(spark, days, posts_table, kpi_table, ["window_day"],
                           lambda rows: messages.tumbling_kpi(rows, size).withColumn(
                               "window_day", F.to_date("window_start")))

    return run_stream(posts, handle, checkpoint, trigger)


def store_sales_totals_stream(spark: SparkSession, source: str, schema: str, lines_table: str,
                              totals_table: str, checkpoint: str,
                              trigger: dict | None = None,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running sales totals per store and day from a stream of scan-line files.

    Lines are landed once per scan_id by visit day (copies share the day); each batch
    recomputes the totals of the days it touched, so out-of-order days update their
    own day and a repeat arriving much later is still counted once.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_source(source)).select(
        "scan_id", "store_id", "visit_date", "units", "amount")

    def totals(rows: DataFrame) -> DataFrame:
        return (distinct_scans(rows, "store_id", "visit_date", "units", "amount")
                .groupBy("store_id", "visit_date")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("units").cast("decimal(19,2)").alias("units"),
                     F.sum("amount").cast("decimal(19,2)").alias("amount")))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        _append_only(batch, lines_table, ["scan_id"], ["visit_date"])
        # all days of the batch: after a stop between the writes its lines are landed, its days not
        days = touched_partitions(batch, ["visit_date"])
        rewrite_partitions(spark, days, lines_table, totals_table, ["visit_date"], totals)

    return run_stream(lines, handle, checkpoint, trigger)


def survey_files_stream(spark: SparkSession, folder: str, out_topic: str, produced_table: str,
                        checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None,
                        sent_log: str | None = None) -> StreamingQuery:
    """Read each new multi-line JSON survey file once and publish its records keyed by
    file name; append the producer's per-file counts.

    The file source's checkpoint records which files were read (late files with older
    names included).  The produced time comes from the sender's log (``file_name``,
    ``sent_at``) if there is one, else it is the file's modification time.  Both outputs
    are partitioned by its day.
    """
    reader = (spark.readStream.schema(SURVEY_FILE_SCHEMA).option("multiLine", True)
              .option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.json(folder).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("produced_at"), "records")
    scores = F.filter(F.transform("records", lambda r: r["csat_score"]), lambda x: x.isNotNull())

    def handle(batch: DataFrame, _batch_id: int) -> None:
        if sent_log:
            sent = spark.read.parquet(sent_log).groupBy("file_name").agg(F.min("sent_at").alias("sent_at"))
            batch = (batch.join(sent, "file_name", "left")
                     .withColumn("produced_at", F.coalesce("sent_at", "produced_at")))
        # used twice below; a recomputation would re-read the same immutable files
        batch = batch.withColumn("day", F.to_date("produced_at")).persist()
        per_file = batch.select(
            "file_name", "produced_at", "day", "records",
            F.size("records").cast("int").alias("record_count"),
            F.when(F.size(scores) > 0, F.aggregate(scores, F.lit(0).cast("bigint"),
                                                   lambda a, x: a + x)).alias("score_sum"))
        msgs = per_file.select(F.lit("survey_records").alias("topic"),
                               F.col("file_name").alias("key"),
                               F.to_json(F.struct("records")).alias("value"),
                               F.col("produced_at").alias("ts"), "day")
        _append_only(msgs, out_topic, ["key"], ["day"])
        counts = per_file.select("file_name", "record_count", "score_sum",
                                 F.col("record_count").cast("bigint").alias("produced_count"),
                                 "produced_at", "day")
        _append_only(counts, produced_table, ["file_name"], ["day"])
        batch.unpersist()

    return run_stream(files, handle, checkpoint, trigger)


def survey_consumer_stream(spark: SparkSession, topic_path: str, consumed_table: str,
                           checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count the records of each published survey message, once per file key."""
    msgs = (spark.readStream.schema("topic string, key string, value string, ts timestamp")
            .option("maxFileAge", MAX_FILE_AGE).parquet(topic_path))
    parsed = msgs.select(F.col("key").alias("file_name"), F.to_date("ts").alias("day"),
                         F.from_json("value", f"struct<records:{SURVEY_RECORDS}>")
                         .alias("b"))

    def handle(batch: DataFrame, _batch_id: int) -> None:
        counts = batch.select("file_name", "day", F.size("b.records").cast("bigint").alias("consumed_count"),
                              F.current_timestamp().alias("consumed_at"))
        _append_only(counts, consumed_table, ["file_name"], ["day"])

    return run_stream(parsed, handle, checkpoint, trigger)


def delivery_audit(spark: SparkSession, produced_table: str, consumed_table: str) -> DataFrame:
    """Per file: records produced and consumed with their times (consumer side null
    until consumed)."""
    produced = spark.read.parquet(produced_table).select("file_name", "produced_count", "produced_at")
    if table_exists_at(spark, consumed_table):
        consumed = spark.read.parquet(consumed_table).groupBy("file_name").agg(
            F.sum("consumed_count").cast("bigint").alias("consumed_count"),
            F.max("consumed_at").alias("consumed_at"))
    else:
        consumed = spark.createDataFrame([], "file_name string, consumed_count bigint, "
                                             "consumed_at timestamp")
    return produced.join(consumed, "file_name", "left").select(
        "file_name", "produced_count", "produced_at", "consumed_count", "consumed_at")


"""Topic transports with one row shape: ``topic, partition, offset, key, value, ts``.

Two transports are supported:

* ``kafka``: Spark's Kafka source and sink (needs the Kafka connector on the classpath);
* ``files``: a folder of Parquet files in topic row shape, read as a file stream.  It is
  the transport used where no broker is available, and it behaves like a topic
  replayed from the earliest position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

TOPIC_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                "ts timestamp")

# Files older than this relative to the newest seen file are still picked up, so
# late files are never skipped.
MAX_FILE_AGE = "36500d"


def read_topic(spark: SparkSession, source: str, topic: str | None = None,
               transport: str = "files", starting: str = "earliest",
               max_files_per_trigger: int | None = None,
               kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a stream in topic row shape.

    ``source`` is the folder (files) or the bootstrap servers (kafka).  With the files
    transport a ``topic`` filter selects one topic from a folder holding several.
    """
    if transport == "kafka":
        df = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
              .option("subscribe", topic).option("startingOffsets", starting)
              .options(**(kafka_options or {})).load())
        return df.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"),
                         F.col("timestamp").alias("ts"))
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(source)
    return df.where(F.col("topic") == topic) if topic else df


def to_messages(df: DataFrame, topic: str, key: Column | str | None, value: Column) -> DataFrame:
    """Rows as messages: a key (may be null) and a string value, for :func:`write_topic`."""
    k = F.col(key) if isinstance(key, str) else key
    return df.select(F.lit(topic).alias("topic"),
                     (k.cast("string") if k is not None else F.lit(None).cast("string")).alias("key"),
                     value.cast("string").alias("value"))


def write_topic(messages: DataFrame, target: str, transport: str = "files",
                kafka_options: dict[str, str] | None = None, partitions: int = 8) -> None:
    """Publish a batch of messages (``topic, key, value``).

    With kafka the broker assigns partitions and offsets (acks and retries are producer
    options).  With files the batch is appended as Parquet in topic row shape: the
    partition is the key's hash modulo ``partitions`` (null keys go to 0) and offsets
    are unique and above every offset already in the folder, so readers can identify
    and deduplicate messages by (topic, partition, offset) as with a broker.
    """
    if transport == "kafka":
        (messages.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).options(**(kafka_options or {})).save())
        return
    spark = messages.sparkSession
    try:
        last = spark.read.parquet(target).agg(F.max("offset")).first()[0]
    except AnalysisException:
        last = None
    base = (last if last is not None else -1) + 1
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int")
    (messages.select("topic", part.alias("partition"),
                     (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
                     "key", "value", F.current_timestamp().alias("ts"))
     .write.mode("append").parquet(target))

"""Replay the lines of text files as topic messages, no faster than a set rate."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.streaming.pipelines import run_stream
from tillroll.streaming.sinks import append_new_by_key
from tillroll.streaming.topics import MAX_FILE_AGE

#: Bits of an offset that number the lines of one task; those above hold the batch.
LINE_BITS = 33


def replay_lines_stream(spark: SparkSession, folder: str, out_topic: str, checkpoint: str, topic: str,
                        key: Column | None = None, lines_per_second: float | None = None,
                        files_per_batch: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Publish each line of the files in ``folder`` once, as a message of a files topic.

    ``key`` is an expression over the line, named ``value``.  Every line is a message, empty
    ones too.  A task's lines keep their order: the task is the message's partition, and its
    offset grows with the batch and the line.  Spark's checkpoint fixes the files of a batch, so a
    batch that is repeated after a stop finds its messages published, provided that
    ``spark.sql.files.maxPartitionBytes`` is still the same.

    With ``lines_per_second`` a batch holds up the next one until its lines have had their time.
    The rate holds on average; smaller files or fewer ``files_per_batch`` make it smoother.
    """
    if lines_per_second is not None and lines_per_second <= 0:
        raise ValueError("the rate must be above zero")
    lines = (spark.readStream.option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", files_per_batch)
             .text(folder))

    def handle(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        line = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << LINE_BITS) - 1))
        messages = batch.select(
            F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"), (F.lit(batch_id << LINE_BITS) + line).alias("offset"),
            (F.lit(None) if key is None else key).cast("string").alias("key"), "value", F.current_timestamp().alias("ts"),
            F.lit(batch_id).cast("long").alias("batch"))
        append_new_by_key(messages, out_topic, ["partition", "offset"], ["batch"], return_rows=False)
        if lines_per_second:
            time.sleep(max(0.0, began + batch.count() / lines_per_second - time.monotonic()))

    return run_stream(lines, handle, checkpoint, trigger)

"""Lines of text files become messages once, in order and at the set rate."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from test_streaming import _forget_last_commit
from tillroll.streaming.replay import replay_lines_stream
from tillroll.streaming.topics import TOPIC_SCHEMA, read_topic

# log lines made up for the test: repeated, empty, with a separator only, and not ASCII
FILES = [["7|tea", "7|tea", "", "8|jam"], ["|", "9|pão"], ["7|rye"]]


def _write(folder, number):
    folder.mkdir(exist_ok=True)
    (folder / f"{number}.log").write_text("".join(f"{x}\n" for x in FILES[number]), encoding="utf-8")


def _published(spark, topic):
    rows = spark.read.schema(TOPIC_SCHEMA).parquet(topic).orderBy("partition", "offset").collect()
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    return rows


def test_lines_are_published_once_and_in_order(spark, tmp_path):
    folder, topic, checkpoint = tmp_path / "in", str(tmp_path / "topic"), str(tmp_path / "state")
    key = F.split("value", r"\|")[0]
    for number in range(3):
        _write(folder, number)
        replay_lines_stream(spark, str(folder), topic, checkpoint, "orders", key)
    assert [r.value for r in _published(spark, topic)] == sum(FILES, [])
    _forget_last_commit(checkpoint)  # as after a stop between the write and its commit
    replay_lines_stream(spark, str(folder), topic, checkpoint, "orders", key)
    rows = _published(spark, topic)
    assert [r.value for r in rows] == sum(FILES, [])
    assert [r.key for r in rows] == ["7", "7", "", "8", "", "9", "7"]
    stream = read_topic(spark, topic, "orders")
    assert stream.isStreaming and stream.columns[:6] == ["topic", "partition", "offset", "key", "value", "ts"]


def test_batches_wait_for_their_time(spark, tmp_path):
    for number in range(3):
        _write(tmp_path / "in", number)
    began = time.monotonic()
    replay_lines_stream(spark, str(tmp_path / "in"), str(tmp_path / "topic"), str(tmp_path / "state"), "orders", lines_per_second=0.7)
    assert time.monotonic() - began >= 7 / 0.7
    assert all(r.key is None for r in _published(spark, str(tmp_path / "topic")))
    with pytest.raises(ValueError):
        replay_lines_stream(spark, "in", "topic", "state", "orders", lines_per_second=0)

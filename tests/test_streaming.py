"""Streams restarted on the same checkpoint, and replayed batches, give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from tillroll.jobs import streams
from tillroll.plans import messages
from tillroll.plans.retail import store_item_daily_sales
from tillroll.plans.warehouse import SALES_SCHEMA
from tillroll.streaming import pipelines as p
from tillroll.streaming import windows


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``folder`` (one call per file, so they arrive apart)."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint):
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    crc = f"{commits}/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_land_messages_restart_and_replay(spark, odd_dir, scratch_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_messages.parquet")
    src, ck, table = f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/landed"
    _split(raw, src, 2, "ts")
    p.land_messages(spark, src, table, ck)
    # more messages arrive, including redelivered copies of earlier ones
    raw.orderBy("ts").limit(50).coalesce(1).write.mode("append").parquet(src)
    p.land_messages(spark, src, table, ck)
    _forget_last_commit(ck)
    p.land_messages(spark, src, table, ck)
    got = spark.read.parquet(table).select("topic", F.col("partition").cast("int"), "offset", "key",
                                           "value", "ts")
    assert spark_rows(got) == spark_rows(raw.distinct())


def test_store_totals_restart_and_replay(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/scan_lines.parquet")
    src, ck = f"{scratch_dir}/src", f"{scratch_dir}/ck"
    lines_t, totals_t = f"{scratch_dir}/lines", f"{scratch_dir}/totals"
    _split(lines, src, 3, "scan_id")
    schema = ", ".join(f"`{n}` {t}" for n, t in SALES_SCHEMA)
    p.store_sales_totals_stream(spark, src, schema, lines_t, totals_t, ck, max_files_per_trigger=1)
    lines.limit(40).coalesce(1).write.mode("append").parquet(src)
    p.store_sales_totals_stream(spark, src, schema, lines_t, totals_t, ck)
    _forget_last_commit(ck)
    p.store_sales_totals_stream(spark, src, schema, lines_t, totals_t, ck)
    got = spark.read.parquet(totals_t).select("store_id", F.col("visit_date").cast("date"), "lines",
                                              "units", "amount")
    expected = (store_item_daily_sales(lines).groupBy("store_id", "visit_date")
                .agg(F.sum("lines").alias("lines"),
                     F.sum("units").cast("decimal(19,2)").alias("units"),
                     F.sum("amount").cast("decimal(19,2)").alias("amount")))
    assert spark_rows(got) == spark_rows(expected)


def test_tumbling_kpi_restart_equals_batch(spark, odd_dir, scratch_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_messages.parquet")
    src, ck = f"{scratch_dir}/src", f"{scratch_dir}/ck"
    _split(raw, src, 3, "offset")
    posts_t, kpi_t = f"{scratch_dir}/posts", f"{scratch_dir}/kpi"
    p.tumbling_kpi_stream(spark, src, posts_t, kpi_t, ck)
    raw.limit(30).coalesce(1).write.mode("append").parquet(src)
    _forget_last_commit(ck)
    p.tumbling_kpi_stream(spark, src, posts_t, kpi_t, ck)
    got = spark.read.parquet(kpi_t).drop("window_day")
    posts = messages.flatten_posts(messages.topic_messages(raw, "posts"))
    expected = messages.tumbling_kpi(messages.post_times(posts))
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_survey_files_once_with_late_files(spark, scratch_dir):
    import json

    folder = f"{scratch_dir}/files"
    os.makedirs(folder)

    def put(name, records, mtime):
        path = f"{folder}/{name}"
        with open(path, "w") as fh:
            json.dump({"records": records}, fh, indent=2)
        os.utime(path, (mtime, mtime))

    # made-up survey batches; the second run sees a late file with an older name
    put("file_100.json", [{"transaction_no": 1, "csat_score": 5}, {"transaction_no": 2, "csat_score": None}], 1000)
    put("file_200.json", [], 2000)
    topic, produced, consumed = f"{scratch_dir}/t", f"{scratch_dir}/prod", f"{scratch_dir}/cons"
    p.survey_files_stream(spark, folder, topic, produced, f"{scratch_dir}/ck1")
    put("file_050.json", [{"transaction_no": 3, "csat_score": 9}], 500)
    p.survey_files_stream(spark, folder, topic, produced, f"{scratch_dir}/ck1")
    p.survey_consumer_stream(spark, topic, consumed, f"{scratch_dir}/ck2")
    audit = {r.file_name: r for r in p.delivery_audit(spark, produced, consumed).collect()}
    assert set(audit) == {"file_100.json", "file_200.json", "file_050.json"}
    assert all(r.produced_count == r.consumed_count for r in audit.values())
    prod = {r.file_name: (r.record_count, r.score_sum) for r in spark.read.parquet(produced).collect()}
    assert prod == {"file_100.json": (2, 5), "file_200.json": (0, None), "file_050.json": (1, 9)}


def test_files_topic_round_trip(spark, scratch_dir):
    from tillroll.streaming.topics import TOPIC_SCHEMA, read_topic, to_messages, write_topic

    # made-up messages published in two batches to a files-transport topic
    rows = spark.createDataFrame([(i, f"k{i % 3}" if i % 4 else None) for i in range(20)],
                                 "id int, k string")
    target = f"{scratch_dir}/topic"
    write_topic(to_messages(rows.where("id < 10"), "t", "k", F.to_json(F.struct("id"))), target)
    write_topic(to_messages(rows.where("id >= 10"), "t", "k", F.to_json(F.struct("id"))), target)
    back = spark.read.schema(TOPIC_SCHEMA).parquet(target).collect()
    assert len(back) == 20
    assert len({(r.topic, r.partition, r.offset) for r in back}) == 20
    first = [r.offset for r in back if int(r.value[6:-1]) < 10]
    later = [r.offset for r in back if int(r.value[6:-1]) >= 10]
    assert max(first) < min(later)
    stream = read_topic(spark, target, "t")
    got = []
    q = stream.writeStream.foreachBatch(lambda df, _: got.extend(df.collect())) \
        .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    assert len(got) == 20


def test_final_windows_are_published_once(spark, odd_dir, scratch_dir):
    """Divided into files read one by one, stopped in between and replayed: still the windows of a single run."""
    raw = spark.read.parquet(f"{odd_dir}/raw_messages.parquet").where("topic = 'posts'")
    src, places = f"{scratch_dir}/src", [f"{scratch_dir}/{x}" for x in ("windows", "late", "state")]
    _split(raw, src, 4, "ts")
    windows.final_windows_stream(spark, src, *places, max_files_per_trigger=1)
    early = spark_rows(spark.read.parquet(places[0]))
    raw.orderBy("ts").limit(30).coalesce(1).write.mode("append").parquet(src)  # delivered again
    windows.final_windows_stream(spark, src, *places)
    _forget_last_commit(f"{places[2]}/windows")
    windows.end_topic(spark, places[2])
    windows.final_windows_stream(spark, src, *places)
    published = spark.read.parquet(places[0])
    assert early and not early - spark_rows(published)
    got = windows.windows_with_late_posts(published, spark.read.parquet(places[1]))
    whole = streams.final_post_windows(spark, odd_dir)
    assert spark_rows(got) == spark_rows(whole.select(*got.columns))
    assert got.agg(F.sum(F.col("posts") + F.col("late_posts"))).first()[0] == streams.tumbling_post_kpi(spark, odd_dir).agg(F.sum("posts")).first()[0]


def test_open_windows_share_groups_of_the_state_store(spark, scratch_dir, monkeypatch):
    # made-up posts: two a minute, in one window, some without a language
    post = ("format_string('{\"created_at\": \"%s +0000 2024\", \"id\": %d, \"text\": \"x\", \"source\": \"y\", \"user\": {\"name\": \"n\", \"screen_name\": \"s\"%s}}', "
            "date_format(ts, 'EEE MMM dd HH:mm:ss'), id, if(id div 2 % 5 = 0, '', ', \"lang\": \"en\"'))")
    topic = (spark.range(1200).withColumn("ts", F.expr("timestamp_seconds(1704067200 + id div 2 * 60 + id % 2 * 10)"))
             .selectExpr("'posts' AS topic", "0 AS partition", "id AS offset", "'k' AS key", f"{post} AS value", "ts"))
    topic.coalesce(1).write.parquet(f"{scratch_dir}/src")
    queries, places = [], [f"{scratch_dir}/{x}" for x in ("windows", "late", "state")]
    monkeypatch.setattr(windows, "run_stream", lambda *a: queries.append(p.run_stream(*a)) or queries[-1])
    windows.final_windows_stream(spark, f"{scratch_dir}/src", *places)
    groups = [o["numRowsTotal"] for q in queries for x in q.recentProgress for o in x["stateOperators"] if o["operatorName"] == "applyInPandasWithState"]
    assert 0 < max(groups) <= windows.SLOTS
    windows.end_topic(spark, places[2])
    windows.final_windows_stream(spark, f"{scratch_dir}/src", *places)
    got = {(r.start, r.user_lang, r.posts, r.last - r.first) for r in spark.read.parquet(places[0]).selectExpr(
        "unix_seconds(window_start) AS start", "user_lang", "posts", "unix_seconds(first_at) AS first", "unix_seconds(last_at) AS last").collect()}
    assert got == {(1704067200 + i * 60, "" if i % 5 == 0 else "en", 2, 10) for i in range(600)}


def test_topics_without_posts_give_no_rows(spark, odd_dir, scratch_dir):
    spark.read.parquet(f"{odd_dir}/raw_messages.parquet").where("topic = 'prices'").write.parquet(f"{scratch_dir}/raw_messages.parquet")
    for job in (streams.flatten_posts, streams.tumbling_post_kpi, streams.final_post_windows):
        assert job(spark, scratch_dir).collect() == []

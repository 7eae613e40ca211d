"""Streaming jobs over the tables folder: the topic table ``raw_messages`` and the sales
lines ``scan_lines`` are read as streams of files.

Each job runs its stream to completion (``availableNow``) with a fresh checkpoint and
target tables under the shared work area, then returns the target table's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.messages import POSTS_SQL, PRICES_SQL
from tillroll.plans.warehouse import SALES_SCHEMA
from tillroll.session import new_run_dir
from tillroll.sinks.tables import table_exists_at
from tillroll.streaming import pipelines as p
from tillroll.streaming import windows


def _topic_source(tables_dir: str) -> str:
    return p.stream_source(f"{tables_dir.rstrip('/')}/raw_messages.parquet")


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table that a stream wrote; empty if the topic had nothing for it."""
    return spark.read.schema(schema).parquet(path) if table_exists_at(spark, path) else spark.createDataFrame([], schema)


def land_topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the topic table and lands each message once, by topic and arrival day."""
    run = new_run_dir(spark, "land_topic_messages")
    p.land_messages(spark, _topic_source(tables_dir), f"{run}/landed", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/landed").select(
        "topic", F.col("partition").cast("int"), "offset", "key", "value", "ts",
        F.col("arrival_day").cast("date"))


LAND_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, ts, CAST(ts AS DATE) AS arrival_day
FROM raw_messages
"""


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams post messages, parses and cleans them, and appends each message once."""
    run = new_run_dir(spark, "flatten_posts")
    p.flatten_posts_stream(spark, _topic_source(tables_dir), f"{run}/posts", f"{run}/checkpoint")
    columns = ("partition int, offset bigint, created_at string, id bigint, text string, source string, "
               "user_name string, screen_name string, user_lang string")
    return _written(spark, f"{run}/posts", columns).select(
        F.col("partition").cast("int"), "offset", "created_at", "id", "text", "source",
        "user_name", "screen_name", "user_lang")


FLATTEN_POSTS_SQL = POSTS_SQL + "SELECT * FROM p"


def keyword_post_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams posts and publishes those mentioning a tracked term to an output topic."""
    run = new_run_dir(spark, "keyword_post_filter")
    p.keyword_filter_stream(spark, _topic_source(tables_dir), f"{run}/out_topic", f"{run}/checkpoint")
    out = p.read_published(spark, f"{run}/out_topic", p.KEYWORD_MESSAGE_SCHEMA)
    return out.select(F.col("partition").cast("int"), "offset", F.col("v.id").alias("id"),
                      F.col("v.text").alias("text"), F.col("v.matched").alias("matched"))


KEYWORD_POST_FILTER_SQL = POSTS_SQL + """
, t AS (SELECT partition, "offset", id, text,
               list_transform(list_filter(regexp_split_to_array(text, '\\s+'), lambda x: x <> ''),
                              lambda x: regexp_replace(lower(x), '^#', '')) AS toks FROM p),
hits AS (SELECT partition, "offset", id, text,
                list_filter(['sale', 'discount', 'coupon'], lambda w: list_contains(toks, w)) AS matched
         FROM t)
SELECT * FROM hits WHERE len(matched) > 0
"""


def replay_price_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams price messages and publishes each first array element as a typed event."""
    run = new_run_dir(spark, "replay_price_events")
    p.replay_prices_stream(spark, _topic_source(tables_dir), f"{run}/out_topic", f"{run}/checkpoint")
    out = p.read_published(spark, f"{run}/out_topic", p.PRICE_EVENT_SCHEMA)
    return out.select(F.col("partition").cast("int"), "offset", F.col("key").alias("store_code"),
                      F.col("v.event_ts").alias("event_ts"), F.col("v.action").alias("action"),
                      F.col("v.sell_price").alias("sell_price"),
                      F.col("v.was_price").alias("was_price"))


REPLAY_PRICE_EVENTS_SQL = PRICES_SQL + "SELECT * FROM ev"


def tumbling_post_kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language in 30-second event-time windows, exact however late posts arrive."""
    run = new_run_dir(spark, "tumbling_post_kpi")
    p.tumbling_kpi_stream(spark, _topic_source(tables_dir), f"{run}/posts", f"{run}/kpi",
                          f"{run}/checkpoint")
    return _written(spark, f"{run}/kpi", windows.WINDOW_SCHEMA).select(
        "window_start", "window_end", "user_lang", "posts", "first_at", "last_at")


TUMBLING_POST_KPI_SQL = POSTS_SQL + """
, t AS (SELECT user_lang,
               CASE WHEN regexp_matches(created_at,
                    '^[A-Za-z]{3} [A-Za-z]{3} \\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}$')
                    THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END AS e FROM p),
w AS (SELECT user_lang, e, to_timestamp(floor(epoch(e) / 30) * 30) AS ws FROM t WHERE e IS NOT NULL)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, user_lang, count(*) AS posts,
       min(e) AS first_at, max(e) AS last_at
FROM w GROUP BY ws, user_lang
"""


def final_post_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per language and 30-second window, published once 10 minutes after its end, and the posts that came later."""
    run = new_run_dir(spark, "final_post_windows")
    places = _topic_source(tables_dir), f"{run}/windows", f"{run}/late", f"{run}/state"
    windows.final_windows_stream(spark, *places)
    windows.end_topic(spark, f"{run}/state")
    windows.final_windows_stream(spark, *places)
    return windows.windows_with_late_posts(_written(spark, f"{run}/windows", windows.WINDOW_SCHEMA), _written(spark, f"{run}/late", windows.LATE_SCHEMA))


FINAL_POST_WINDOWS_SQL = POSTS_SQL + """
, t AS (SELECT p.user_lang, m.ts, try_strptime(substr(p.created_at, 5), '%b %d %H:%M:%S %z %Y') AS e
        FROM p JOIN (SELECT DISTINCT partition, "offset", ts FROM raw_messages WHERE topic = 'posts') m USING (partition, "offset")
        WHERE regexp_matches(p.created_at, '^[A-Za-z]{3} [A-Za-z]{3} \\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}$')),
w AS (SELECT user_lang, ts, e, to_timestamp(floor(epoch(e) / 30) * 30) AS ws FROM t WHERE e IS NOT NULL),
d AS (SELECT *, CAST(ts AS TIMESTAMP) <= CAST(ws AS TIMESTAMP) + INTERVAL 630 SECOND AS in_time FROM w)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS window_end, user_lang, count(*) FILTER (in_time) AS posts,
       min(e) FILTER (in_time) AS first_at, max(e) FILTER (in_time) AS last_at, count(*) FILTER (NOT in_time) AS late_posts
FROM d GROUP BY ws, user_lang
"""


def streaming_store_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams scan lines and keeps per store and day totals, each line counted once."""
    run = new_run_dir(spark, "store_sales_totals")
    schema = ", ".join(f"`{n}` {t}" for n, t in SALES_SCHEMA)
    p.store_sales_totals_stream(spark, f"{tables_dir.rstrip('/')}/scan_lines.parquet", schema,
                                f"{run}/lines", f"{run}/totals", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/totals").select(
        "store_id", F.col("visit_date").cast("date"), "lines", "units", "amount")


STREAMING_STORE_SALES_TOTALS_SQL = """
SELECT store_id, visit_date, count(*) AS lines, CAST(sum(units) AS DECIMAL(19,2)) AS units,
       CAST(sum(amount) AS DECIMAL(19,2)) AS amount
FROM (SELECT DISTINCT * FROM scan_lines) GROUP BY 1, 2
"""


def quarantine_unusable_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams all topics into usable messages and a quarantine; returns the quarantine."""
    run = new_run_dir(spark, "quarantine")
    p.quarantine_stream(spark, _topic_source(tables_dir), f"{run}/usable", f"{run}/quarantine", f"{run}/checkpoint")
    columns = "topic string, partition int, offset bigint, reason string, key string, value string, ts timestamp"
    return spark.read.schema(columns).parquet(f"{run}/quarantine").select(
        "topic", "partition", "offset", "reason", "key", "value", "ts")


QUARANTINE_UNUSABLE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") *,
                  CASE WHEN topic = 'experiments' THEN regexp_extract(value, '(?s)\\{.*') ELSE value END AS j
           FROM raw_messages),
v AS (SELECT *, CASE WHEN json_valid(j) THEN CAST(j AS JSON) END AS v FROM m),
r AS (SELECT *, CASE WHEN topic NOT IN ('posts', 'prices', 'surveys', 'experiments') THEN 'unknown_topic'
                     WHEN v IS NULL THEN 'not_json'
                     WHEN CASE topic WHEN 'posts' THEN v->>'$.id' WHEN 'prices' THEN v->>'$[0].ts'
                                     WHEN 'surveys' THEN v->>'$.records' ELSE v->>'$.user' END IS NULL
                     THEN 'missing_value' END AS reason FROM v)
SELECT topic, partition, "offset", reason, key, value, ts FROM r WHERE reason IS NOT NULL
"""

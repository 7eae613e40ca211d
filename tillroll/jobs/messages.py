"""Topic message jobs over ``raw_messages`` (posts, prices, surveys, delivery counts).

These are the batch readings of the topics; ``tillroll.streaming`` runs the same
transforms over a message stream with restartable, exactly-once sinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import messages
from tillroll.session import read_table


def _topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return messages.topic_messages(read_table(spark, tables_dir, "raw_messages"), topic)


def parsed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All post messages of the topic table, parsed and cleaned (batch reading)."""
    return messages.flatten_posts(_topic(spark, tables_dir, "posts"))


POSTS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM raw_messages
           WHERE topic = 'posts'),
j AS (SELECT partition, "offset", CAST(value AS JSON) AS v FROM m WHERE json_valid(value)),
p AS (SELECT partition, "offset", v->>'$.created_at' AS created_at, TRY_CAST(v->>'$.id' AS BIGINT) AS id,
             translate(v->>'$.text', ',' || chr(10), '') AS text,
             translate(v->>'$.source', ',', '') AS source,
             translate(v->>'$.user.name', ',', '') AS user_name,
             translate(v->>'$.user.screen_name', ',', '') AS screen_name,
             coalesce(translate(v->>'$.user.lang', ',', ''), '') AS user_lang
      FROM j WHERE TRY_CAST(v->>'$.id' AS BIGINT) IS NOT NULL)
"""

PARSED_POSTS_SQL = POSTS_SQL + "SELECT * FROM p"


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed post with the list of its hashtags."""
    return messages.post_hashtags(parsed_posts(spark, tables_dir))


_TAGS_SQL = POSTS_SQL + """
, t AS (SELECT partition, "offset", id, created_at,
               list_transform(list_filter(regexp_split_to_array(text, '\\s+'),
                                          lambda x: starts_with(x, '#')), lambda x: substr(x, 2)) AS hashtags
        FROM p)
"""

POST_HASHTAGS_SQL = _TAGS_SQL + 'SELECT partition, "offset", id, hashtags FROM t'


def daily_hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and mentions per UTC day and lower-cased hashtag."""
    return messages.daily_hashtag_counts(parsed_posts(spark, tables_dir))


DAILY_HASHTAG_COUNTS_SQL = _TAGS_SQL + """
, d AS (SELECT partition, "offset",
               CASE WHEN regexp_matches(created_at,
                    '^[A-Za-z]{3} [A-Za-z]{3} \\d{2} \\d{2}:\\d{2}:\\d{2} [+-]\\d{4} \\d{4}$')
                    THEN CAST(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') AS DATE) END AS day,
               lower(unnest(hashtags)) AS tag
        FROM t),
pp AS (SELECT day, tag, partition, "offset", count(*) AS n FROM d
       WHERE day IS NOT NULL AND tag <> '' GROUP BY ALL)
SELECT day, tag, count(*) AS posts, CAST(sum(n) AS BIGINT) AS mentions FROM pp GROUP BY 1, 2
"""


def _price_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.price_events(_topic(spark, tables_dir, "prices"))


def hourly_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sums of sell and was prices of pending price events in a month, with ratio."""
    return messages.timeseries_rollup(_price_events(spark, tables_dir), "2024-01-11T00:00:00Z",
                                      "2024-02-11T00:00:00Z", grain="hour", action="PENDING")


PRICES_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value FROM raw_messages
           WHERE topic = 'prices'),
j AS (SELECT partition, "offset", key, CAST(value AS JSON)->'$[0]' AS e FROM m
      WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'ARRAY'
        AND json_array_length(CAST(value AS JSON)) > 0),
ev AS (SELECT partition, "offset", key AS store_code, TRY_CAST(e->>'$.ts' AS TIMESTAMPTZ) AS event_ts,
              e->>'$.action' AS action, TRY_CAST(e->>'$.sellPrice' AS DOUBLE) AS sell_price,
              TRY_CAST(e->>'$.wasPrice' AS DOUBLE) AS was_price
       FROM j)
"""

HOURLY_PRICE_ROLLUP_SQL = PRICES_SQL + """
SELECT date_trunc('hour', event_ts) AS hour, sum(sell_price) AS sell_price, sum(was_price) AS was_price,
       CASE WHEN sum(was_price) IS NULL OR sum(was_price) = 0 THEN NULL
            ELSE sum(sell_price) / sum(was_price) END AS ratio
FROM ev
WHERE event_ts IS NOT NULL AND action = 'PENDING'
  AND event_ts >= TIMESTAMPTZ '2024-01-11 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-02-11 00:00:00+00'
GROUP BY 1
"""


def daily_price_rollup_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily price sums per action over the quarter, empty days filled with zero."""
    return messages.daily_rollup_filled(_price_events(spark, tables_dir), "2024-01-01T00:00:00Z",
                                        "2024-04-01T00:00:00Z")


DAILY_PRICE_ROLLUP_FILLED_SQL = PRICES_SQL + """
, k AS (SELECT * FROM ev WHERE event_ts IS NOT NULL
          AND event_ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2024-04-01 00:00:00+00'),
acts AS (SELECT DISTINCT action FROM k WHERE action IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31',
                                                            INTERVAL 1 DAY) g(d)),
agg AS (SELECT CAST(event_ts AS DATE) AS day, action, count(*) AS events, sum(sell_price) AS s,
               sum(was_price) AS w FROM k WHERE action IS NOT NULL GROUP BY 1, 2)
SELECT days.day, acts.action, coalesce(agg.events, 0) AS events, coalesce(agg.s, 0.0) AS sell_price,
       coalesce(agg.w, 0.0) AS was_price,
       CASE WHEN coalesce(agg.w, 0.0) = 0 THEN NULL ELSE coalesce(agg.s, 0.0) / agg.w END AS ratio
FROM days CROSS JOIN acts LEFT JOIN agg ON agg.day = days.day AND agg.action = acts.action
"""


def survey_batch_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey batch as aligned arrays of transaction numbers and scores, with a count."""
    return messages.survey_batches(_topic(spark, tables_dir, "surveys"))


SURVEY_BATCH_ARRAYS_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value FROM raw_messages
           WHERE topic = 'surveys'),
b AS (SELECT partition, "offset", key AS file_name,
             json_transform(value, '{"records":[{"transaction_no":"BIGINT","csat_score":"INTEGER"}]}') AS b
      FROM m WHERE json_valid(value))
SELECT partition, "offset", file_name, list_transform(b.records, lambda r: r.transaction_no) AS transaction_nos,
       list_transform(b.records, lambda r: r.csat_score) AS csat_scores,
       CAST(len(b.records) AS INT) AS record_count
FROM b WHERE b.records IS NOT NULL
"""


def dedupe_redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered, distinct and redelivered messages per topic and partition."""
    return messages.delivery_counts(read_table(spark, tables_dir, "raw_messages"))


DEDUPE_REDELIVERED_MESSAGES_SQL = """
SELECT topic, partition, count(*) AS delivered, count(DISTINCT "offset") AS distinct_messages,
       count(*) - count(DISTINCT "offset") AS redelivered, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM raw_messages GROUP BY 1, 2
"""

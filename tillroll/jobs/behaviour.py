"""Behaviour jobs: page sessions over ``events`` and experiment assignments from the
experiment log topic of ``raw_messages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import behaviour
from tillroll.plans.messages import topic_messages
from tillroll.session import read_table


def page_sessions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per page and day (a gap over 10 minute boundaries ends a session)."""
    views = behaviour.page_views(read_table(spark, tables_dir, "events"))
    return behaviour.sessions_per_day(views, gap_minutes=10)


_MINUTES_SQL = """
WITH v AS (SELECT event_type AS page, CAST(ts AS DATE) AS day, user_id, ts,
                  date_trunc('minute', ts) AS minute
           FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL),
m AS (SELECT page, day, user_id, minute, count(*) AS views, min(ts) AS first_ts, max(ts) AS last_ts
      FROM v GROUP BY ALL),
e AS (SELECT *, lead(minute) OVER (PARTITION BY page, day, user_id ORDER BY minute) AS nxt FROM m),
f AS (SELECT *, (nxt IS NULL OR date_diff('minute', minute, nxt) > 10) AS ends FROM e)
"""

PAGE_SESSIONS_PER_DAY_SQL = _MINUTES_SQL + """
SELECT page, day, count(*) FILTER (WHERE ends) AS sessions FROM f GROUP BY 1, 2
"""


def page_session_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session per page, day and user with its first and last view and view count."""
    views = behaviour.page_views(read_table(spark, tables_dir, "events"))
    return behaviour.session_spans(views, gap_minutes=10)


PAGE_SESSION_SPANS_SQL = _MINUTES_SQL + """
, s AS (SELECT *, coalesce(sum(CAST(ends AS INT)) OVER (PARTITION BY page, day, user_id ORDER BY minute
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sid FROM f)
SELECT page, day, user_id, CAST(min(first_ts) AS TIMESTAMPTZ) AS session_start,
       CAST(max(last_ts) AS TIMESTAMPTZ) AS session_end, CAST(sum(views) AS BIGINT) AS views
FROM s GROUP BY page, day, user_id, sid
"""


def _assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = topic_messages(read_table(spark, tables_dir, "raw_messages"), "experiments")
    return behaviour.parse_assignments(log.select("partition", "offset", "value"))


def parse_experiment_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment log lines parsed to group, experiment id and assignment date."""
    return _assignments(spark, tables_dir).select(
        "partition", "offset", "group_type", "experiment", "assignment_date")


_ASSIGN_SQL = """
WITH m AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM raw_messages
           WHERE topic = 'experiments'),
a AS (SELECT partition, "offset", value,
             CASE WHEN contains(value, 'assigned to test') THEN 'Test'
                  WHEN contains(value, 'assigned to control') THEN 'Control' END AS group_type,
             CASE WHEN strpos(value, 'MS-') > 0 THEN substr(value, strpos(value, 'MS-'), 6) END AS experiment,
             CASE WHEN strpos(value, '"time":"') > 0 THEN
                  try_strptime(substr(value, strpos(value, '"time":"') + 8, 10), '%Y-%m-%d')::DATE END
               AS assignment_date,
             CASE WHEN strpos(value, '"user":"') > 0 THEN
                  split_part(substr(value, strpos(value, '"user":"') + 8), '"', 1) END AS "user"
      FROM m),
k AS (SELECT * FROM a WHERE group_type IS NOT NULL)
"""

PARSE_EXPERIMENT_ASSIGNMENTS_SQL = _ASSIGN_SQL + """
SELECT partition, "offset", group_type, experiment, assignment_date FROM k
"""


def experiment_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assignment rows per group and experiment."""
    return behaviour.group_sizes(_assignments(spark, tables_dir))


EXPERIMENT_GROUP_SIZES_SQL = _ASSIGN_SQL + """
SELECT group_type, experiment, count(*) AS assignments FROM k GROUP BY 1, 2
"""


def experiment_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users beside assignment rows per group and experiment."""
    a = _assignments(spark, tables_dir).withColumn("user", behaviour.assigned_user("value"))
    return behaviour.distinct_users(a)


EXPERIMENT_DISTINCT_USERS_SQL = _ASSIGN_SQL + """
SELECT group_type, experiment, count(DISTINCT "user") AS users, count(*) AS assignments
FROM k GROUP BY 1, 2
"""


def experiment_peak_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest day or days of each experiment."""
    return behaviour.peak_days(_assignments(spark, tables_dir))


EXPERIMENT_PEAK_DAYS_SQL = _ASSIGN_SQL + """
, d AS (SELECT experiment, assignment_date, count(*) AS assignments FROM k
        WHERE experiment IS NOT NULL AND assignment_date IS NOT NULL GROUP BY 1, 2)
SELECT experiment, assignment_date, assignments FROM d
WHERE assignments = (SELECT max(assignments) FROM d d2 WHERE d2.experiment = d.experiment)
"""


def overall_peak_day_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-experiment counts on the busiest day or days overall, with the day total."""
    return behaviour.overall_peak_breakdown(_assignments(spark, tables_dir))


OVERALL_PEAK_DAY_BREAKDOWN_SQL = _ASSIGN_SQL + """
, p AS (SELECT assignment_date, experiment, count(*) AS assignments FROM k
        WHERE assignment_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT assignment_date, sum(assignments) AS day_total FROM p GROUP BY 1)
SELECT p.assignment_date, p.experiment, p.assignments, CAST(t.day_total AS BIGINT) AS day_total
FROM p JOIN t USING (assignment_date) WHERE t.day_total = (SELECT max(day_total) FROM t)
"""


def experiment_split_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each experiment split its users evenly, and how many were put in both groups."""
    a = _assignments(spark, tables_dir).withColumn("user", behaviour.assigned_user("value"))
    return behaviour.split_check(a)


EXPERIMENT_SPLIT_CHECK_SQL = _ASSIGN_SQL + """
, u AS (SELECT experiment, "user", bool_or(group_type = 'Test') AS t, bool_or(group_type = 'Control') AS c
        FROM k WHERE experiment IS NOT NULL AND "user" IS NOT NULL GROUP BY 1, 2),
n AS (SELECT experiment, count(*) FILTER (WHERE t AND NOT c) AS test_users,
             count(*) FILTER (WHERE c AND NOT t) AS control_users, count(*) FILTER (WHERE t AND c) AS both_users
      FROM u GROUP BY 1),
s AS (SELECT *, CASE WHEN test_users + control_users > 0
                     THEN (test_users - control_users) ** 2 / (test_users + control_users) END AS skew FROM n)
SELECT *, skew <= 10.83 AS even_split FROM s
"""

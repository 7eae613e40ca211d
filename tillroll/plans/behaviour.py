"""Behaviour analytics: page sessions and A/B experiment assignments.

Sessions: within (page, day, user) views are ordered by time and a view ends a session
when it is the last one or the next view is more than ``gap_minutes`` minute
boundaries later.  Views are first reduced to one row per (page, day, user, minute)
by a hash aggregate, so the ordered window that follows sees at most 1,440 rows per
group however many views one user produces; a hot user cannot overload a task.

Experiments: log lines such as
``... {"user":"u1","time":"2024-01-01T06:51:16Z","msg":"user u1 assigned to test in MS-133"}``
become (group_type, experiment, assignment_date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import minute_boundaries_crossed
from tillroll.functions.text import between_markers, slice_after, slice_from

SESSION_KEYS = ["page", "day", "user_id"]


def page_views(events: DataFrame, page: str = "event_type", ts: str = "ts",
               user: str = "user_id") -> DataFrame:
    """Views with page, timestamp, user and UTC day; rows missing any of them are ignored."""
    return (events.where(F.col(ts).isNotNull() & F.col(user).isNotNull() & F.col(page).isNotNull())
            .select(F.col(page).alias("page"), F.col(ts).cast("timestamp").alias("ts"),
                    F.col(user).alias("user_id"))
            .withColumn("day", F.to_date("ts")))


def _session_minutes(views: DataFrame, gap_minutes: int) -> DataFrame:
    minutes = (views.groupBy(*SESSION_KEYS, F.date_trunc("minute", "ts").alias("minute"))
               .agg(F.count(F.lit(1)).alias("views"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts")))
    w = Window.partitionBy(*SESSION_KEYS).orderBy("minute")
    nxt = F.lead("minute").over(w)
    return minutes.withColumn(
        "ends", nxt.isNull() | (minute_boundaries_crossed(F.col("minute"), nxt) > gap_minutes))


def sessions_per_day(views: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Number of sessions per page and day."""
    return (_session_minutes(views, gap_minutes).groupBy("page", "day")
            .agg(F.count_if("ends").alias("sessions")))


def session_spans(views: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Each session with its first and last view time and number of views."""
    m = _session_minutes(views, gap_minutes)
    w = Window.partitionBy(*SESSION_KEYS).orderBy("minute")
    # a session id is the count of session ends strictly before this minute
    sid = F.coalesce(F.sum(F.col("ends").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (m.withColumn("_sid", sid).groupBy(*SESSION_KEYS, "_sid")
            .agg(F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
                 F.sum("views").cast("bigint").alias("views"))
            .select("page", "day", "user_id", "session_start", "session_end", "views"))


def parse_assignments(lines: DataFrame, text: str = "value") -> DataFrame:
    """Experiment assignment log lines to group_type, experiment and assignment_date.

    'assigned to test' -> Test, else 'assigned to control' -> Control (case-sensitive);
    other lines are dropped.  experiment = 6 characters from the first 'MS-';
    assignment_date = the 10 characters after the first '"time":"'.  Missing markers
    give null.  Other columns of ``lines`` are kept.
    """
    v = F.col(text)
    group = (F.when(v.contains("assigned to test"), F.lit("Test"))
             .when(v.contains("assigned to control"), F.lit("Control")))
    return (lines.withColumn("group_type", group).where(F.col("group_type").isNotNull())
            .withColumn("experiment", slice_from(v, "MS-", 6))
            .withColumn("assignment_date",
                        F.try_to_date(slice_after(v, '"time":"', 10), "yyyy-MM-dd")))


def assigned_user(text: str = "value"):
    """The text between the first '"user":"' and the next '"', null when absent."""
    return between_markers(F.col(text), '"user":"', '"')


def group_sizes(assignments: DataFrame) -> DataFrame:
    """Assignment rows per group and experiment (a null experiment is its own group)."""
    return assignments.groupBy("group_type", "experiment").agg(
        F.count(F.lit(1)).alias("assignments"))


def distinct_users(assignments: DataFrame) -> DataFrame:
    """Distinct users beside raw assignment counts per group and experiment."""
    return (assignments.groupBy("group_type", "experiment")
            .agg(F.count_distinct("user").alias("users"), F.count(F.lit(1)).alias("assignments")))


def peak_days(assignments: DataFrame) -> DataFrame:
    """Per experiment, the day or days with the most assignments (ties kept)."""
    daily = (assignments.where(F.col("experiment").isNotNull()
                               & F.col("assignment_date").isNotNull())
             .groupBy("experiment", "assignment_date").agg(F.count(F.lit(1)).alias("assignments")))
    best = daily.groupBy("experiment").agg(F.max("assignments").alias("assignments"))
    return daily.join(best, ["experiment", "assignments"]).select(
        "experiment", "assignment_date", "assignments")


def overall_peak_breakdown(assignments: DataFrame) -> DataFrame:
    """Per-experiment counts on the busiest day or days overall, with each day's total."""
    dated = assignments.where(F.col("assignment_date").isNotNull())
    per = dated.groupBy("assignment_date", "experiment").agg(F.count(F.lit(1)).alias("assignments"))
    totals = per.groupBy("assignment_date").agg(F.sum("assignments").alias("day_total"))
    peak = totals.agg(F.max("day_total")).scalar()
    peak_days = totals.where(F.col("day_total") == peak)
    return (per.join(peak_days, "assignment_date")
            .select("assignment_date", "experiment", "assignments",
                    F.col("day_total").cast("bigint").alias("day_total")))


def split_check(assignments: DataFrame, most_skew: float = 10.83) -> DataFrame:
    """Per experiment: users in one group only or in both, and whether the split is even.

    ``assignments`` has ``experiment``, ``user`` and ``group_type``.  ``skew`` is the
    chi-squared statistic of an even split; the default limit is its 0.1 % level.
    """
    test = F.max(F.col("group_type") == "Test")
    control = F.max(F.col("group_type") == "Control")
    users = (assignments.where(F.col("experiment").isNotNull() & F.col("user").isNotNull())
             .groupBy("experiment", "user").agg(test.alias("test"), control.alias("control")))
    counts = users.groupBy("experiment").agg(
        F.count_if(F.col("test") & ~F.col("control")).alias("test_users"),
        F.count_if(F.col("control") & ~F.col("test")).alias("control_users"),
        F.count_if(F.col("test") & F.col("control")).alias("both_users"))
    apart = F.col("test_users") - F.col("control_users")
    skew = F.try_divide((apart * apart).cast("double"), F.col("test_users") + F.col("control_users"))
    return counts.withColumn("skew", skew).withColumn("even_split", F.col("skew") <= most_skew)

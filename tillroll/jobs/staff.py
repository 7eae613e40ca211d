"""Employee history jobs over ``staff_extracts`` and ``org_units``.

The history is built by applying extracts in date order.  Each applied extract writes a
new history version through a staging folder and then records (extract date, version
path) in a small progress table; readers always follow the last recorded version, so
the previous history stays intact until the new one is completely written, and a rerun
after a stop resumes after the last recorded extract without duplicating versions.

The lines of applied extracts are kept beside the history.  An extract that arrives after
later ones is spliced in: the employees it names are worked out anew from their lines, and
everybody else's versions are carried over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import reporting, staff
from tillroll.session import new_run_dir, read_table
from tillroll.sinks.tables import overwrite_partitions, read_version, replace_table, replace_via_staging, table_exists_at


def _applied(spark: SparkSession, state_dir: str) -> list[tuple[dt.date, str, int]]:
    """Applied extracts with their version and bucket count; the last entry is the current version."""
    progress = f"{state_dir}/progress"
    if not table_exists_at(spark, progress):
        return []
    rows = spark.read.parquet(progress).orderBy("step", "extract_date").collect()
    return [(r["extract_date"], r["version"], r["buckets"]) for r in rows]


def _write_version(spark: SparkSession, history: DataFrame, state_dir: str, buckets: int,
                   days: list[dt.date], step: int) -> str:
    """Write a history version (bucketed by employee), then record the applied days."""
    path = replace_via_staging(history.select(*staff.HISTORY_COLUMNS), f"{state_dir}/history",
                               bucket_by=staff.KEYS, buckets=buckets)
    (spark.createDataFrame([(d, path, buckets, step) for d in days],
                           "extract_date date, version string, buckets int, step int")
     .write.mode("append").parquet(f"{state_dir}/progress"))
    return path


def _of_days(extracts: DataFrame, days: list[dt.date]) -> DataFrame:
    return extracts.where(F.col("extract_date").isin(days))


def build_history(spark: SparkSession, extracts: DataFrame, state_dir: str,
                  before: dt.date | None = None) -> DataFrame:
    """Type-2 history after applying every extract (dated before ``before``, if given).

    From an empty history every pending extract is applied in one pass
    (:func:`staff.history_in_one_pass`); later extracts are merged one at a time.  Each
    version is bucketed by employee into as many buckets as the session's shuffle
    partitions, so a merge shuffles only the extract, never the history.  Extracts older
    than the last applied one are spliced in together (:func:`staff.splice_extracts`), so
    the history doesn't depend on the order of arrival.  Only the list of extract dates
    and the progress rows reach the driver.
    """
    dates_df = extracts.select("extract_date").distinct()
    if before is not None:
        dates_df = dates_df.where(F.col("extract_date") < F.lit(before.isoformat()).cast("date"))
    dates = [r[0] for r in dates_df.orderBy("extract_date").collect()]
    done = _applied(spark, state_dir)
    current = done[-1][1] if done else None
    last = max((d for d, _, _ in done), default=None)
    buckets = done[-1][2] if done else int(spark.conf.get("spark.sql.shuffle.partitions"))
    applied = {d for d, _, _ in done}
    pending = [d for d in dates if d not in applied]
    lines = f"{state_dir}/lines"
    if pending:
        overwrite_partitions(_of_days(extracts, pending), lines, ["extract_date"])
    late = [d for d in pending if last is not None and d < last]
    recorded = len(done)  # grows with every version, so it orders them
    if current is None and pending:
        current = _write_version(spark, staff.history_in_one_pass(_of_days(extracts, pending)), state_dir, buckets, pending, recorded)
        pending = []
    elif late:
        kept = spark.read.parquet(lines).select(*extracts.columns)
        history = read_version(spark, current, bucket_by=staff.KEYS, buckets=buckets)
        spliced = staff.splice_extracts(history, _of_days(kept, sorted(applied | set(late))), _of_days(extracts, late))
        current = _write_version(spark, spliced, state_dir, buckets, late, recorded)
        recorded += len(late)
    for day in pending:
        if day in late:
            continue
        source = staff.latest_lines(_of_days(extracts, [day]))
        history = read_version(spark, current, bucket_by=staff.KEYS, buckets=buckets)
        current = _write_version(spark, staff.scd2_merge(history, source, day), state_dir, buckets, [day], recorded)
        recorded += 1
    if current is None:
        return spark.createDataFrame([], extracts.select(*staff.EMPLOYEE_COLUMNS).schema).select(
            *staff.EMPLOYEE_COLUMNS, F.lit(None).cast("date").alias("start_date"),
            F.lit(None).cast("date").alias("end_date"), F.lit(None).cast("string").alias("active_flag"),
            F.lit(None).cast("timestamp").alias("loaded_at"))
    return read_version(spark, current, bucket_by=staff.KEYS, buckets=buckets).select(
        *staff.HISTORY_COLUMNS)


def _history(spark: SparkSession, tables_dir: str, before: dt.date | None = None) -> DataFrame:
    """History content for read-only analytics, derived in one pass from the extracts."""
    extracts = read_table(spark, tables_dir, "staff_extracts")
    if before is not None:
        extracts = extracts.where(F.col("extract_date") < F.lit(before.isoformat()).cast("date"))
    return staff.history_in_one_pass(extracts).select(*staff.HISTORY_COLUMNS)


def scd2_history_from_extracts(spark: SparkSession, tables_dir: str,
                               state_dir: str | None = None) -> DataFrame:
    """The history load: extracts applied in date order.

    With a ``state_dir`` the load continues the history kept there.
    """
    extracts = read_table(spark, tables_dir, "staff_extracts")
    return build_history(spark, extracts, state_dir or new_run_dir(spark, "employee_history"))


def merge_late_staff_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splices the second-earliest extract into a history that already holds all others.

    Returns every version that this adds, removes or changes.
    """
    extracts = read_table(spark, tables_dir, "staff_extracts")
    dates = [r[0] for r in extracts.select("extract_date").distinct().orderBy("extract_date").limit(2).collect()]
    state = new_run_dir(spark, "late_extract")
    on_time = extracts.where(F.col("extract_date") != dates[1]) if len(dates) > 1 else extracts
    before = build_history(spark, on_time, state)
    return staff.version_changes(before, build_history(spark, extracts, state))


def scd2_base_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the earliest extract into an empty history table and returns the table."""
    extracts = read_table(spark, tables_dir, "staff_extracts")
    first = extracts.agg(F.min("extract_date")).first()[0]
    source = staff.latest_lines(extracts.where(F.col("extract_date") == F.lit(first.isoformat())
                                               .cast("date")))
    path = f"{new_run_dir(spark, 'scd2_base_load')}/history"
    replace_table(staff.base_history(source, first), path)
    return spark.read.parquet(path).select(*staff.HISTORY_COLUMNS)


def employee_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current snapshot table (replacing its rows) and returns its contents."""
    snap = staff.current_snapshot(_history(spark, tables_dir),
                                  read_table(spark, tables_dir, "org_units"))
    path = f"{new_run_dir(spark, 'employee_current_snapshot')}/snapshot"
    replace_table(snap, path)
    return spark.read.parquet(path)


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, salary total and commission earners per department of the current snapshot."""
    snap = staff.current_snapshot(_history(spark, tables_dir),
                                  read_table(spark, tables_dir, "org_units"))
    return staff.department_headcount(snap)


def reporting_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current employee's reports, the payroll under them and the top of their line."""
    return reporting.reporting_lines(staff.active_rows(_history(spark, tables_dir)))


def employee_history_as_of(spark: SparkSession, tables_dir: str, day: str = "2024-02-20") -> DataFrame:
    """Each employee's history version valid on a given date."""
    return staff.history_as_of(_history(spark, tables_dir), day)


def _latest_extract_date(extracts: DataFrame) -> dt.date:
    return extracts.agg(F.max("extract_date")).first()[0]


def changed_employee_keys(spark: SparkSession, tables_dir: str,
                          day: dt.date | None = None) -> DataFrame:
    """Employees of an extract whose tracked columns differ (null-safely) from their active version."""
    extracts = read_table(spark, tables_dir, "staff_extracts")
    day = day or _latest_extract_date(extracts)
    history = _history(spark, tables_dir, before=day)
    source = staff.latest_lines(extracts.where(F.col("extract_date") == F.lit(day.isoformat())
                                               .cast("date")))
    return staff.changed_keys(history, source)


def new_employee_keys(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Employees appearing for the first time in an extract."""
    extracts = read_table(spark, tables_dir, "staff_extracts")
    return staff.new_keys(extracts, day or _latest_extract_date(extracts))


NEW_EMPLOYEE_KEYS_SQL = """
WITH d AS (SELECT max(extract_date) AS d FROM staff_extracts),
t AS (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY line_no DESC) AS rn
      FROM staff_extracts WHERE extract_date = (SELECT d FROM d))
SELECT employee_id, first_name, last_name, department_id FROM t
WHERE rn = 1 AND employee_id NOT IN (SELECT employee_id FROM staff_extracts
                                     WHERE extract_date < (SELECT d FROM d))
"""


def dedup_extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical lines within one extract, with first line and copy count."""
    return staff.repeated_lines(read_table(spark, tables_dir, "staff_extracts"))


DEDUP_EXTRACT_LINES_SQL = """
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary,
       commission_pct, manager_id, department_id, extract_date, min(line_no) AS first_line,
       count(*) AS copies
FROM staff_extracts GROUP BY ALL
"""


def normalize_hire_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mixed-format hire date text parsed to dates per employee."""
    return staff.hire_dates(read_table(spark, tables_dir, "staff_extracts"))


NORMALIZE_HIRE_DATES_SQL = r"""
WITH d AS (SELECT DISTINCT employee_id, hire_date AS hire_date_text, trim(hire_date) AS s FROM staff_extracts)
SELECT employee_id, hire_date_text,
  CASE
    WHEN regexp_matches(s, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE
    WHEN regexp_matches(s, '^\d{1,2}-[A-Za-z]{3}-\d{2}$')
     AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                       upper(split_part(s, '-', 2))) IS NOT NULL
    THEN try_strptime(
           printf('%04d-%02d-%02d',
             CASE WHEN CAST(split_part(s, '-', 3) AS INT) < 50 THEN 2000 ELSE 1900 END
               + CAST(split_part(s, '-', 3) AS INT),
             list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                           upper(split_part(s, '-', 2))),
             CAST(split_part(s, '-', 1) AS INT)), '%Y-%m-%d')::DATE
  END AS hired_on
FROM d
"""

"""Employee history: type-2 slowly changing dimension and the views built on it.

Extracts have the employee columns plus ``extract_date`` and ``line_no``; the earliest
extract is a full snapshot and later ones are deltas.  History rows carry
``start_date, end_date`` (inclusive), ``active_flag`` ('1' current, '0' superseded) and
``loaded_at``.

A delta is applied with joins on the employee key only, so every step is one shuffle
of the delta and the history by key; the key space spreads evenly.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import mixed_hire_date
from tillroll.operators.relational import any_changed, changed_columns, one_per_key

EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "email", "phone_number",
                    "hire_date", "job_id", "salary", "commission_pct", "manager_id",
                    "department_id"]
TRACKED_COLUMNS = ["email", "phone_number", "job_id", "commission_pct", "salary", "manager_id",
                   "department_id"]
HISTORY_COLUMNS = [*EMPLOYEE_COLUMNS, "start_date", "end_date", "active_flag", "loaded_at"]
OPEN_START = "1900-01-01"
OPEN_END = "9999-12-31"
KEYS = ["employee_id"]


def latest_lines(extracts: DataFrame) -> DataFrame:
    """Per extract date and employee, the line with the greatest line_no."""
    others = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]
    pick = F.max(F.struct("line_no", *others)).alias("_r")
    return (extracts.groupBy("extract_date", "employee_id").agg(pick)
            .select("extract_date", "employee_id", *[F.col(f"_r.{c}").alias(c) for c in others]))


def _stamp(as_of: dt.date):
    return F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp")


def _open_rows(source: DataFrame, start, as_of: dt.date,
               columns: Sequence[str] = EMPLOYEE_COLUMNS) -> DataFrame:
    return source.select(*columns, F.lit(start).cast("date").alias("start_date"),
                         F.lit(OPEN_END).cast("date").alias("end_date"),
                         F.lit("1").alias("active_flag"), _stamp(as_of).alias("loaded_at"))


def base_history(snapshot: DataFrame, as_of: dt.date,
                 columns: Sequence[str] = EMPLOYEE_COLUMNS) -> DataFrame:
    """History from a first full snapshot: one open version per key."""
    return _open_rows(snapshot, OPEN_START, as_of, columns)


def scd2_merge(history: DataFrame, source: DataFrame, as_of: dt.date,
               tracked: Sequence[str] = TRACKED_COLUMNS, null_safe: bool = False,
               keys: Sequence[str] = KEYS, columns: Sequence[str] = EMPLOYEE_COLUMNS) -> DataFrame:
    """Apply one extract (snapshot or delta) to a type-2 history as of ``as_of``.

    * key absent from all history: one open row from 1900-01-01;
    * tracked column changed against the active row: that row ends ``as_of - 1``, every
      old row of the key is flagged '0' and restamped, the source row opens at ``as_of``;
    * otherwise (untracked or no change, key missing from the source) nothing changes.

    Different source rows for one key are an error.  With ``null_safe=False`` a change to
    or from null is not a change.  ``keys`` and
    ``columns`` (the business columns, keys included) default to the employee record.
    """
    keys = list(keys)
    out_cols = [*columns, "start_date", "end_date", "active_flag", "loaded_at"]
    src = one_per_key(source.select(*columns), keys)
    active = history.where(F.col("active_flag") == "1")
    changed = (src.alias("s").join(active.alias("h"), keys)
               .where(any_changed("s", "h", tracked, null_safe))
               .select(*[F.col(f"s.{c}").alias(c) for c in columns]))
    changed_keys = changed.select(*keys)
    new = src.join(history.select(*keys).distinct(), keys, "left_anti")
    untouched = history.join(changed_keys, keys, "left_anti")
    # a version that opened on the same day is replaced, as it would end before it starts
    same_day = (F.col("active_flag") == "1") & (F.col("start_date") == F.lit(as_of.isoformat()).cast("date"))
    closing = (history.join(changed_keys, keys, "left_semi").where(~same_day)
               .withColumn("end_date", F.when(F.col("active_flag") == "1",
                                              F.date_sub(F.lit(as_of.isoformat()).cast("date"), 1))
                           .otherwise(F.col("end_date")))
               .withColumn("active_flag", F.lit("0"))
               .withColumn("loaded_at", _stamp(as_of)))
    opened = _open_rows(changed, as_of.isoformat(), as_of, columns)
    inserted = _open_rows(new, OPEN_START, as_of, columns)
    return (untouched.select(*out_cols).unionByName(closing.select(*out_cols))
            .unionByName(opened).unionByName(inserted))


def history_in_one_pass(extracts: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS,
                        null_safe: bool = False) -> DataFrame:
    """The history that applying every extract in date order would build, in one pass.

    Each employee's extract rows (one per extract date) are folded in date order with
    the ``aggregate`` higher-order function: a row opens a new version when a tracked
    column differs from the version currently open (the same rule as
    :func:`scd2_merge`).  One shuffle by key replaces one history rewrite per extract;
    the array per key holds one row per extract date, so its size grows with the
    number of extracts, not with the data.
    """
    lines = latest_lines(extracts)
    others = [c for c in EMPLOYEE_COLUMNS if c != "employee_id"]
    row = F.struct("extract_date", *others)
    row_type = lines.select(row.alias("r")).schema["r"].dataType
    per_key = lines.groupBy("employee_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def differs(cur, r):
        terms = []
        for c in tracked:
            a, b = r[c], cur[c]
            terms.append(~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False)))
        out = terms[0]
        for t in terms[1:]:
            out = out | t
        return out

    init = F.struct(F.array().cast(f"array<{row_type.simpleString()}>").alias("opened"),
                    F.lit(None).cast(row_type).alias("cur"))

    def step(acc, r):
        opens = acc["cur"].isNull() | differs(acc["cur"], r)
        return F.when(opens, F.struct(F.array_append(acc["opened"], r).alias("opened"),
                                      r.alias("cur"))).otherwise(acc)

    opened = per_key.select("employee_id",
                            F.aggregate("rows", init, step)["opened"].alias("opened"))
    v = opened.select("employee_id", F.size("opened").alias("m"),
                      F.element_at("opened", -1)["extract_date"].alias("last_change"),
                      "opened", F.posexplode("opened").alias("pos", "r"))
    last = F.col("pos") == F.col("m") - 1
    nxt = F.get(F.col("opened"), F.col("pos") + 1)["extract_date"]
    stamp = F.to_timestamp(F.col("last_change").cast("string"))
    return v.select(
        "employee_id", *[F.col("r")[c].alias(c) for c in others],
        F.when(F.col("pos") == 0, F.lit(OPEN_START).cast("date"))
        .otherwise(F.col("r")["extract_date"]).alias("start_date"),
        F.when(last, F.lit(OPEN_END).cast("date")).otherwise(F.date_sub(nxt, 1)).alias("end_date"),
        F.when(last, F.lit("1")).otherwise(F.lit("0")).alias("active_flag"),
        stamp.alias("loaded_at"))


def splice_extracts(history: DataFrame, applied: DataFrame, late: DataFrame) -> DataFrame:
    """``history`` with extracts put in that are older than some it already holds.

    ``applied`` holds the lines of all extracts, the late ones included.  A late line can make a
    later change disappear, or appear, so the versions of the employees in ``late`` are
    built anew from their own lines; all other versions stay as they are.
    """
    named = late.select(*KEYS).distinct()
    anew = history_in_one_pass(applied.join(named, KEYS, "left_semi"))
    return history.join(named, KEYS, "left_anti").select(*HISTORY_COLUMNS).unionByName(anew.select(*HISTORY_COLUMNS))


def version_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions that only one of two histories has, or that differ in more than their load time."""
    keys = [*KEYS, "start_date"]
    compared = [c for c in HISTORY_COLUMNS if c not in (*keys, "loaded_at")]
    sides = [side.select(*keys, F.struct(*compared).alias(name)) for side, name in ((before, "old"), (after, "new"))]
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (sides[0].join(sides[1], keys, "full").where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*keys, change.alias("change"), F.col("old.end_date").alias("end_before"), F.col("new.end_date").alias("end_after")))


def active_rows(history: DataFrame) -> DataFrame:
    """The current version of each key (active flag '1')."""
    return history.where(F.col("active_flag") == "1")


def current_snapshot(history: DataFrame, departments: DataFrame) -> DataFrame:
    """Active versions with department, city, state, country and world region (inner join)."""
    dept = (departments.select("department_id", "department_name", "city", "state_province",
                                    "country_name", "region_name"))
    return active_rows(history).select(*EMPLOYEE_COLUMNS).join(dept, "department_id").select(
        *EMPLOYEE_COLUMNS, "department_name", "city", "state_province", "country_name",
        "region_name")


def department_headcount(snapshot: DataFrame) -> DataFrame:
    """Headcount, salary total and commission earners per department of the snapshot."""
    return (snapshot.groupBy("department_id")
            .agg(F.first("department_name").alias("department_name"),
                 F.first("country_name").alias("country_name"),
                 F.count(F.lit(1)).alias("headcount"),
                 F.sum("salary").cast("decimal(20,0)").alias("salary_total"),
                 F.count_if(F.col("commission_pct") > 0).alias("with_commission")))


def history_as_of(history: DataFrame, day: str) -> DataFrame:
    """Each employee's version valid on ``day`` (bounds inclusive)."""
    d = F.lit(day).cast("date")
    return (history.where((F.col("start_date") <= d) & (d <= F.col("end_date")))
            .select("employee_id", "email", "job_id", "salary", "commission_pct", "manager_id",
                    "department_id", "start_date", "end_date"))


def changed_keys(history: DataFrame, source: DataFrame,
                 tracked: Sequence[str] = TRACKED_COLUMNS) -> DataFrame:
    """Keys whose source row differs null-safely from their active version, with the
    names of the differing columns in ``tracked`` order."""
    joined = source.alias("s").join(active_rows(history).alias("h"), KEYS)
    return (joined.select(F.col("employee_id"), changed_columns("s", "h", tracked).alias("changed"))
            .where(F.size("changed") > 0))


def new_keys(extracts: DataFrame, day: dt.date) -> DataFrame:
    """Employees present in the extract of ``day`` and in no earlier extract."""
    d = F.lit(day.isoformat()).cast("date")
    today = latest_lines(extracts.where(F.col("extract_date") == d))
    earlier = extracts.where(F.col("extract_date") < d).select(*KEYS).distinct()
    return today.join(earlier, KEYS, "left_anti").select(
        "employee_id", "first_name", "last_name", "department_id")


def repeated_lines(extracts: DataFrame) -> DataFrame:
    """Groups of identical lines within one extract: first line number and copy count."""
    return (extracts.groupBy(*EMPLOYEE_COLUMNS, "extract_date")
            .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies")))


def hire_dates(extracts: DataFrame) -> DataFrame:
    """Distinct (employee, hire date text) with the text parsed to a date."""
    return (extracts.select("employee_id", F.col("hire_date").alias("hire_date_text")).distinct()
            .withColumn("hired_on", mixed_hire_date(F.col("hire_date_text"))))

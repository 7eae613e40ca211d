"""Employee history checked against a plain-Python application of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq
import pytest

from compare import _norm, spark_rows
from tillroll.jobs import staff as jobs
from tillroll.plans import staff

OPEN_START = dt.date(1900, 1, 1)
OPEN_END = dt.date(9999, 12, 31)


def _extract_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/staff_extracts.parquet").to_pylist()


def _latest(rows, day):
    best = {}
    for r in rows:
        if r["extract_date"] == day:
            k = r["employee_id"]
            if k not in best or r["line_no"] > best[k]["line_no"]:
                best[k] = r
    return best


def brute_history(rows, before=None):
    days = sorted({r["extract_date"] for r in rows if before is None or r["extract_date"] < before})
    hist = []
    for day in days:
        stamp = dt.datetime.combine(day, dt.time())
        src = _latest(rows, day)
        seen = {h["employee_id"] for h in hist}
        active = {h["employee_id"]: h for h in hist if h["active_flag"] == "1"}
        for k, r in src.items():
            base = {c: r[c] for c in staff.EMPLOYEE_COLUMNS}
            if k not in seen:
                hist.append({**base, "start_date": OPEN_START, "end_date": OPEN_END,
                             "active_flag": "1", "loaded_at": stamp})
            elif k in active:
                a = active[k]
                if any(r[c] is not None and a[c] is not None and r[c] != a[c]
                       for c in staff.TRACKED_COLUMNS):
                    for h in hist:
                        if h["employee_id"] == k:
                            if h["active_flag"] == "1":
                                h["end_date"] = day - dt.timedelta(days=1)
                            h["active_flag"] = "0"
                            h["loaded_at"] = stamp
                    hist.append({**base, "start_date": day, "end_date": OPEN_END,
                                 "active_flag": "1", "loaded_at": stamp})
    return hist


def _as_counter(dicts, cols):
    return Counter(tuple(_norm(d[c]) for c in cols) for d in dicts)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_history_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = _as_counter(brute_history(_extract_rows(tables)), staff.HISTORY_COLUMNS)
    got = spark_rows(jobs.scd2_history_from_extracts(spark, tables))
    assert got == expected


def test_history_properties(spark, odd_dir):
    h = jobs.scd2_history_from_extracts(spark, odd_dir).collect()
    active = Counter(r["employee_id"] for r in h if r["active_flag"] == "1")
    assert all(v == 1 for v in active.values())
    by_key = {}
    for r in h:
        by_key.setdefault(r["employee_id"], []).append((r["start_date"], r["end_date"]))
    for spans in by_key.values():
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 < s2


def test_reapplying_an_extract_changes_nothing(spark, tiny_dir, scratch_dir):
    from pyspark.sql import functions as F

    extracts = spark.read.parquet(f"{tiny_dir}/staff_extracts.parquet")
    first = jobs.build_history(spark, extracts, f"{scratch_dir}/a")
    last_day = extracts.agg(F.max("extract_date")).first()[0]
    source = staff.latest_lines(extracts.where(F.col("extract_date") == F.lit(last_day)))
    again = staff.scd2_merge(first, source, last_day)
    assert spark_rows(again) == spark_rows(first)


def test_restart_resumes_without_duplicates(spark, tiny_dir, scratch_dir):
    extracts = spark.read.parquet(f"{tiny_dir}/staff_extracts.parquet")
    days = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    state = f"{scratch_dir}/state"
    # a first run that stops after two extracts, then a full rerun on the same state
    jobs.build_history(spark, extracts, state, before=days[2])
    resumed = jobs.build_history(spark, extracts, state)
    fresh = jobs.build_history(spark, extracts, f"{scratch_dir}/fresh")
    assert spark_rows(resumed) == spark_rows(fresh)


def test_snapshot_and_as_of(spark, odd_dir):
    rows = _extract_rows(odd_dir)
    hist = brute_history(rows)
    depts = {d["department_id"]: d for d in pq.read_table(f"{odd_dir}/org_units.parquet").to_pylist()}
    cols = [*staff.EMPLOYEE_COLUMNS, "department_name", "city", "state_province", "country_name",
            "region_name"]
    expected = Counter()
    for h in hist:
        if h["active_flag"] == "1" and h["department_id"] in depts:
            d = {c: depts[h["department_id"]][c] for c in cols[len(staff.EMPLOYEE_COLUMNS):]}
            expected[tuple(_norm({**h, **d}[c]) for c in cols)] += 1
    assert spark_rows(jobs.employee_current_snapshot(spark, odd_dir)) == expected

    day = dt.date(2024, 2, 20)
    as_of_cols = ["employee_id", "email", "job_id", "salary", "commission_pct", "manager_id",
                  "department_id", "start_date", "end_date"]
    exp = _as_counter([h for h in hist if h["start_date"] <= day <= h["end_date"]], as_of_cols)
    assert spark_rows(jobs.employee_history_as_of(spark, odd_dir)) == exp


def test_changed_keys_null_safe(spark, odd_dir):
    rows = _extract_rows(odd_dir)
    last = max(r["extract_date"] for r in rows)
    hist = brute_history(rows, before=last)
    active = {h["employee_id"]: h for h in hist if h["active_flag"] == "1"}
    expected = Counter()
    for k, r in _latest(rows, last).items():
        if k in active:
            diff = tuple(c for c in staff.TRACKED_COLUMNS if r[c] != active[k][c])
            if diff:
                expected[(k, diff)] += 1
    assert spark_rows(jobs.changed_employee_keys(spark, odd_dir)) == expected


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_one_pass_history_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    expected = _as_counter(brute_history(_extract_rows(tables)), staff.HISTORY_COLUMNS)
    extracts = spark.read.parquet(f"{tables}/staff_extracts.parquet")
    got = spark_rows(staff.history_in_one_pass(extracts).select(*staff.HISTORY_COLUMNS))
    assert got == expected


def test_merge_reads_bucketed_history_without_shuffling_it(spark, tiny_dir, scratch_dir):
    import contextlib
    import io

    from pyspark.sql import functions as F

    from tillroll.sinks.tables import read_version

    extracts = spark.read.parquet(f"{tiny_dir}/staff_extracts.parquet")
    days = sorted(r[0] for r in extracts.select("extract_date").distinct().collect())
    state = f"{scratch_dir}/state"
    jobs.build_history(spark, extracts, state, before=days[-1])
    version, buckets = jobs._applied(spark, state)[-1][1:]
    # a new session knows no catalog table: forget it, the files stay
    spark.sql(f"DROP TABLE {version.rsplit('/', 1)[-1]}")
    history = read_version(spark, version, bucket_by=staff.KEYS, buckets=buckets)
    source = staff.latest_lines(extracts.where(F.col("extract_date") == F.lit(days[-1])))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        staff.scd2_merge(history, source, days[-1]).explain(mode="formatted")
    plan = buf.getvalue()
    assert "Bucketed: true" in plan
    resumed = jobs.build_history(spark, extracts, state)
    fresh = jobs.build_history(spark, extracts, f"{scratch_dir}/fresh")
    assert spark_rows(resumed) == spark_rows(fresh)


def test_base_load_and_headcount(spark, odd_dir):
    from decimal import Decimal

    rows = _extract_rows(odd_dir)
    first = min(r["extract_date"] for r in rows)
    stamp = dt.datetime.combine(first, dt.time())
    base = [{**{c: r[c] for c in staff.EMPLOYEE_COLUMNS}, "start_date": OPEN_START, "end_date": OPEN_END,
             "active_flag": "1", "loaded_at": stamp} for r in _latest(rows, first).values()]
    assert spark_rows(jobs.scd2_base_load(spark, odd_dir)) == _as_counter(base, staff.HISTORY_COLUMNS)

    depts = {d["department_id"]: d for d in pq.read_table(f"{odd_dir}/org_units.parquet").to_pylist()}
    counts = {}
    for h in brute_history(rows):
        if h["active_flag"] == "1" and h["department_id"] in depts:
            c = counts.setdefault(h["department_id"], [0, Decimal(0), 0])
            c[0] += 1
            c[1] += h["salary"] or 0
            c[2] += 1 if h["commission_pct"] is not None and h["commission_pct"] > 0 else 0
    expected = Counter(_norm((k, depts[k]["department_name"], depts[k]["country_name"], *v)) for k, v in counts.items())
    assert spark_rows(jobs.department_headcount(spark, odd_dir)) == expected


@pytest.mark.parametrize("order", [[3, 0, 5, 1, 4, 2], [0, 2, 1, 3, 5, 4]])
def test_history_does_not_depend_on_the_order_of_arrival(spark, odd_dir, scratch_dir, order):
    extracts = spark.read.parquet(f"{odd_dir}/staff_extracts.parquet")
    rows = _extract_rows(odd_dir)
    days = sorted({r["extract_date"] for r in rows})
    arrived = []
    for i in order:
        arrived.append(days[i])
        history = jobs.build_history(spark, jobs._of_days(extracts, [days[i]]), f"{scratch_dir}/state")
        expected = brute_history([r for r in rows if r["extract_date"] in arrived])
        assert spark_rows(history) == _as_counter(expected, staff.HISTORY_COLUMNS)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_versions_that_a_late_extract_changes(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = _extract_rows(tables)
    late = sorted({r["extract_date"] for r in rows})[1]
    before, after = ({(h["employee_id"], h["start_date"]): h for h in brute_history(part)}
                     for part in ([r for r in rows if r["extract_date"] != late], rows))
    expected = {}
    for key in before.keys() | after.keys():
        old, new = ({c: v for c, v in side.get(key, {}).items() if c != "loaded_at"} for side in (before, after))
        if old != new:
            expected[key] = ("added" if not old else "removed" if not new else "changed", old.get("end_date"), new.get("end_date"))
    found = jobs.merge_late_staff_extract(spark, tables).collect()
    assert expected and {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected)

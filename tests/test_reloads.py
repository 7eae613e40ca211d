"""Stops between two writes, reloads of a part, and text that must survive a round trip."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import retail, warehouse
from tillroll.plans import staff
from tillroll.plans.warehouse import SALES_SCHEMA
from tillroll.sinks.tables import register_table, write_delimited
from tillroll.sources.files import scan_delimited
from tillroll.streaming import pipelines


def test_totals_survive_a_stop_between_the_writes(spark, tiny_dir, scratch_dir, monkeypatch):
    source = f"{scratch_dir}/src"
    spark.read.parquet(f"{tiny_dir}/scan_lines.parquet").write.parquet(source)
    schema = ", ".join(f"`{n}` {t}" for n, t in SALES_SCHEMA)
    names = [f"{scratch_dir}/{n}" for n in ("lines", "totals", "checkpoint")]

    def stop(*_args, **_options):
        raise RuntimeError("stopped before the totals were written")

    with monkeypatch.context() as patched, pytest.raises(Exception):
        patched.setattr(pipelines, "rewrite_partitions", stop)
        pipelines.store_sales_totals_stream(spark, source, schema, *names)
    pipelines.store_sales_totals_stream(spark, source, schema, *names)
    lines = spark.read.parquet(source).select("scan_id").distinct().count()
    assert spark.read.parquet(names[1]).agg(F.sum("lines")).first()[0] == lines


def test_reloading_one_day_keeps_the_others(spark, tiny_dir, scratch_dir):
    lines = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    day = lines.agg(F.min("visit_date")).first()[0]
    lines.where(F.col("visit_date") == day).write.parquet(f"{scratch_dir}/scan_lines.parquet")
    first = warehouse.load_sales_fact(spark, tiny_dir, table="reloaded_sales").count()
    assert warehouse.load_sales_fact(spark, scratch_dir, table="reloaded_sales").count() == first == lines.count()


def test_delimited_text_is_unchanged(spark, scratch_dir):
    rows = [(1, " both ends "), (2, ""), (3, None), (4, "\ttab"), (None, '"quoted"')]
    write_delimited(spark.createDataFrame(rows, "id int, note string"), f"{scratch_dir}/text")
    back = scan_delimited(spark, f"{scratch_dir}/text", "id int, note string")
    assert Counter(map(tuple, back.collect())) == Counter(rows)


def test_unknown_company_gives_no_rows(spark, tiny_dir):
    assert retail.out_of_stock_daily(spark, tiny_dir, company="none").count() == 0


def test_managed_tables_are_not_replaced(spark, scratch_dir):
    spark.range(3).write.mode("overwrite").saveAsTable("owned_rows")
    with pytest.raises(ValueError):
        register_table(spark, "owned_rows", scratch_dir)
    assert spark.table("owned_rows").count() == 3


def test_second_change_on_one_day_replaces_the_first(spark, tiny_dir):
    one = spark.read.parquet(f"{tiny_dir}/staff_extracts.parquet").select(*staff.EMPLOYEE_COLUMNS).limit(1)
    history = staff.scd2_merge(staff.scd2_merge(_empty_history(spark, one), one, dt.date(2024, 1, 1)), one.withColumn("salary", F.lit(1).cast("decimal(10,0)")), dt.date(2024, 2, 1))
    again = one.withColumn("salary", F.lit(2).cast("decimal(10,0)"))
    rows = staff.scd2_merge(history, again.unionByName(again), dt.date(2024, 2, 1)).collect()
    assert all(r.start_date <= r.end_date for r in rows if r.end_date)
    assert [int(r.salary) for r in rows if r.active_flag == "1"] == [2] and len(rows) == 2


def _empty_history(spark, one):
    extra = "start_date date, end_date date, active_flag string, loaded_at timestamp"
    return one.limit(0).crossJoin(spark.createDataFrame([], extra))

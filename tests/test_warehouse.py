"""Warehouse loads: layouts, partition replacement, count checks and calendar rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from tillroll.jobs import warehouse as jobs
from tillroll.plans import warehouse
from tillroll.sinks.tables import overwrite_partitions, write_compacted


def _files_per_partition(root: str) -> Counter:
    out = Counter()
    for d, _, files in os.walk(root.replace("file:", "")):
        n = sum(1 for f in files if f.endswith(".parquet"))
        if n:
            out[os.path.basename(d)] += n
    return out


def test_compacted_write_bounds_files(spark, tiny_dir, scratch_dir):
    lines = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    path = f"{scratch_dir}/compacted"
    write_compacted(lines.repartition(16), path, ["visit_date"], max_files=3)
    counts = _files_per_partition(path)
    assert counts and all(1 <= n <= 3 for n in counts.values())
    assert spark_rows(spark.read.parquet(path).select(*lines.columns)) == spark_rows(lines)


def test_dynamic_overwrite_keeps_other_partitions(spark, scratch_dir):
    path = f"{scratch_dir}/dim"
    first = spark.createDataFrame([(1, "US"), (2, "CA")], "item_id int, geo string")
    overwrite_partitions(first, path, ["geo"])
    overwrite_partitions(spark.createDataFrame([(3, "US")], "item_id int, geo string"), path, ["geo"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("item_id", "geo").collect())
    assert got == [(2, "CA"), (3, "US")]


def test_count_check_fails_on_mismatch(spark):
    a = spark.range(3)
    with pytest.raises(jobs.LoadCountMismatch):
        jobs.check_counts(a, a.limit(2), "test")


def test_sales_fact_is_bucketed_and_partitioned(spark, tiny_dir):
    jobs.load_sales_fact(spark, tiny_dir, table="sales_fact")
    ddl = spark.sql("SHOW CREATE TABLE sales_fact").first()[0]
    assert "CLUSTERED BY (item_id)" in ddl and "PARTITIONED BY (visit_date, company)" in ddl


def test_calendar_covers_every_day_and_geo(spark, odd_dir):
    cal = jobs.load_calendar_dimension(spark, odd_dir)
    facts = (spark.read.parquet(f"{odd_dir}/scan_lines.parquet").select(F.col("visit_date").alias("d"), "geo")
             .unionByName(spark.read.parquet(f"{odd_dir}/stock_daily.parquet")
                          .select(F.col("business_date").alias("d"), "geo")))
    lo, hi = facts.agg(F.min("d"), F.max("d")).first()
    geos = {r[0] for r in facts.select("geo").distinct().collect() if r[0] is not None}
    rows = cal.collect()
    assert len(rows) == ((hi - lo).days + 1) * len(geos)
    assert len({(r.cal_date, r.geo) for r in rows}) == len(rows)
    for r in rows[:200]:
        assert r.year_desc == f"{r.cal_date.year:04d}"
        assert r.month_no == r.cal_date.month
        assert r.quarter_name == f"Q{(r.cal_date.month - 1) // 3 + 1}"
        assert r.half_no == (1 if r.cal_date.month <= 6 else 2)
        assert r.load_ts == dt.datetime(2024, 4, 1)


def test_load_status_rules(spark):
    t = dt.datetime(2024, 2, 2)
    # made-up observation series, one per load
    series = {"steady": [5, 5, 5], "done": [5, 7, 9, 9], "moving": [5, 7, 9], "short": [5, 6],
              "flat_then_up": [5, 5, 6]}
    rows = [(k, t + dt.timedelta(hours=i), v) for k, vs in series.items() for i, v in enumerate(vs)]
    obs = spark.createDataFrame(rows, "table_name string, observed_at timestamp, row_count bigint")
    got = {r.table_name: r.status for r in warehouse.load_status(obs, n=2).collect()}
    assert got == {"steady": "not_started", "done": "complete", "moving": "in_progress",
                   "short": "timed_out", "flat_then_up": "in_progress"}


def test_table_management(spark, tiny_dir, scratch_dir):
    from tillroll.sinks.tables import insert_overwrite, insert_rows, load_files, save_table

    items = spark.read.parquet(f"{tiny_dir}/merch.parquet").select("item_id", "geo", "item_desc")
    save_table(items, "items_copy", path=f"{scratch_dir}/items_copy")
    insert_rows(spark, "items_copy", [(-1, "US", "made-up test item")])
    assert spark.table("items_copy").count() == items.count() + 1
    # columns given in another order still land by name
    insert_overwrite(items.select("item_desc", "item_id", "geo"), "items_copy")
    assert spark_rows(spark.table("items_copy")) == spark_rows(items)
    items.write.parquet(f"{scratch_dir}/more_items")
    load_files(spark, f"{scratch_dir}/more_items", "items_copy")
    assert spark.table("items_copy").count() == 2 * items.count()
    load_files(spark, f"{scratch_dir}/more_items", "items_copy", overwrite=True)
    assert spark.table("items_copy").count() == items.count()


def test_external_table_drop_keeps_files(spark, tiny_dir, scratch_dir):
    from tillroll.sinks.tables import register_table

    path = f"{scratch_dir}/lines"
    spark.read.parquet(f"{tiny_dir}/scan_lines.parquet").write.parquet(path)
    before = sorted(os.listdir(path))
    t = register_table(spark, "lines_external", path)
    assert t.count() == spark.read.parquet(path).count()
    spark.sql("DROP TABLE lines_external")
    assert sorted(os.listdir(path)) == before


def test_concurrent_loads_restore_session_settings(spark, tiny_dir):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    rows = jobs.reconcile_layer_counts(spark, tiny_dir).collect()
    assert len(rows) == 5 and all(r.matched for r in rows)
    assert spark.conf.get(key) == before


def test_recreate_table_then_partition_inserts(spark, tiny_dir, scratch_dir):
    from tillroll.plans.warehouse import ITEM_SCHEMA
    from tillroll.sinks.tables import recreate_table, session_setting

    t = recreate_table(spark, "item_dim", [*ITEM_SCHEMA, ("load_ts", "timestamp")],
                       partition_by=["geo"], path=f"{scratch_dir}/item_dim",
                       properties={"comment.owner": "warehouse"})
    assert t.count() == 0
    assert [c.name for c in spark.catalog.listColumns("item_dim") if c.isPartition] == ["geo"]
    dim = warehouse.item_dimension(spark.read.parquet(f"{tiny_dir}/merch.parquet"), "2024-04-01 00:00:00")
    cols = spark.table("item_dim").columns
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        dim.select(*cols).write.insertInto("item_dim", overwrite=True)
        dim.where("geo = 'US'").select(*cols).write.insertInto("item_dim", overwrite=True)
    assert spark.table("item_dim").count() == dim.count()
    recreate_table(spark, "item_dim", [*ITEM_SCHEMA, ("load_ts", "timestamp")], partition_by=["geo"],
                   path=f"{scratch_dir}/item_dim2")
    assert spark.table("item_dim").count() == 0


def test_view_of_a_sql_text_is_stored(spark):
    from tillroll.sinks.tables import create_view

    assert create_view(spark, "stored_numbers", "SELECT id FROM range(3)").count() == 3
    create_view(spark, "session_numbers", spark.range(2))
    assert [spark.catalog.getTable(n).isTemporary for n in ("stored_numbers", "session_numbers")] == [False, True]

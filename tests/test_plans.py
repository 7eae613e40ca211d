"""Physical plan checks: no Python UDFs or cartesian products; filters reach the scan."""

from __future__ import annotations

import contextlib
import importlib
import io
import pkgutil

import pytest
from pyspark.sql import functions as F

import tillroll.jobs
from tillroll.plans import retail

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

# jobs that run actions or streams when called; their plans are checked elsewhere
EAGER = {"build_history", "merge_late_staff_extract", "scd2_history_from_extracts", "scd2_base_load", "employee_current_snapshot",
         "out_of_stock_daily", "referential_subset_extract", "register_external_sales_table",
         "store_item_current_view", "reconcile_layer_counts"}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _lazy_jobs():
    out = []
    for mod in pkgutil.iter_modules(tillroll.jobs.__path__):
        if mod.name.startswith("_") or mod.name in ("streams", "warehouse", "ingest"):
            continue
        m = importlib.import_module(f"tillroll.jobs.{mod.name}")
        for name in dir(m):
            fn = getattr(m, name)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == m.__name__
                    and name not in EAGER and not isinstance(fn, type)
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                out.append(pytest.param(fn, id=f"{mod.name}.{name}"))
    return out


@pytest.mark.parametrize("job", _lazy_jobs())
def test_no_python_udf_or_cartesian(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir))
    for bad in FORBIDDEN:
        assert bad not in text, bad


def test_filters_and_columns_reach_the_scan(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    q = retail.referential_sales(sales.select("store_id", "item_id", "visit_date", "amount"),
                                 spark.read.parquet(f"{tiny_dir}/merch.parquet").limit(5), "2024-03-01")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(visit_date), GreaterThanOrEqual(visit_date,2024-03-01)" in text
    assert "ReadSchema: struct<store_id:int,item_id:int,amount:decimal(9,2),visit_date:date>" in text


def test_partition_pruning_on_written_fact(spark, tiny_dir, scratch_dir):
    from tillroll.sinks.tables import overwrite_partitions

    path = f"{scratch_dir}/fact"
    overwrite_partitions(spark.read.parquet(f"{tiny_dir}/scan_lines.parquet"), path,
                         ["visit_date", "company"])
    q = spark.read.parquet(path).where((F.col("company") == "CO20") &
                                       (F.col("visit_date") == F.lit("2024-02-01").cast("date")))
    text = plan_text(q)
    assert "PartitionFilters: [isnotnull(company" in text


def test_dimensions_are_broadcast_not_shuffled(spark, tiny_dir):
    from tillroll.jobs import retail as jobs

    text = plan_text(jobs.top_category_per_store_day(spark, tiny_dir))
    assert text.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in text


def test_stream_plans_stay_in_the_jvm(spark, tiny_dir):
    from tillroll.plans import messages
    from tillroll.streaming.pipelines import stream_source
    from tillroll.streaming.topics import read_topic

    source = stream_source(f"{tiny_dir}/raw_messages.parquet")
    posts = messages.flatten_posts(read_topic(spark, source, "posts"))
    streams = [posts, messages.keyword_posts(posts), messages.post_times(posts),
               messages.price_events(read_topic(spark, source, "prices"))]
    for df in streams:
        assert df.isStreaming
        text = plan_text(df)
        for bad in FORBIDDEN:
            assert bad not in text, bad

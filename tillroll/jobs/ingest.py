"""Ingestion jobs: incremental imports, config-driven loads and publishing increments.

Sources are DataFrames (a JDBC table from :mod:`tillroll.sources.jdbc`, or any other
reader), so the check-column filter is pushed into the source scan.  Only control
values reach the driver: the high-water mark and the configuration rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.tables import overwrite_partitions, replace_table, table_exists_at
from tillroll.sources.jdbc import jdbc_import_incremental


def high_water_mark(spark: SparkSession, target_path: str, check_column: str):
    """Greatest value of ``check_column`` already loaded (None for a missing or empty target)."""
    if not table_exists_at(spark, target_path):
        return None
    return spark.read.parquet(target_path).agg(F.max(check_column)).first()[0]


def incremental_import(spark: SparkSession, source: DataFrame, target_path: str,
                       check_column: str) -> int | None:
    """Append the source rows whose ``check_column`` exceeds the target's greatest value.

    Rows at or below the mark are never read from the source (the filter is pushed
    down).  Returns the mark used.  Running it again appends nothing.
    """
    last = high_water_mark(spark, target_path, check_column)
    rows = jdbc_import_incremental(source, check_column, last)
    rows.write.mode("append").parquet(target_path)
    return last


@dataclass(frozen=True)
class IngestSpec:
    """One configuration row: what to load, where, and how.

    ``split_column`` and ``parallel_reads`` spread the load over tasks and never change its rows.
    """

    project: str
    source_table: str
    target_table: str
    mode: str  # 'F' full reload, 'I' incremental
    check_column: str | None = None
    query_filter: str | None = None
    split_column: str | None = None
    parallel_reads: int = 1


def ingest_project(spark: SparkSession, specs: Iterable[IngestSpec],
                   source: Callable[[str], DataFrame], target_root: str,
                   project: str | None = None, parallel: int = 4) -> DataFrame:
    """Run every configuration row of a project.

    A missing target is created and fully loaded whatever the mode; otherwise mode 'F'
    replaces it and mode 'I' appends the rows above its check column's greatest value.
    Rows load distinct targets, so up to ``parallel`` of them run as concurrent Spark
    jobs.  Returns one row per configuration row: the action taken, the rows loaded and
    the target's row count.
    """
    chosen = [s for s in specs if project is None or s.project == project]
    if len({s.target_table for s in chosen}) != len(chosen):
        raise ValueError("each configuration row of a run must load its own target table")

    def run(spec: IngestSpec) -> tuple:
        path = f"{target_root.rstrip('/')}/{spec.target_table}"
        src = source(spec.source_table)
        if spec.query_filter:
            src = src.where(spec.query_filter)
        if spec.split_column and spec.parallel_reads > 1:
            # adaptive execution splits parts that are too large, so a frequent value is no bottleneck
            src = src.hint("rebalance", spec.parallel_reads, spec.split_column)
        before = 0
        if not table_exists_at(spark, path):
            replace_table(src, path)
            action = "created"
        elif spec.mode.upper() == "F":
            replace_table(src, path)
            action = "replaced"
        elif spec.mode.upper() == "I":
            if not spec.check_column:
                raise ValueError(f"{spec.target_table}: incremental mode needs a check column")
            before = spark.read.parquet(path).count()
            incremental_import(spark, src, path, spec.check_column)
            action = "appended"
        else:
            raise ValueError(f"{spec.target_table}: unknown mode {spec.mode!r}")
        rows = spark.read.parquet(path).count()
        return (spec.project, spec.source_table, spec.target_table, spec.mode, action, rows - before, rows)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, chosen))
    return spark.createDataFrame(results, "project string, source_table string, target_table string, "
                                          "mode string, action string, rows_loaded bigint, target_rows bigint")


def run_configured_project(spark: SparkSession, config: DataFrame, project: str, run: int,
                           source: Callable[[str], DataFrame], target_root: str, log_path: str) -> DataFrame:
    """Run the loads that a configuration table lists for ``project``, and log them.

    ``config`` has the columns of :class:`IngestSpec`.  What each load did is appended to the
    load log under the number ``run``.  Returns the whole log.
    """
    specs = [IngestSpec(**row.asDict()) for row in config.where(F.col("project") == project).collect()]
    done = ingest_project(spark, specs, source, target_root).select(F.lit(run).alias("run"), "*")
    done.write.mode("append").parquet(log_path)
    return spark.read.schema(done.schema).parquet(log_path)


def publish_increment(spark: SparkSession, source: DataFrame, id_column: str, state_dir: str,
                      topic_path: str, run: int) -> DataFrame:
    """Publish rows above the stored high-water mark, one JSON message per row.

    Identical repeated rows publish once.  Messages of a run are written as that run's
    partition of the topic folder, replacing any partial attempt of the same run; the
    mark advances (an append to the state table) only after that write has succeeded,
    so a failed run leaves the mark unchanged and is simply repeated.  Returns the
    messages of this run.
    """
    marks = f"{state_dir}/marks"
    last = (spark.read.parquet(marks).agg(F.max("mark")).first()[0]
            if table_exists_at(spark, marks) else None)
    rows = jdbc_import_incremental(source, id_column, last).dropDuplicates([id_column])
    msgs = rows.select(F.col(id_column).alias(id_column), F.lit(run).alias("run"),
                       F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"}).alias("payload"))
    overwrite_partitions(msgs, topic_path, ["run"])
    sent = spark.read.parquet(topic_path).where(F.col("run") == run)
    new_mark = sent.agg(F.max(id_column)).first()[0]
    if new_mark is not None and (last is None or new_mark > last):
        spark.createDataFrame([(run, new_mark)], f"run int, mark {_sql_type(source, id_column)}") \
            .write.mode("append").parquet(marks)
    return sent.select(id_column, F.col("run").cast("int"), "payload")


def _sql_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()

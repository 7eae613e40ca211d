"""Table writers: partition overwrite, bucketing, staged replacement, compaction, extracts.

Tables live at explicit paths (shared storage) and may also be registered in the
session catalog.  Writers that change a session setting restore it afterwards.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


_settings_lock = threading.Lock()
_held_settings: dict[tuple[int, str], list] = {}


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Temporarily set a SQL setting, restoring the previous value afterwards.

    Safe when several threads of one application write at once: the first holder
    saves the old value and the last one restores it (holders of one key must want
    the same value).
    """
    slot = (id(spark), key)
    with _settings_lock:
        held = _held_settings.get(slot)
        if held is None:
            _held_settings[slot] = [1, spark.conf.get(key, None)]
            spark.conf.set(key, value)
        else:
            held[0] += 1
    try:
        yield
    finally:
        with _settings_lock:
            held = _held_settings[slot]
            held[0] -= 1
            if held[0] == 0:
                del _held_settings[slot]
                if held[1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, held[1])


def table_exists_at(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a readable table of format ``fmt`` exists at ``path``."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    Partitions absent from ``df`` stay untouched (dynamic partition overwrite).
    """
    with parallel_write(df.sparkSession, partition_by):
        (rebalanced(df, partition_by).write.format(fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).save(path))


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The rebalance hint shuffles by the partition columns and lets adaptive execution
    coalesce small groups and split large ones to the advisory size, so each partition
    folder gets few files and a hot partition is still written by several tasks.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


@contextmanager
def parallel_write(spark: SparkSession, partition_by: Sequence[str]):
    """Keep the rebalanced write spread over the session's shuffle partitions.

    A partitioned write creates one file per partition folder per task, so its cost
    is per file and per task, not per byte; letting adaptive execution coalesce a
    small input into one task would write every folder serially.  Skewed partitions
    are still split.  The previous setting is restored afterwards.
    """
    if not partition_by:
        yield
        return
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def overwrite_static_partition(df: DataFrame, path: str, static: dict[str, object],
                               dynamic: Sequence[str], fmt: str = "parquet") -> None:
    """Fix the leading partition values in ``static``; route the rest by ``dynamic`` columns."""
    fixed = df.withColumns({k: F.lit(v) for k, v in static.items()})
    overwrite_partitions(fixed, path, [*static.keys(), *dynamic], fmt)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet") -> None:
    """Replace the whole table at ``path`` (rows absent from ``df`` are gone)."""
    w = rebalanced(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with parallel_write(df.sparkSession, partition_by):
        w.save(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema=None) -> DataFrame:
    """Register files at ``path`` as an external catalog table (dropping it keeps the files).

    A table of that name is replaced if it is external; one that owns its files is an error.
    """
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise ValueError(f"{name} is a managed table, and replacing it would delete its files")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(name, path=path, source=fmt)
    else:
        spark.catalog.createTable(name, path=path, source=fmt, schema=schema)
    return spark.table(name)


def write_bucketed(df: DataFrame, name: str, path: str, buckets: int, by: Sequence[str],
                   sort: Sequence[str], partition_by: Sequence[str] = (),
                   fmt: str = "parquet") -> bool:
    """Write a catalog table hashed into ``buckets`` by ``by`` and sorted within buckets.

    Later joins and aggregations on ``by`` read the buckets without a shuffle.
    When the table exists, rows replace only the partitions present in ``df``.
    Returns True when the table was created by this call.
    """
    exists = spark_table_exists(df.sparkSession, name)
    if exists:
        rows = rebalanced(df.select(*df.sparkSession.table(name).columns), partition_by)
        with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode",
                             "dynamic"), parallel_write(df.sparkSession, partition_by):
            rows.write.insertInto(name, overwrite=True)
        return False
    w = (rebalanced(df, partition_by).write.format(fmt).option("path", path)
         .bucketBy(buckets, *by).sortBy(*sort))
    if partition_by:
        w = w.partitionBy(*partition_by)
    with parallel_write(df.sparkSession, partition_by):
        w.mode("overwrite").saveAsTable(name)
    return True


def spark_table_exists(spark: SparkSession, name: str) -> bool:
    """True when the session catalog knows a table or view called ``name``."""
    return spark.catalog.tableExists(name)


def replace_via_staging(df: DataFrame, base_path: str, fmt: str = "parquet",
                        bucket_by: Sequence[str] = (), buckets: int = 0) -> str:
    """Write ``df`` as a new version under ``base_path`` and return its path.

    The previous version stays readable until the new one is completely written;
    callers then point readers at the returned path.  This is how a table that the
    query itself reads is replaced (a direct overwrite would delete its own input).
    With ``bucket_by`` the version is a catalog table hashed into ``buckets`` buckets
    and sorted by those columns (see :func:`read_version`), so later joins on them
    shuffle only the other side.
    """
    version = f"v_{uuid.uuid4().hex}"
    target = f"{base_path.rstrip('/')}/{version}"
    if bucket_by:
        (df.write.format(fmt).option("path", target).bucketBy(buckets, *bucket_by)
         .sortBy(*bucket_by).mode("errorifexists").saveAsTable(version))
    else:
        df.write.format(fmt).mode("errorifexists").save(target)
    return target


def read_version(spark: SparkSession, path: str, fmt: str = "parquet",
                 bucket_by: Sequence[str] = (), buckets: int = 0) -> DataFrame:
    """Read a version written by :func:`replace_via_staging`.

    A bucketed version is read through its catalog table; in a new session the table
    is registered again over the same files with the same bucket layout.
    """
    if not bucket_by:
        return spark.read.format(fmt).load(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if not spark.catalog.tableExists(name):
        schema = spark.read.format(fmt).load(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        keys = ", ".join(bucket_by)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt} CLUSTERED BY ({keys}) "
                  f"SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(name)


def write_compacted(df: DataFrame, path: str, partition_by: Sequence[str],
                    max_files: int = 4, fmt: str = "parquet") -> None:
    """Write partitioned data with at most ``max_files`` files per partition folder.

    Rows are shuffled by the partition columns plus a salt in ``[0, max_files)``, so each
    partition value lands in at most ``max_files`` tasks (hence files), and a hot
    partition is still written by several tasks in parallel.
    """
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(max_files))
    shaped = df.repartition(*[F.col(c) for c in partition_by], salt)
    with parallel_write(df.sparkSession, partition_by):
        shaped.write.format(fmt).mode("overwrite").partitionBy(*partition_by).save(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", null_value: str = "\\N",
                    header: bool = False) -> None:
    """Uncompressed delimited text extract without quoting; nulls written as ``null_value``.

    Without quotes a reader can't tell a separator or line break inside a text from a real one,
    nor a text equal to ``null_value`` from null.  Such a value fails the write.
    """
    unsafe = f"[\\r\\n{re.escape(sep)}]"
    texts = {f.name: F.when(F.col(f"`{f.name}`").rlike(unsafe) | (F.col(f"`{f.name}`") == null_value),
                            F.raise_error(F.concat(F.lit(f"{f.name} can't be written without quotes: "), F.col(f"`{f.name}`"))))
             .otherwise(F.col(f"`{f.name}`")) for f in df.schema.fields if f.dataType.simpleString() == "string"}
    (df.withColumns(texts).write.mode("overwrite").option("sep", sep).option("header", header)
     .option("quote", "\u0000").option("escape", "\u0000").option("nullValue", null_value)
     .option("emptyValue", "").option("compression", "none")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
     .csv(path))


def create_view(spark: SparkSession, name: str, query: DataFrame | str) -> DataFrame:
    """Create or replace the view ``name`` and return it.

    A view of a SQL text is stored in the catalog and outlasts the session; one of a DataFrame
    ends with the session.
    """
    if isinstance(query, str):
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    else:
        query.createOrReplaceTempView(name)
    return spark.table(name)


def save_table(df: DataFrame, name: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Create-table-as-select into the catalog, replacing any old table of that name."""
    w = df.write.format(fmt).mode("overwrite")
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def insert_overwrite(df: DataFrame, name: str) -> None:
    """Replace the rows of an existing table, keeping its schema.

    Columns are matched by name and cast to the table's types (not by position).
    """
    spark = df.sparkSession
    target = spark.table(name).schema
    df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target]) \
        .write.insertInto(name, overwrite=True)


def insert_rows(spark: SparkSession, name: str, rows: list[tuple]) -> None:
    """Append literal rows to an existing table (values in the table's column order)."""
    schema = spark.table(name).schema
    spark.createDataFrame(rows, schema).write.insertInto(name, overwrite=False)


def load_files(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               overwrite: bool = False, options: dict[str, str] | None = None) -> None:
    """Read files of format ``fmt`` and append them to (or replace the rows of) a table."""
    df = spark.read.format(fmt).options(**(options or {})).schema(spark.table(name).schema).load(path)
    if overwrite:
        insert_overwrite(df, name)
    else:
        df.write.insertInto(name, overwrite=False)


def recreate_table(spark: SparkSession, name: str, schema: Sequence[tuple[str, str]],
                   fmt: str = "parquet", partition_by: Sequence[str] = (),
                   path: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Drop ``name`` if present and create it empty with the declared ``(column, type)`` list.

    Partition columns must be among the declared columns.  With ``path`` the table is
    external (dropping it later keeps the files).
    """
    columns = ", ".join(f"`{c}` {t}" for c, t in schema)
    sql = f"CREATE TABLE {name} ({columns}) USING {fmt}"
    if partition_by:
        sql += f" PARTITIONED BY ({', '.join(partition_by)})"
    if path:
        sql += f" LOCATION '{path}'"
    if properties:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        sql += f" TBLPROPERTIES ({props})"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(sql)
    return spark.table(name)

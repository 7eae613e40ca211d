"""Relational database sources and sinks through Spark's JDBC data source.

Connection details come from the caller (``url`` and ``properties`` such as user,
password and driver); nothing here names a host.  Reads are parallel over key ranges;
writes are parallel and batched; upserts go through a staging table and a
database-side MERGE statement supplied for the target database.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import one_per_key


def jdbc_import(spark: SparkSession, url: str, query: str, properties: dict[str, str],
                fetch_size: int = 10_000) -> DataFrame:
    """A free-form query as one DataFrame (a single connection)."""
    return (spark.read.format("jdbc").option("url", url).option("query", query)
            .option("fetchsize", fetch_size).options(**properties).load())


def jdbc_import_split(spark: SparkSession, url: str, table_or_query: str, split_by: str,
                      partitions: int, properties: dict[str, str],
                      fetch_size: int = 10_000) -> DataFrame:
    """A table or subquery read over ``partitions`` ranges of ``split_by`` in parallel.

    Bounds come from one min/max query; Spark's range partitioning leaves the first and
    last ranges open, so rows at (or beyond) the bounds and null keys are read exactly once.
    """
    source = table_or_query if " " not in table_or_query.strip() else f"({table_or_query}) src"
    bounds = jdbc_import(spark, url, f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi "
                                     f"FROM {source}", properties).first()
    if bounds is None or bounds["lo"] is None:
        return (spark.read.format("jdbc").option("url", url).option("dbtable", source)
                .options(**properties).load())
    return (spark.read.format("jdbc").option("url", url).option("dbtable", source)
            .option("partitionColumn", split_by).option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", partitions)
            .option("fetchsize", fetch_size).options(**properties).load())


def jdbc_import_ranges(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                       properties: dict[str, str]) -> DataFrame:
    """A table read over one connection per predicate, for skewed keys.

    :func:`tillroll.sources.ranges.balanced_predicates` gives the predicates from a sample or an earlier
    import of the table; the open first and last ranges take rows that came since.  Add ``<key> IS NULL`` for rows without a key.
    """
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=properties)


def jdbc_import_incremental(source: DataFrame, check_column: str, last_value) -> DataFrame:
    """Only rows strictly above ``last_value`` (everything when it is None).

    The comparison is a plain filter, so Spark pushes it into the source query.
    """
    if last_value is None:
        return source
    return source.where(F.col(check_column) > F.lit(last_value))


def jdbc_export(df: DataFrame, url: str, table: str, properties: dict[str, str],
                writers: int = 20, batch_size: int = 5_000) -> None:
    """Append ``df`` to a database table with ``writers`` parallel connections and
    batched INSERT statements of ``batch_size`` rows."""
    (df.repartition(writers).write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("numPartitions", writers)
     .options(**properties).mode("append").save())


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: Sequence[str],
                properties: dict[str, str], merge_sql: Callable[[str, str, Sequence[str],
                                                                 Sequence[str]], str],
                run_statement: Callable[[str], None], writers: int = 20,
                batch_size: int = 5_000) -> None:
    """Upsert by ``keys``: load a staging table in parallel, then MERGE it into ``table``.

    ``merge_sql(target, staging, keys, columns)`` renders the database's MERGE
    statement; ``run_statement`` executes it on the database.  Repeated rows are written
    once, different rows for one key are an error; nothing is deleted from the target.
    """
    staging = f"{table}_staging"
    rows = one_per_key(df, keys)
    (rows.repartition(writers).write.format("jdbc").option("url", url).option("dbtable", staging)
     .option("batchsize", batch_size).option("truncate", True).options(**properties)
     .mode("overwrite").save())
    run_statement(merge_sql(table, staging, list(keys), rows.columns))


def ansi_merge_sql(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """A standard SQL MERGE that updates matched keys and inserts the others."""
    on = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
    sets = ", ".join(f'"{c}" = s."{c}"' for c in columns if c not in keys)
    cols = ", ".join(f'"{c}"' for c in columns)
    vals = ", ".join(f's."{c}"' for c in columns)
    return (f"MERGE INTO {target} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")

"""Warehouse load jobs: dimensions, facts, extracts and load reconciliation.

Each job reads its source from a folder of tables, writes its ``target`` and returns the
target's contents as read back from storage.  Without a target it writes to a fresh run
folder in the shared work area (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.plans import warehouse
from tillroll.session import new_run_dir, read_table
from tillroll.sinks.tables import (insert_overwrite, overwrite_partitions, recreate_table,
                                   register_table, replace_table, save_table, write_bucketed,
                                   write_compacted, write_delimited)
from tillroll.sinks.versions import VersionedTable
from tillroll.sources.files import scan_delimited, scan_json, scan_orc
from tillroll.sources.ranges import read_ranges

# Load time stamped on dimension rows when the caller gives none (a fixed instant keeps
# reruns of one load identical).
DEFAULT_LOAD_TS = "2024-04-01 00:00:00"


class LoadCountMismatch(RuntimeError):
    """Raised when a load's target row count differs from its source row count."""


def check_counts(source: DataFrame, target: DataFrame, what: str) -> None:
    """Fail the load when the target row count differs from the source row count."""
    s, t = source.count(), target.count()
    if s != t:
        raise LoadCountMismatch(f"{what}: source has {s} rows, target has {t}")


def _declared(schema: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in schema)


def load_item_dimension(spark: SparkSession, tables_dir: str,
                        load_ts: str = DEFAULT_LOAD_TS, target: str | None = None) -> DataFrame:
    """Item extract into the item dimension partitioned by geo (present geos replaced)."""
    path = target or f"{new_run_dir(spark, 'item_dimension')}/item"
    dim = warehouse.item_dimension(read_table(spark, tables_dir, "merch"), load_ts)
    overwrite_partitions(dim, path, ["geo"])
    cols = [n for n, _ in warehouse.ITEM_SCHEMA] + ["load_ts"]
    return spark.read.schema(dim.schema).parquet(path).select(*cols)


LOAD_ITEM_DIMENSION_SQL = f"""
SELECT *, TIMESTAMPTZ '{DEFAULT_LOAD_TS}+00' AS load_ts FROM merch
"""


def load_store_dimension(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Store table into the store dimension partitioned by company, replacing the old copy.

    In production the source is the store database (``sources.jdbc``); here it is the
    store table as landed in the tables folder.
    """
    path = target or f"{new_run_dir(spark, 'store_dimension')}/store"
    dim = warehouse.store_dimension(read_table(spark, tables_dir, "outlets"))
    replace_table(dim, path, ["company"])
    return spark.read.schema(dim.schema).parquet(path).select(*[n for n, _ in warehouse.STORE_SCHEMA])


LOAD_STORE_DIMENSION_SQL = """
SELECT store_id, translate(geo, chr(10) || chr(13) || chr(1), '') AS geo,
       translate(store_name, chr(10) || chr(13) || chr(1), '') AS store_name, region_id,
       translate(region_name, chr(10) || chr(13) || chr(1), '') AS region_name, market_id,
       translate(market_name, chr(10) || chr(13) || chr(1), '') AS market_name,
       translate(city, chr(10) || chr(13) || chr(1), '') AS city,
       translate(state, chr(10) || chr(13) || chr(1), '') AS state,
       translate(load_ts, chr(10) || chr(13) || chr(1), '') AS load_ts,
       translate(company, chr(10) || chr(13) || chr(1), '') AS company
FROM outlets
"""


def load_region_dimension(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Nested region feed flattened into the region dimension partitioned by company."""
    return _load_regions(read_table(spark, tables_dir, "territory_feed"), target)


def load_region_feed(spark: SparkSession, feed: str, target: str | None = None) -> DataFrame:
    """The same load from a folder of JSON records, read with the feed's declared schema."""
    return _load_regions(scan_json(spark, feed, warehouse.REGION_FEED_SCHEMA), target)


def _load_regions(feed: DataFrame, target: str | None) -> DataFrame:
    spark = feed.sparkSession
    path = target or f"{new_run_dir(spark, 'region_dimension')}/region"
    dim = warehouse.region_dimension(feed)
    replace_table(dim, path, ["company"])
    return spark.read.schema(dim.schema).parquet(path).select(*[n for n, _ in warehouse.REGION_FIELDS])


LOAD_REGION_DIMENSION_SQL = """
SELECT region.id AS region_id, region.name AS region_name, region.manager AS region_manager,
       subdiv.id AS subdiv_id, subdiv.name AS subdiv_name, subdiv.manager AS subdiv_manager,
       area.id AS area_id, area.name AS area_name, area.manager AS area_manager, geo,
       record.company AS company, record.updated_by AS updated_by, record.loaded_by AS loaded_by,
       record.load_ts AS load_ts, record.received_ts AS received_ts, record.updated_ts AS updated_ts
FROM territory_feed
"""


def load_calendar_dimension(spark: SparkSession, tables_dir: str,
                            load_ts: str = DEFAULT_LOAD_TS, target: str | None = None) -> DataFrame:
    """Calendar dimension for every day between the first and last fact date, per geo."""
    sales = read_table(spark, tables_dir, "scan_lines").select(
        F.col("visit_date").alias("d"), "geo")
    stock = read_table(spark, tables_dir, "stock_daily").select(
        F.col("business_date").alias("d"), "geo")
    dates = sales.unionByName(stock)
    bounds = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    geos = dates.select("geo").where(F.col("geo").isNotNull()).distinct()
    cal = warehouse.calendar_days(bounds.select("lo").scalar(), bounds.select("hi").scalar(),
                                  geos, load_ts)
    path = target or f"{new_run_dir(spark, 'calendar_dimension')}/calendar"
    overwrite_partitions(cal, path, ["geo"])
    return spark.read.schema(cal.schema).parquet(path).select(*cal.columns)


def _present(loaded: DataFrame, source: DataFrame, *partition_by: str) -> DataFrame:
    """The rows of a target in the partitions that a load has replaced."""
    parts = source.select(*[F.col(c).alias(f"_{c}") for c in partition_by]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_by]
    return loaded.join(parts, same, "left_semi")


def load_sales_fact(spark: SparkSession, tables_dir: str, buckets: int = 2,
                    table: str | None = None) -> DataFrame:
    """Landed scan lines into the sales fact: partitioned by (visit_date, company), bucketed
    and sorted by item, with a source/target row count check.

    An existing ``table`` keeps the days that the load doesn't bring.  Without a name the
    load makes a new table.
    """
    landed = read_table(spark, tables_dir, "scan_lines")
    fact = warehouse.sales_fact(landed)
    run = new_run_dir(spark, "sales_fact")
    table = table or f"sales_fact_{run.rsplit('/', 1)[-1]}"
    write_bucketed(fact, table, f"{run}/{table}", buckets, ["item_id"], ["item_id"],
                   partition_by=["visit_date", "company"])
    check_counts(landed, _present(spark.table(table), fact, "visit_date", "company"), "sales fact")
    return spark.table(table).select(*[n for n, _ in warehouse.SALES_SCHEMA])


SCAN_LINES_SQL = "SELECT * FROM scan_lines"
LOAD_SALES_FACT_SQL = SCAN_LINES_SQL


def load_inventory_fact(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Daily stock into the inventory fact partitioned by (business_date, company).

    Present partitions are replaced; the load fails when source and target counts
    differ.  In production the source is read from the store database in parallel
    item_id ranges (``sources.jdbc.jdbc_import_split``).
    """
    landed = read_table(spark, tables_dir, "stock_daily")
    fact = warehouse.inventory_fact(landed)
    path = target or f"{new_run_dir(spark, 'inventory_fact')}/inventory"
    overwrite_partitions(fact, path, ["business_date", "company"])
    loaded = spark.read.schema(fact.schema).parquet(path)
    check_counts(landed, _present(loaded, fact, "business_date", "company"), "inventory fact")
    return loaded.select(*[F.col(n).cast(t).alias(n) for n, t in warehouse.INVENTORY_SCHEMA])


LOAD_INVENTORY_FACT_SQL = "SELECT * FROM stock_daily"


def reconcile_layer_counts(spark: SparkSession, tables_dir: str,
                           loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Row counts of the five warehouse sources beside their loaded targets.

    ``loaded`` names the targets that exist, by source; only the others are loaded.  The loads are independent, so they run as concurrent Spark jobs from a small
    pool of driver threads; the cluster interleaves their tasks.
    """
    sources = ("merch", "outlets", "territory_feed", "scan_lines", "stock_daily")
    loads = (load_item_dimension, load_store_dimension, load_region_dimension, load_sales_fact,
             load_inventory_fact)
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        targets = list(pool.map(
            lambda name, load: (loaded or {}).get(name) or load(spark, tables_dir), sources, loads))
    pairs = [(name, read_table(spark, tables_dir, name), target)
             for name, target in zip(sources, targets)]
    return warehouse.layer_counts(pairs)


RECONCILE_LAYER_COUNTS_SQL = """
SELECT table_name, n AS source_rows, n AS target_rows, true AS matched FROM (
  SELECT 'merch' AS table_name, count(*) AS n FROM merch UNION ALL
  SELECT 'outlets', count(*) FROM outlets UNION ALL
  SELECT 'territory_feed', count(*) FROM territory_feed UNION ALL
  SELECT 'scan_lines', count(*) FROM scan_lines UNION ALL
  SELECT 'stock_daily', count(*) FROM stock_daily)
"""


def write_compacted_partitions(spark: SparkSession, tables_dir: str, max_files: int = 4) -> DataFrame:
    """Sales lines written by visit_date with at most ``max_files`` files per partition."""
    lines = read_table(spark, tables_dir, "scan_lines")
    path = f"{new_run_dir(spark, 'compacted_sales')}/sales"
    write_compacted(lines, path, ["visit_date"], max_files)
    return spark.read.parquet(path).select(*lines.columns)


WRITE_COMPACTED_PARTITIONS_SQL = SCAN_LINES_SQL


def sales_delimited_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines written as headerless '$'-separated text and read back by schema."""
    lines = read_table(spark, tables_dir, "scan_lines")
    path = f"{new_run_dir(spark, 'sales_extract')}/sales"
    write_delimited(lines, path, sep="$", null_value="\\N")
    return scan_delimited(spark, path, _declared(warehouse.SALES_SCHEMA), sep="$",
                          null_value="\\N")


SALES_DELIMITED_ROUND_TRIP_SQL = SCAN_LINES_SQL


def register_external_sales_table(spark: SparkSession, tables_dir: str,
                                  table: str = "sales_lines_external") -> DataFrame:
    """Registers the sales files in place as an external table and reads it."""
    schema = StructType.fromDDL(_declared(warehouse.SALES_SCHEMA))
    return register_table(spark, table, f"{tables_dir.rstrip('/')}/scan_lines.parquet", "parquet",
                          schema)


REGISTER_EXTERNAL_SALES_TABLE_SQL = SCAN_LINES_SQL


# child table and column, parent table and column
REFERENCES = [
    ("scan_lines", "store_id", "outlets", "store_id"),
    ("stock_daily", "store_id", "outlets", "store_id"),
    ("scan_lines", "item_id", "merch", "item_id"),
    ("stock_daily", "item_id", "merch", "item_id"),
    ("outlets", "region_id", "territory_feed", "region.id"),
    ("staff_extracts", "department_id", "org_units", "department_id"),
    ("staff_extracts", "manager_id", "staff_extracts", "employee_id"),
    ("shop_lines", "product_id", "catalog", "product_id"),
    ("booked_seats", "theatre_id", "hall_rows", "theatre_id"),
]


def warehouse_orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reference between the tables, the rows that an inner join would drop."""
    return warehouse.orphan_keys([
        (child, read_table(spark, tables_dir, child), column, parent, read_table(spark, tables_dir, parent), key)
        for child, column, parent, key in REFERENCES])


WAREHOUSE_ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{child}.{column}' AS child_column, '{parent}.{key}' AS parent_column, count(*) AS rows,
       count(*) FILTER (WHERE {column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (WHERE {column} NOT IN
           (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)) AS orphan_keys
FROM {child}
""" for child, column, parent, key in REFERENCES)


def import_sales_archive(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """Archived ORC sales files without column names into ``table``, which is created anew.

    Columns are matched by position.  The control totals are saved as ``<table>_totals`` and returned.
    """
    run = new_run_dir(spark, "sales_archive")
    recreate_table(spark, table, warehouse.SALES_SCHEMA, path=f"{run}/sales")
    insert_overwrite(scan_orc(spark, archive, [n for n, _ in warehouse.SALES_SCHEMA]), table)
    return save_table(warehouse.sales_control_totals(spark.table(table)), f"{table}_totals", path=f"{run}/totals")


def versioned_sales_reloads(spark: SparkSession, tables_dir: str, keep: int = 3) -> DataFrame:
    """Loads a versioned sales table in four steps, two of them at once, and describes each version kept.

    The first three loads bring January, February and March; the last one replaces February by its rows
    without repeated lines.
    """
    lines = read_table(spark, tables_dir, "scan_lines")
    month = F.date_format("visit_date", "yyyy-MM")
    february = F.col("visit_date").between("2024-02-01", "2024-02-29")
    table = VersionedTable(spark, new_run_dir(spark, "versioned_sales"), month, keep)
    table.append(lines.where("visit_date < '2024-02-01'"))
    overlapping = [table.stage(lines.where(february)), table.stage(lines.where("visit_date >= '2024-03-01'"))]
    for load in overlapping:
        table.commit(load)
    table.replace(table.read().where(february).dropDuplicates(["scan_id"]))
    described = [table.read(version).agg(
        F.lit(version).alias("version"), F.count("*").alias("rows"), F.count(F.when(february, 1)).alias("february_rows"),
        F.sum(F.col("units").cast("decimal(38,2)")).alias("units")) for version in sorted(table.versions())]
    return reduce(DataFrame.unionByName, described)


VERSIONED_SALES_RELOADS_SQL = """
WITH r AS (SELECT *, CASE WHEN visit_date < DATE '2024-02-01' THEN 1 WHEN visit_date < DATE '2024-03-01' THEN 2 ELSE 3 END AS load,
                  row_number() OVER (PARTITION BY scan_id) AS copy FROM scan_lines),
v AS (SELECT unnest([2, 3, 4]) AS version)
SELECT CAST(version AS INT) AS version, count(scan_id) AS rows, count(*) FILTER (load = 2) AS february_rows, CAST(sum(units) AS DECIMAL(38,2)) AS units
FROM v LEFT JOIN r ON load <= version AND NOT (version = 4 AND load = 2 AND copy > 1) GROUP BY version
"""


def balanced_import_ranges(spark: SparkSession, tables_dir: str, parts: int = 10) -> DataFrame:
    """Imports the sales lines in parallel ranges of item ids and reports the rows that each range brought."""
    lines = read_table(spark, tables_dir, "scan_lines")
    target = f"{new_run_dir(spark, 'balanced_import')}/lines"
    read_ranges(lines, "item_id", parts).write.partitionBy("range_no").parquet(target)
    imported = spark.read.schema(lines.withColumn("range_no", F.lit(0)).schema).parquet(target)
    check_counts(lines, imported, "balanced import")
    return imported.groupBy("range_no").agg(F.min("item_id").alias("low_item_id"), F.max("item_id").alias("high_item_id"), F.count("*").alias("rows"))

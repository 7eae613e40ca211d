"""Warehouse loads: dimensions and facts conformed to declared types, and load checks.

Declared schemas below are the warehouse's table definitions; loads cast to them by
column name, so an 18-digit product code stays ``decimal(18,0)`` end to end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_chars_all
from tillroll.operators.relational import conform, union_all

# Item dimension columns and types.
ITEM_SCHEMA = [
    ("item_id", "int"), ("geo", "string"), ("is_current", "tinyint"), ("item_no", "int"),
    ("item_desc", "string"), ("upc", "decimal(18,0)"), ("country", "string"),
    ("dept_no", "smallint"), ("dept_desc", "string"), ("company", "string"),
    ("category_no", "int"), ("category", "string"), ("product_no", "int"),
    ("product_desc", "string"), ("brand_id", "int"), ("brand", "string"),
    ("brand_owner", "string"), ("item_type", "string"),
]

# Store dimension columns and types (load_ts stays the source text).
STORE_SCHEMA = [
    ("store_id", "int"), ("geo", "string"), ("store_name", "string"), ("region_id", "int"),
    ("region_name", "string"), ("market_id", "int"), ("market_name", "string"),
    ("city", "string"), ("state", "string"), ("load_ts", "string"), ("company", "string"),
]

# Sales fact columns and types.
SALES_SCHEMA = [
    ("store_id", "int"), ("geo", "string"), ("scan_id", "bigint"), ("scan_type", "tinyint"),
    ("dept_no", "smallint"), ("item_id", "int"), ("upc", "decimal(18,0)"),
    ("units", "decimal(9,2)"), ("amount", "decimal(9,2)"), ("cost", "decimal(9,2)"),
    ("visit_date", "date"), ("returns", "decimal(9,2)"), ("currency", "string"),
    ("company", "string"),
]

# Inventory fact columns and types.
INVENTORY_SCHEMA = [
    ("store_id", "int"), ("geo", "string"), ("item_id", "int"), ("replenish_code", "smallint"),
    ("in_stock_pct", "decimal(9,4)"), ("received_ts", "timestamp"), ("loaded_by", "string"),
    ("load_ts", "timestamp"), ("updated_ts", "timestamp"), ("updated_by", "string"),
    ("on_hand", "int"), ("forecast", "decimal(9,2)"), ("business_date", "date"),
    ("company", "string"),
]

# Nested region feed as declared for reading the JSON records.
REGION_FEED_SCHEMA = (
    "region struct<name:string,manager:string,id:int>, "
    "subdiv struct<manager:string,name:string,id:string>, "
    "record struct<company:string,updated_by:string,loaded_by:string,load_ts:string,"
    "received_ts:string,updated_ts:string>, "
    "geo string, area struct<manager:string,id:string,name:string>")

# Flat region dimension: output column, nested source field.
REGION_FIELDS = [
    ("region_id", "region.id"), ("region_name", "region.name"),
    ("region_manager", "region.manager"), ("subdiv_id", "subdiv.id"),
    ("subdiv_name", "subdiv.name"), ("subdiv_manager", "subdiv.manager"),
    ("area_id", "area.id"), ("area_name", "area.name"), ("area_manager", "area.manager"),
    ("geo", "geo"), ("company", "record.company"), ("updated_by", "record.updated_by"),
    ("loaded_by", "record.loaded_by"), ("load_ts", "record.load_ts"),
    ("received_ts", "record.received_ts"), ("updated_ts", "record.updated_ts"),
]

# Characters an import must not carry into text columns: line feed, carriage return
# and the field delimiter U+0001.
IMPORT_STRIP_CHARS = "\n\r\u0001"


def stamp_load_time(df: DataFrame, at: str | Column | None = None, name: str = "load_ts") -> DataFrame:
    """Add the load time (a fixed instant when given, else the query's current time)."""
    value = F.current_timestamp() if at is None else (
        at if isinstance(at, Column) else F.lit(at).cast("timestamp"))
    return df.withColumn(name, value)


def item_dimension(extract: DataFrame, load_ts: str) -> DataFrame:
    """Item extract conformed to the item dimension and stamped with ``load_ts``."""
    return stamp_load_time(conform(extract, ITEM_SCHEMA), load_ts)


def store_dimension(source: DataFrame) -> DataFrame:
    """Store rows with line breaks and delimiter characters removed from every text column."""
    return strip_chars_all(conform(source, STORE_SCHEMA), IMPORT_STRIP_CHARS)


def flatten_fields(df: DataFrame, fields: Sequence[tuple[str, str]],
                   types: dict[str, str] | None = None) -> DataFrame:
    """Nested fields as top-level columns; a null struct gives nulls in all its fields."""
    types = types or {}
    return df.select(*[(F.col(src).cast(types[name]) if name in types else F.col(src)).alias(name)
                       for name, src in fields])


def region_dimension(feed: DataFrame) -> DataFrame:
    """One flat region row per feed record (re-sent regions keep every row)."""
    return flatten_fields(feed, REGION_FIELDS, {"region_id": "int"})


def sales_fact(landed: DataFrame) -> DataFrame:
    """Landed sales lines named by position and conformed to the sales fact."""
    return conform(landed.toDF(*[n for n, _ in SALES_SCHEMA]), SALES_SCHEMA)


def inventory_fact(landed: DataFrame) -> DataFrame:
    """Landed stock rows named by position and conformed to the inventory fact."""
    return conform(landed.toDF(*[n for n, _ in INVENTORY_SCHEMA]), INVENTORY_SCHEMA)


def calendar_days(first: Column, last: Column, geos: DataFrame, load_ts: str) -> DataFrame:
    """One calendar row per day in [first, last] and per geo, with calendar attributes.

    ``first`` and ``last`` are scalar date columns; days are generated per geo row.
    """
    days = geos.select("geo", F.explode(F.sequence(first, last)).alias("cal_date"))
    d = F.col("cal_date")
    month = F.month(d)
    half = F.when(month <= 6, F.lit(1)).otherwise(F.lit(2))
    return days.select(
        d, "geo", F.date_format(d, "EEEE, MMMM d, yyyy").alias("date_desc"),
        F.dayofweek(d).cast("smallint").alias("week_day"),
        (F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)).cast("int").alias("year_week"),
        month.cast("int").alias("month_no"), F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        half.cast("int").alias("half_no"), F.concat(F.lit("H"), half.cast("string")).alias("half_name"),
        F.date_format(d, "yyyy").alias("year_desc"),
        F.lit(load_ts).cast("timestamp").alias("load_ts"))


def load_status(observations: DataFrame, n: int = 2, key: str = "table_name",
                start: str | None = None, end: str | None = None) -> DataFrame:
    """Label each load from its row-count observations.

    The first count is the baseline.  With the last ``n`` counts: all equal to the
    baseline is 'not_started'; all equal to each other but not to the baseline is
    'complete'; anything else 'in_progress'.  Fewer than ``n`` counts after the
    baseline is 'timed_out'.  Only observations in the half-open window [start, end) count
    when bounds are given.  Observations per load are few (one per poll), so they are
    gathered per key and labelled with array functions.
    """
    if start is not None:
        observations = observations.where(F.col("observed_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        observations = observations.where(F.col("observed_at") < F.lit(end).cast("timestamp"))
    obs = (observations.groupBy(key)
           .agg(F.sort_array(F.collect_list(F.struct("observed_at", "row_count"))).alias("o")))
    counts = F.transform("o", lambda x: x["row_count"])
    base = F.get(counts, 0)
    last = F.slice(counts, -n, n)
    all_base = F.forall(last, lambda x: x == base)
    all_same = F.forall(last, lambda x: x == F.get(last, 0))
    status = (F.when(F.size(counts) - 1 < n, F.lit("timed_out"))
              .when(all_base, F.lit("not_started"))
              .when(all_same, F.lit("complete"))
              .otherwise(F.lit("in_progress")))
    return obs.select(F.col(key), status.alias("status"), base.alias("baseline"),
                      F.element_at(counts, -1).alias("last_count"))


def layer_counts(pairs: Sequence[tuple[str, DataFrame, DataFrame | None]]) -> DataFrame:
    """Row counts of each source beside its loaded target, and whether they match.

    ``pairs`` holds (table name, source, target or None when the target is missing).
    Each side is one global count (a partial count per task, then one sum).
    """
    parts = []
    for name, source, target in pairs:
        src = source.agg(F.count(F.lit(1)).alias("source_rows"))
        tgt = (target.agg(F.count(F.lit(1)).alias("target_rows")) if target is not None
               else None)
        row = src.select(F.lit(name).alias("table_name"), "source_rows")
        row = row.withColumn("target_rows", tgt.scalar() if tgt is not None else F.lit(0).cast("bigint"))
        parts.append(row)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("matched", F.col("source_rows") == F.col("target_rows"))


def orphan_keys(references: Sequence[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """Per reference, the rows and distinct keys that an inner join with the parent would drop.

    Each reference is (child name, child, child column, parent name, parent, parent column);
    a column may be a nested field.  Rows are counted per key first, so a hot key is one row.
    """
    parts = []
    for child_name, child, column, parent_name, parent, parent_column in references:
        keys = child.groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n"))
        known = parent.select(F.col(parent_column).alias("key")).distinct().withColumn("known", F.lit(True))
        orphan = F.col("key").isNotNull() & F.col("known").isNull()

        def total(only: Column) -> Column:
            return F.coalesce(F.sum(F.when(only, F.col("n"))), F.lit(0)).cast("bigint")

        parts.append(keys.join(known, "key", "left").agg(
            F.lit(f"{child_name}.{column}").alias("child_column"),
            F.lit(f"{parent_name}.{parent_column}").alias("parent_column"),
            total(F.lit(True)).alias("rows"), total(F.col("key").isNull()).alias("null_rows"),
            total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys")))
    return union_all(*parts)


def sales_control_totals(fact: DataFrame) -> DataFrame:
    """Lines, distinct stores and items, and exact sums of the sales fact per company and month."""
    sums = [F.sum(c).cast("decimal(19,2)").alias(c) for c in ("units", "amount", "cost", "returns")]
    return (fact.groupBy("company", F.date_format("visit_date", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("lines"), F.count_distinct("store_id").alias("stores"),
                 F.count_distinct("item_id").alias("items"), *sums))

"""Store sales and stock jobs over a folder of tables.

Reads ``scan_lines`` (sales lines), ``stock_daily`` (daily stock), ``merch`` (items),
``outlets`` (stores) and ``territory_feed`` (regions).  ``*_SQL`` constants state the
same results in DuckDB SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.plans import colocated, retail
from tillroll.session import new_run_dir, read_table
from tillroll.sinks.tables import create_view, overwrite_static_partition, write_delimited


def store_item_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and sums of units, amount, cost and returns per store, item and day."""
    return retail.store_item_daily_sales(read_table(spark, tables_dir, "scan_lines"))


STORE_ITEM_DAILY_SALES_SQL = """
SELECT store_id, item_id, visit_date, count(*) AS lines,
       CAST(sum(units) AS DECIMAL(19,2)) AS units, CAST(sum(amount) AS DECIMAL(19,2)) AS amount,
       CAST(sum(cost) AS DECIMAL(19,2)) AS cost, CAST(sum(returns) AS DECIMAL(19,2)) AS returns
FROM (SELECT DISTINCT * FROM scan_lines) GROUP BY 1, 2, 3
"""


def dept_daily_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, returns and return rate per company, department and day."""
    return retail.dept_daily_return_rate(read_table(spark, tables_dir, "scan_lines"))


DEPT_DAILY_RETURN_RATE_SQL = """
WITH g AS (SELECT company, dept_no, visit_date, CAST(sum(amount) AS DECIMAL(19,2)) AS amount,
                  CAST(sum(returns) AS DECIMAL(19,2)) AS returns
           FROM (SELECT DISTINCT * FROM scan_lines) GROUP BY 1, 2, 3)
SELECT *, CASE WHEN amount IS NULL OR amount = 0 OR returns IS NULL THEN NULL
               ELSE CAST(returns AS DOUBLE) / CAST(amount AS DOUBLE) END AS return_rate
FROM g
"""


def store_sales_day_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last sales day, active days and extreme line amounts per store."""
    return retail.store_sales_day_span(read_table(spark, tables_dir, "scan_lines"))


STORE_SALES_DAY_SPAN_SQL = """
SELECT store_id, min(visit_date) AS first_day, max(visit_date) AS last_day,
       count(DISTINCT visit_date) AS active_days, min(amount) AS min_amount, max(amount) AS max_amount
FROM scan_lines GROUP BY 1
"""


def distinct_items_per_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct items and lines per store and day."""
    return retail.distinct_items_per_store_day(read_table(spark, tables_dir, "scan_lines"))


DISTINCT_ITEMS_PER_STORE_DAY_SQL = """
SELECT store_id, visit_date, count(DISTINCT item_id) AS items, count(DISTINCT scan_id) AS lines
FROM scan_lines GROUP BY 1, 2
"""


def approx_distinct_items_per_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct items per store (HyperLogLog++, 1% relative error)."""
    return retail.approx_distinct_items_per_store(read_table(spark, tables_dir, "scan_lines"))


def latest_stock_per_store_item_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest on-hand figure per store, item and business day, with version count."""
    return retail.latest_stock(read_table(spark, tables_dir, "stock_daily"))


LATEST_STOCK_PER_STORE_ITEM_DAY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, business_date
                 ORDER BY load_ts DESC, updated_ts DESC NULLS LAST, on_hand DESC NULLS LAST) AS rn,
                 count(*) OVER (PARTITION BY store_id, item_id, business_date) AS versions
           FROM stock_daily)
SELECT store_id, item_id, business_date, company, on_hand, load_ts, versions FROM r WHERE rn = 1
"""


def late_inventory_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded after the next-day load and the worst delay, per company and business day."""
    return retail.late_inventory_loads(read_table(spark, tables_dir, "stock_daily"))


LATE_INVENTORY_LOADS_SQL = """
WITH s AS (SELECT company, business_date,
                  CAST(CAST(load_ts AT TIME ZONE 'UTC' AS DATE) - business_date - 1 AS INT) AS late
           FROM stock_daily)
SELECT company, business_date, count(*) AS rows, count(*) FILTER (WHERE late >= 1) AS late_rows,
       max(late) AS max_days_late
FROM s GROUP BY 1, 2
"""


def stock_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock rows on days when the item did not sell in the store."""
    return retail.stock_without_sales(read_table(spark, tables_dir, "stock_daily"),
                                      read_table(spark, tables_dir, "scan_lines"))


STOCK_WITHOUT_SALES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, business_date
                 ORDER BY load_ts DESC, updated_ts DESC NULLS LAST, on_hand DESC NULLS LAST) AS rn
           FROM stock_daily)
SELECT store_id, item_id, business_date, company, on_hand FROM r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM scan_lines s WHERE s.store_id = r.store_id
                             AND s.item_id = r.item_id AND s.visit_date = r.business_date)
"""


def stock_beside_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock and sales of each store, item and day, to find sales without a stock figure and the reverse."""
    tables = colocated.colocate(read_table(spark, tables_dir, "stock_daily"), read_table(spark, tables_dir, "scan_lines"),
                                new_run_dir(spark, "stock_beside_sales"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return colocated.stock_beside_sales(*tables)


STOCK_BESIDE_SALES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, business_date
                 ORDER BY load_ts DESC, updated_ts DESC NULLS LAST, on_hand DESC NULLS LAST) AS rn
           FROM stock_daily),
k AS (SELECT * FROM r WHERE rn = 1),
s AS (SELECT store_id, item_id, visit_date AS business_date, count(*) AS lines, CAST(sum(units) AS DECIMAL(19,2)) AS units_sold
      FROM (SELECT DISTINCT * FROM scan_lines) GROUP BY 1, 2, 3)
SELECT store_id, item_id, business_date,
       CASE WHEN k.rn IS NULL THEN 'sales' WHEN s.lines IS NULL THEN 'stock' ELSE 'both' END AS found,
       k.on_hand, s.lines, s.units_sold
FROM k FULL JOIN s USING (store_id, item_id, business_date)
"""


def top_category_per_store_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category with the greatest sales amount per store and day."""
    return retail.top_category_per_store_day(read_table(spark, tables_dir, "scan_lines"),
                                             read_table(spark, tables_dir, "merch"),
                                             read_table(spark, tables_dir, "outlets"))


TOP_CATEGORY_PER_STORE_DAY_SQL = """
WITH t AS (SELECT s.store_id, s.visit_date, m.category, sum(s.amount) AS total
           FROM (SELECT DISTINCT * FROM scan_lines) s JOIN merch m USING (item_id)
           WHERE s.amount IS NOT NULL AND m.category IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id, visit_date
                                   ORDER BY total DESC, category COLLATE "C") AS rn FROM t)
SELECT r.store_id, o.store_name, r.visit_date, r.category, CAST(r.total AS DECIMAL(19,2)) AS total_amount
FROM r JOIN outlets o USING (store_id) WHERE rn = 1
"""


def _out_of_stock(spark: SparkSession, tables_dir: str, company: str, geo: str) -> DataFrame:
    names = ("stock_daily", "scan_lines", "outlets", "merch", "territory_feed")
    stock, sales, stores, items, feed = (read_table(spark, tables_dir, n) for n in names)
    return retail.out_of_stock_daily(stock, sales, stores, items, feed, company=company, geo=geo)


def out_of_stock_daily(spark: SparkSession, tables_dir: str, company: str = "CO20",
                       geo: str = "US") -> DataFrame:
    """Computes the daily out-of-stock fact and writes it under company=C, by business date."""
    path = new_run_dir(spark, "out_of_stock_daily")
    rows = _out_of_stock(spark, tables_dir, company, geo)
    overwrite_static_partition(rows, path, {"company": company}, ["business_date"])
    stored = StructType([*rows.schema.fields, StructField("company", StringType())])
    written = spark.read.schema(stored).parquet(path).where(F.col("company") == company)
    return written.select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns])


_OOS_BASE_SQL = """
WITH rg AS (SELECT region_id, region_name FROM (
              SELECT region.id AS region_id, region.name AS region_name,
                     row_number() OVER (PARTITION BY region.id ORDER BY
                        try_cast(record.received_ts AS TIMESTAMP) DESC NULLS LAST,
                        region.name DESC NULLS LAST) AS rn
              FROM territory_feed WHERE record.company = 'CO20') WHERE rn = 1),
sold AS (SELECT store_id, item_id, visit_date, CAST(sum(units) AS DECIMAL(19,2)) AS units_sold,
                CAST(sum(amount) AS DECIMAL(19,2)) AS amount_sold,
                CAST(sum(returns) AS DECIMAL(19,2)) AS returns
         FROM scan_lines WHERE company = 'CO20' GROUP BY 1, 2, 3),
oos AS (
SELECT k.business_date, CAST(year(k.business_date) AS INT) AS year, k.store_id, o.store_name,
       o.region_id, rg.region_name, k.item_id, m.item_desc, m.category, k.on_hand,
       sold.units_sold, sold.amount_sold, sold.returns, k.on_hand < sold.units_sold AS is_out_of_stock
FROM stock_daily k
JOIN outlets o ON o.store_id = k.store_id AND o.company = 'CO20'
JOIN merch m ON m.item_id = k.item_id AND m.geo = 'US'
JOIN rg ON rg.region_id = o.region_id
JOIN sold ON sold.store_id = k.store_id AND sold.item_id = k.item_id AND sold.visit_date = k.business_date
WHERE k.company = 'CO20')
"""

OUT_OF_STOCK_DAILY_SQL = _OOS_BASE_SQL + "SELECT * FROM oos"


def out_of_stock_by_region_day(spark: SparkSession, tables_dir: str, company: str = "CO20",
                               geo: str = "US") -> DataFrame:
    """Store-items checked and out of stock per region and day, for one company and geo."""
    return retail.out_of_stock_by_region_day(_out_of_stock(spark, tables_dir, company, geo))


OUT_OF_STOCK_BY_REGION_DAY_SQL = _OOS_BASE_SQL + """
, p AS (SELECT region_id, region_name, business_date, store_id, item_id,
               bool_or(coalesce(is_out_of_stock, false)) AS o FROM oos GROUP BY 1, 2, 3, 4, 5)
SELECT region_id, region_name, business_date, count(*) AS checked,
       count(*) FILTER (WHERE o) AS out_of_stock,
       CAST(count(*) FILTER (WHERE o) AS DOUBLE) / count(*) AS share
FROM p GROUP BY 1, 2, 3
"""


def store_item_current_view(spark: SparkSession, tables_dir: str,
                            view_name: str = "store_item_current") -> DataFrame:
    """Stores the named view of the current items that each store sold, and returns its rows."""
    root = tables_dir.rstrip("/")
    return create_view(spark, view_name, f"""
        SELECT store_id, store_name, item_id, item_no, item_desc, category
        FROM parquet.`{root}/merch.parquet`
        JOIN (SELECT store_id, item_id FROM parquet.`{root}/scan_lines.parquet` GROUP BY ALL) USING (item_id)
        JOIN (SELECT store_id, store_name FROM parquet.`{root}/outlets.parquet`) USING (store_id)
        WHERE is_current = 1""")


STORE_ITEM_CURRENT_VIEW_SQL = """
SELECT p.store_id, o.store_name, p.item_id, m.item_no, m.item_desc, m.category
FROM (SELECT DISTINCT store_id, item_id FROM scan_lines WHERE item_id IS NOT NULL) p
JOIN outlets o USING (store_id) JOIN merch m ON m.item_id = p.item_id AND m.is_current = 1
"""


def referential_subset_extract(spark: SparkSession, tables_dir: str, n: int = 500,
                               since: str = "2024-03-01") -> DataFrame:
    """Writes the item subset as a delimited extract and the sales lines that refer to it."""
    run = new_run_dir(spark, "referential_subset_extract")
    subset = retail.referential_items(read_table(spark, tables_dir, "merch"), n)
    write_delimited(subset, f"{run}/items", sep="|")
    lines = retail.referential_sales(read_table(spark, tables_dir, "scan_lines"), subset, since)
    lines.write.mode("overwrite").parquet(f"{run}/sales")
    return spark.read.parquet(f"{run}/sales").select(*lines.columns)


REFERENTIAL_SUBSET_EXTRACT_SQL = """
WITH sub AS (SELECT item_id FROM (SELECT item_id, row_number() OVER (PARTITION BY dept_no
                                  ORDER BY item_id DESC) AS rn FROM merch WHERE is_current = 1)
             WHERE rn <= 500)
SELECT * FROM scan_lines WHERE visit_date >= DATE '2024-03-01' AND item_id IN (SELECT item_id FROM sub)
"""


def latest_region_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each region from the re-sent region feed."""
    return retail.latest_region_records(read_table(spark, tables_dir, "territory_feed"))


_LATEST_REGION_SQL = """
WITH r AS (SELECT region.id AS region_id, region.name AS region_name, region.manager AS region_manager,
                  record.company AS company, geo, record.received_ts AS received_ts,
                  row_number() OVER (PARTITION BY region.id ORDER BY
                      try_cast(record.received_ts AS TIMESTAMP) DESC NULLS LAST,
                      region.name DESC NULLS LAST, region.manager DESC NULLS LAST,
                      record.company DESC NULLS LAST, geo DESC NULLS LAST,
                      record.received_ts DESC NULLS LAST) AS rn,
                  count(*) OVER (PARTITION BY region.id) AS records
           FROM territory_feed)
"""

LATEST_REGION_RECORDS_SQL = _LATEST_REGION_SQL + """
SELECT region_id, region_name, region_manager, company, geo, received_ts, records FROM r WHERE rn = 1
"""


def store_region_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose region is missing from the feed or whose region name differs from it."""
    return retail.store_region_mismatches(read_table(spark, tables_dir, "outlets"),
                                          read_table(spark, tables_dir, "territory_feed"))


STORE_REGION_MISMATCHES_SQL = _LATEST_REGION_SQL + """
, c AS (SELECT region_id, region_name AS feed_region_name FROM r WHERE rn = 1),
j AS (SELECT o.store_id, o.store_name, o.company, o.region_id, o.region_name AS store_region_name,
             c.feed_region_name,
             CASE WHEN c.feed_region_name IS NULL THEN 'missing_region'
                  WHEN o.region_name IS DISTINCT FROM c.feed_region_name THEN 'name_differs' END AS issue
      FROM outlets o LEFT JOIN c ON c.region_id = o.region_id)
SELECT * FROM j WHERE issue IS NOT NULL
"""


def inventory_cover_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of stock cover per store and item: latest on-hand over the trailing 7-day
    average of units sold."""
    return retail.inventory_cover_days(read_table(spark, tables_dir, "stock_daily"),
                                       read_table(spark, tables_dir, "scan_lines"))


INVENTORY_COVER_DAYS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id
                 ORDER BY business_date DESC, load_ts DESC, updated_ts DESC NULLS LAST,
                          on_hand DESC NULLS LAST) AS rn
           FROM stock_daily),
l AS (SELECT store_id, item_id, business_date AS as_of, on_hand FROM r WHERE rn = 1),
d AS (SELECT store_id, item_id, visit_date, sum(units) AS units
      FROM (SELECT DISTINCT * FROM scan_lines) WHERE item_id IS NOT NULL GROUP BY 1, 2, 3),
p AS (SELECT l.store_id, l.item_id, l.as_of, l.on_hand, coalesce(sum(d.units), 0) AS units
      FROM l LEFT JOIN d ON d.store_id = l.store_id AND d.item_id = l.item_id
                        AND d.visit_date BETWEEN l.as_of - INTERVAL 6 DAY AND l.as_of
      GROUP BY 1, 2, 3, 4)
SELECT store_id, item_id, as_of, on_hand, CAST(units / 7 AS DECIMAL(19,4)) AS avg_daily_units,
       CASE WHEN CAST(units / 7 AS DECIMAL(19,4)) > 0
            THEN on_hand / CAST(CAST(units / 7 AS DECIMAL(19,4)) AS DOUBLE) END AS cover_days
FROM p
"""


def stock_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-item-days loaded at several times, with the first and latest on-hand figures."""
    return retail.stock_restatements(read_table(spark, tables_dir, "stock_daily"))


STOCK_RESTATEMENTS_SQL = """
WITH r AS (SELECT *,
             row_number() OVER (PARTITION BY store_id, item_id, business_date
                                ORDER BY load_ts, updated_ts NULLS FIRST, on_hand NULLS FIRST) AS rf,
             row_number() OVER (PARTITION BY store_id, item_id, business_date
                                ORDER BY load_ts DESC, updated_ts DESC NULLS LAST, on_hand DESC NULLS LAST) AS rl,
             count(*) OVER (PARTITION BY store_id, item_id, business_date) AS versions
           FROM stock_daily),
g AS (SELECT store_id, item_id, business_date, any_value(versions) AS versions,
             count(DISTINCT load_ts) AS loads,
             max(CASE WHEN rf = 1 THEN on_hand END) AS first_on_hand,
             max(CASE WHEN rl = 1 THEN on_hand END) AS latest_on_hand
      FROM r GROUP BY 1, 2, 3)
SELECT store_id, item_id, business_date, versions, loads, first_on_hand, latest_on_hand,
       latest_on_hand - first_on_hand AS change
FROM g WHERE loads >= 2
"""


def stock_cover_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-items that run out within a week while their sales rise, ranked per store."""
    return retail.stock_cover_alerts(read_table(spark, tables_dir, "stock_daily"),
                                     read_table(spark, tables_dir, "scan_lines"))


STOCK_COVER_ALERTS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY business_date DESC,
                 load_ts DESC, updated_ts DESC NULLS LAST, on_hand DESC NULLS LAST) AS rn FROM stock_daily),
s AS (SELECT DISTINCT * FROM scan_lines),
u AS (SELECT r.store_id, r.item_id, business_date AS stock_day, on_hand,
             CAST(coalesce(sum(units) FILTER (WHERE visit_date BETWEEN business_date - 6 AND business_date), 0)
                  AS DECIMAL(19,2)) AS units_7d,
             CAST(coalesce(sum(units) FILTER (WHERE visit_date BETWEEN business_date - 13 AND business_date - 7), 0)
                  AS DECIMAL(19,2)) AS units_before
      FROM r JOIN s ON s.store_id = r.store_id AND s.item_id = r.item_id
      WHERE rn = 1 AND on_hand IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CAST(sign(on_hand) * ((CAST(7 * abs(on_hand) AS HUGEINT) * 20000 + CAST(units_7d * 100 AS HUGEINT))
                     // (CAST(units_7d * 100 AS HUGEINT) * 2)) / 100.0 AS DECIMAL(18,2)) AS days_of_cover
      FROM u WHERE units_7d > 0 AND units_7d > units_before)
SELECT *, rank() OVER (PARTITION BY store_id ORDER BY days_of_cover) AS priority FROM c WHERE days_of_cover < 7
"""


def demand_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the stock table's demand forecasts were from sales, per department and week."""
    return retail.demand_forecast_accuracy(read_table(spark, tables_dir, "stock_daily"),
                                           read_table(spark, tables_dir, "scan_lines"),
                                           read_table(spark, tables_dir, "merch"))


DEMAND_FORECAST_ACCURACY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id, business_date ORDER BY load_ts DESC,
                 updated_ts DESC NULLS LAST, forecast DESC NULLS LAST) AS rn FROM stock_daily),
s AS (SELECT store_id, item_id, visit_date, sum(units) AS units FROM (SELECT DISTINCT * FROM scan_lines) GROUP BY ALL),
k AS (SELECT m.dept_no, CAST(date_trunc('week', r.business_date) AS DATE) AS week_start, r.forecast AS f,
             coalesce(s.units, 0) AS u
      FROM r LEFT JOIN s ON s.store_id = r.store_id AND s.item_id = r.item_id AND s.visit_date = r.business_date
      LEFT JOIN merch m ON m.item_id = r.item_id WHERE rn = 1 AND r.forecast IS NOT NULL),
g AS (SELECT dept_no, week_start, count(*) AS forecasts, CAST(sum(f) AS DECIMAL(38,2)) AS forecast_units,
             CAST(sum(u) AS DECIMAL(38,2)) AS sold_units, CAST(sum(abs(f - u)) AS DECIMAL(38,2)) AS abs_error
      FROM k GROUP BY 1, 2)
SELECT *, CAST(abs_error AS DOUBLE) / nullif(CAST(sold_units AS DOUBLE), 0) AS error_share,
       CAST(forecast_units - sold_units AS DOUBLE) / nullif(CAST(sold_units AS DOUBLE), 0) AS bias FROM g
"""


def store_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily units forecast for two weeks from earlier sales, beside the units sold."""
    return retail.store_sales_forecast(read_table(spark, tables_dir, "scan_lines"))

"""Keep the inventory fact and the out-of-stock table up to date with late and corrected stock."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage
from tillroll.sinks.tables import overwrite_partitions, table_exists_at

DAY = ["business_date", "company"]


def short_stock(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Items of which a store sold more in a day than its last stock figure for that day.

    The last figure is that of the latest load, then update, then the greatest.  There is no row
    without sales or if the last figure is null.
    """
    item = ["company", "store_id", "item_id", "business_date"]
    latest = (stock.groupBy(*item).agg(F.max(F.struct("load_ts", "updated_ts", "on_hand")).alias("last"))
              .select(*item, F.col("last.on_hand").alias("on_hand")))
    sold = sales.groupBy("company", "store_id", "item_id", F.col("visit_date").alias("business_date")).agg(F.sum("units").alias("units_sold"))
    return latest.join(sold, item).where("on_hand < units_sold").select("store_id", "item_id", "on_hand", "units_sold", *DAY)


def _folder(day: object, company: str) -> str:
    """The partition's folder, with the escapes that Spark uses in folder names."""
    escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\{\[\]^\x7f]""", lambda c: f"%{ord(c[0]):02X}", company)
    return f"business_date={day}/company={escaped}"


def refresh_stock(stock: DataFrame, sales: DataFrame, fact_path: str, short_path: str) -> DataFrame:
    """Bring both tables up to date with ``stock``, rewriting only the days of companies that gained rows.

    ``stock`` holds all rows that ever arrived; it only grows, so a day has news if its number of rows
    differs from the fact's.  Missing tables are created.  The fact is written last: after a stop, the
    next refresh finds the same days again.  Returns one row per day and company with the action
    (``added``, ``rebuilt`` or ``kept``), the fact's rows before and after, and the items out of stock.
    """
    spark = stock.sparkSession
    fact_schema = stock.select(*[c for c in stock.columns if c not in DAY], *DAY).schema
    short_schema = short_stock(stock, sales).schema

    def stored(path: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if table_exists_at(spark, path) else spark.createDataFrame([], schema)

    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*DAY).agg(F.count("*").alias(name))

    days = cut_lineage(per_day(stock, "arrived").join(per_day(stored(fact_path, fact_schema), "rows_before"), DAY, "left")
                       .withColumn("rows_before", F.coalesce("rows_before", F.lit(0))))
    touched = days.where("arrived <> rows_before").select(*DAY)
    if not touched.isEmpty():
        news = stock.join(touched, DAY, "left_semi")
        sold = sales.join(touched.withColumnRenamed("business_date", "visit_date"), ["visit_date", "company"], "left_semi")
        short = cut_lineage(short_stock(news, sold))
        # a partitioned write leaves days without rows as they are, so those that lost all rows are emptied
        relieved = (stored(short_path, short_schema).select(*DAY).distinct().join(touched, DAY, "left_semi")
                    .join(short, DAY, "left_anti").collect())
        overwrite_partitions(short, short_path, DAY)
        for day, company in relieved:
            short.drop(*DAY).limit(0).write.mode("overwrite").parquet(f"{short_path}/{_folder(day, company)}")
        overwrite_partitions(news, fact_path, DAY)
    return (days.join(per_day(stored(fact_path, fact_schema), "rows_after"), DAY, "left")
            .join(per_day(stored(short_path, short_schema), "out_of_stock"), DAY, "left")
            .select(*DAY, F.when(F.col("rows_before") == 0, "added").when(F.col("rows_before") == F.col("arrived"), "kept")
                    .otherwise("rebuilt").alias("action"), "rows_before", "rows_after",
                    F.coalesce("out_of_stock", F.lit(0)).alias("out_of_stock")))

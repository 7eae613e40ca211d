"""Stock and sales stored side by side, so that joins by store, item and day move no rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.retail import latest_stock
from tillroll.sinks.tables import write_bucketed

ITEM_DAY = ["store_id", "item_id", "business_date"]


def colocate(stock: DataFrame, sales: DataFrame, folder: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Write both facts as catalog tables in the same buckets of store, item and day, and return the tables.

    Each fact is shuffled once, here.  Later groupings and joins by those columns, or more, read
    bucket by bucket.  A bucket is read by one task, so choose about one per 200 MB of the larger fact.
    The sales' ``visit_date`` is named ``business_date``, as in the stock.
    """
    tables = []
    for kind, rows in (("stock", stock), ("sales", sales.withColumnRenamed("visit_date", "business_date"))):
        name = f"{kind}_by_item_day_{uuid.uuid4().hex}"
        write_bucketed(rows.repartition(buckets, *ITEM_DAY), name, f"{folder}/{kind}", buckets, ITEM_DAY, ITEM_DAY)
        tables.append(rows.sparkSession.table(name))
    return tables[0], tables[1]


def stock_beside_sales(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Each store, item and day with a stock figure, sales or both, from the tables of :func:`colocate`.

    ``on_hand`` is the latest figure; repeated sales lines count once.  ``found`` says where the day
    occurs: ``both``, ``stock`` or ``sales``.  Rows that lack a key are never matched.
    """
    latest = latest_stock(stock).select(*ITEM_DAY, "on_hand", F.lit(True).alias("in_stock"))
    sold = (sales.select(*ITEM_DAY, "scan_id", "units").dropDuplicates([*ITEM_DAY, "scan_id"]).groupBy(*ITEM_DAY)
            .agg(F.count("*").alias("lines"), F.sum("units").cast("decimal(19,2)").alias("units_sold")))
    found = F.when(F.col("in_stock") & F.col("lines").isNotNull(), "both").when(F.col("in_stock"), "stock").otherwise("sales")
    return latest.join(sold, ITEM_DAY, "full").select(*ITEM_DAY, found.alias("found"), "on_hand", "lines", "units_sold")

"""The store forecast: better than repeating last week, and blind to the days it forecasts."""

import datetime as dt

from pyspark.sql import functions as F

from compare import spark_rows
from tillroll.plans.retail import store_sales_forecast


def test_forecast_beats_last_week(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    rows = store_sales_forecast(sales).collect()
    last = max(r.visit_date for r in rows)
    daily = {(r.store_id, r.visit_date): float(r.u) for r in
             sales.dropDuplicates(["scan_id"]).groupBy("store_id", "visit_date").agg(F.sum("units").alias("u")).collect()}
    own = naive = 0.0
    for r in rows:
        sold = daily.get((r.store_id, r.visit_date), 0.0)
        back = dt.timedelta(days=14 if (last - r.visit_date).days < 7 else 7)
        assert float(r.sold_units) == round(sold, 2) and r.forecast_units >= 0
        own += (r.forecast_units - sold) ** 2
        naive += (daily.get((r.store_id, r.visit_date - back), 0.0) - sold) ** 2
    assert own < 0.8 * naive


def test_forecast_ignores_the_days_it_forecasts(spark, tiny_dir):
    sales = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    last = sales.agg(F.max("visit_date")).first()[0]
    ahead = F.col("visit_date") > F.lit(last - dt.timedelta(days=14))
    changed = sales.withColumn("units", F.when(ahead, F.lit(999)).otherwise(F.col("units")).cast("decimal(9,2)"))
    columns = ["store_id", "visit_date", "forecast_units"]
    assert spark_rows(store_sales_forecast(changed).select(*columns)) == spark_rows(store_sales_forecast(sales).select(*columns))

"""Refreshes of the lasting stock tables: only touched days change, and nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from tillroll.jobs.stock import refresh_stock

STOCK = "store_id int, item_id int, on_hand int, load_ts timestamp, updated_ts timestamp, business_date date, company string"
SALES = "store_id int, item_id int, units int, visit_date date, company string"
MON, TUE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def loaded(hour: int) -> dt.datetime:
    return dt.datetime(2024, 1, 3, hour)


def files(spark, path: str) -> set[str]:
    return {r[0] for r in spark.read.parquet(path).select(F.col("_metadata.file_path")).distinct().collect()}


def test_refresh_rewrites_only_days_with_news(spark, scratch_dir):
    fact, short = f"{scratch_dir}/fact", f"{scratch_dir}/short"
    sales = spark.createDataFrame([(1, 7, 3, MON, "A=1"), (1, 7, 2, MON, "A=1"), (1, 7, 5, TUE, "B"), (1, None, 5, TUE, "B")], SALES)
    first = [(1, 7, 4, loaded(1), None, MON, "A=1"), (1, 7, 4, loaded(1), None, TUE, "B"), (1, 8, 0, loaded(1), None, TUE, "B")]
    late = [(1, 7, 5, loaded(2), None, MON, "A=1"), (1, 7, None, loaded(1), None, MON, "B"), (1, 7, None, loaded(1), None, MON, "B")]

    def refresh(rows):
        return {(r[0], r[1]): tuple(r[2:]) for r in refresh_stock(spark.createDataFrame(rows, STOCK), sales, fact, short).collect()}

    assert refresh(first) == {(MON, "A=1"): ("added", 0, 1, 1), (TUE, "B"): ("added", 0, 2, 1)}
    kept = {f for f in files(spark, fact) if "2024-01-02" in f}
    # the corrected figure covers Monday's sales, so that day leaves the out-of-stock table
    assert refresh(first + late) == {(MON, "A=1"): ("rebuilt", 1, 2, 0), (TUE, "B"): ("kept", 2, 2, 1), (MON, "B"): ("added", 0, 2, 0)}
    assert kept == {f for f in files(spark, fact) if "2024-01-02" in f}
    everything = files(spark, fact)
    assert {r[0] for r in refresh(first + late).values()} == {"kept"}
    assert files(spark, fact) == everything
    assert [tuple(r) for r in spark.read.parquet(short).collect()] == [(1, 7, 4, 5, TUE, "B")]

"""Approximate distinct counts stay within the stated error of the exact counts:
at least 95% of estimates within 5% and every estimate within 10%."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tillroll.jobs import retail, shop


def _check(pairs):
    assert pairs
    errors = [abs(est - exact) / exact for est, exact in pairs if exact]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(est == 0 for est, exact in pairs if not exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_customers_per_product(spark, which):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / which)
    est = shop.approx_customers_per_product(spark, tables)
    exact = (spark.read.parquet(f"{tables}/shop_lines.parquet").groupBy("product_id")
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = est.join(exact, "product_id", "full").collect()
    _check([(r.approx_customers, r.exact) for r in rows])


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_items_per_store(spark, which):
    tables = str(Path(os.environ["TEST_DATA_DIR"]) / which)
    est = retail.approx_distinct_items_per_store(spark, tables)
    exact = (spark.read.parquet(f"{tables}/scan_lines.parquet").groupBy("store_id")
             .agg(F.count_distinct("item_id").alias("exact")))
    rows = est.join(exact, "store_id", "full").collect()
    _check([(r.approx_items, r.exact) for r in rows])

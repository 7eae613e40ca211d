"""Facts stored in the same buckets are joined where they lie."""

from __future__ import annotations

from tillroll.jobs import retail


def test_the_join_of_stock_and_sales_moves_no_rows(spark, tiny_dir):
    joined = retail.stock_beside_sales(spark, tiny_dir)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Exchange" not in plan
    assert {r.found for r in joined.select("found").distinct().collect()} <= {"both", "stock", "sales"}

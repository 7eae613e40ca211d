"""Readers: ORC named by position, nested JSON with a declared schema, delimited lists."""

from __future__ import annotations


from compare import spark_rows
from tillroll.plans import warehouse
from tillroll.sources.files import scan_delimited_arrays, scan_json, scan_orc, scan_text


def test_orc_columns_named_by_position(spark, tiny_dir, scratch_dir):
    lines = spark.read.parquet(f"{tiny_dir}/scan_lines.parquet")
    # files written by another tool carry generic column names
    lines.toDF(*[f"_col{i}" for i in range(len(lines.columns))]).write.orc(f"{scratch_dir}/orc")
    back = warehouse.sales_fact(scan_orc(spark, f"{scratch_dir}/orc"))
    assert back.columns == [n for n, _ in warehouse.SALES_SCHEMA]
    assert spark_rows(back) == spark_rows(lines)


def test_nested_json_with_declared_schema(spark, odd_dir, scratch_dir):
    feed = spark.read.parquet(f"{odd_dir}/territory_feed.parquet")
    feed.write.json(f"{scratch_dir}/feed")
    back = scan_json(spark, f"{scratch_dir}/feed", warehouse.REGION_FEED_SCHEMA)
    assert spark_rows(warehouse.region_dimension(back)) == spark_rows(warehouse.region_dimension(feed))


def test_delimited_lists(spark, scratch_dir):
    # made-up sale-list lines: a normal list, an empty list, a bad element, a bad scalar
    lines = ["10|1000|5,6,7", "11|1000|", "12|1001|8,x", "y|1002|9"]
    spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{scratch_dir}/t")
    assert scan_text(spark, f"{scratch_dir}/t").count() == 4
    got = {tuple(r) if r[2] is None else (r[0], r[1], tuple(r[2])) for r in scan_delimited_arrays(
        spark, f"{scratch_dir}/t", [("item_id", "int"), ("store_id", "int")], ("sales", "bigint")).collect()}
    assert got == {(10, 1000, (5, 6, 7)), (11, 1000, ()), (12, 1001, (8, None)), (None, 1002, (9,))}

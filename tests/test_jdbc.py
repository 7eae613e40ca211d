"""The database-side pieces that can be checked without a database."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.sources.jdbc import ansi_merge_sql, jdbc_import_incremental


def test_merge_statement_updates_matched_and_inserts_new():
    sql = ansi_merge_sql("emp", "emp_staging", ["employee_id"], ["employee_id", "email", "salary"])
    assert sql == ('MERGE INTO emp t USING emp_staging s ON t."employee_id" = s."employee_id" '
                   'WHEN MATCHED THEN UPDATE SET "email" = s."email", "salary" = s."salary" '
                   'WHEN NOT MATCHED THEN INSERT ("employee_id", "email", "salary") '
                   'VALUES (s."employee_id", s."email", s."salary")')


def test_incremental_filter_reaches_the_source_scan(spark, tiny_dir):
    import contextlib
    import io

    lines = spark.read.parquet(f"{tiny_dir}/shop_lines.parquet")
    last = lines.agg(F.percentile_approx("line_id", 0.5)).first()[0]
    rows = jdbc_import_incremental(lines, "line_id", last)
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        rows.explain(mode="formatted")
    assert f"GreaterThan(line_id,{last})" in buf.getvalue()
    assert rows.count() == lines.where(F.col("line_id") > last).count()
    assert jdbc_import_incremental(lines, "line_id", None).count() == lines.count()

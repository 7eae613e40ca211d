"""Reporting lines: who works under whom, to any depth.

Managers are followed by doubling: after k rounds each employee knows the manager 2^k levels
up and the totals of all reports less than 2^k levels down.  So a line of a million levels
takes about 20 rounds, and the pairs of all managers and their indirect reports are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def _doubled(staff: DataFrame) -> DataFrame:
    """One round: every employee takes over what the manager at the end of their known line knows."""
    above = staff.select(F.col("employee_id").alias("ahead"), F.col("ahead").alias("further"), F.col("top").alias("top_ahead"),
                         F.col("levels").alias("levels_ahead"), F.col("lowest").alias("lowest_ahead"))
    below = (staff.where("ahead is not null").groupBy(F.col("ahead").alias("employee_id"))
             .agg(F.sum("people").alias("more_people"), F.sum("pay").cast("decimal(38,0)").alias("more_pay")))
    return (staff.join(above, "ahead", "left").join(below, "employee_id", "left").select(
        "employee_id", "salary", F.col("further").alias("ahead"), F.coalesce("top", "top_ahead").alias("top"),
        (F.col("levels") + F.coalesce("levels_ahead", F.lit(0))).alias("levels"),
        F.least("lowest", "lowest_ahead").alias("lowest"),
        (F.col("people") + F.coalesce("more_people", F.lit(0))).alias("people"),
        (F.col("pay") + F.coalesce("more_pay", F.lit(0))).cast("decimal(38,0)").alias("pay")))


def reporting_lines(employees: DataFrame) -> DataFrame:
    """Direct and indirect reports, their payroll, and the way to the top, per employee.

    ``employees`` has one row per ``employee_id`` with ``manager_id`` and ``salary``.  A manager
    who isn't among them counts as none.  Lines may run in a circle.  Everyone in a circle has
    all others of it, and all who report into it, as reports.  ``levels_up`` and
    ``top_manager_id`` are null for all whose line ends in a circle.
    """
    people = employees.select("employee_id", "manager_id", F.coalesce("salary", F.lit(0)).cast("decimal(38,0)").alias("salary"))
    known = people.select(F.col("employee_id").alias("manager_id"), F.col("employee_id").alias("ahead"))
    staff = people.join(known, "manager_id", "left")
    direct = (staff.where("ahead <> employee_id").groupBy(F.col("ahead").alias("employee_id"))
              .agg(F.count("*").alias("direct_reports")))
    staff = cut_lineage(staff.select(
        "employee_id", "salary", "ahead", F.when(F.col("ahead").isNull(), F.col("employee_id")).alias("top"),
        F.col("ahead").isNotNull().cast("int").alias("levels"), F.col("employee_id").alias("lowest"),
        F.lit(1).cast("long").alias("people"), F.col("salary").alias("pay")))

    # Once a round neither ends a line nor lowers a minimum, only circles are still being followed,
    # from everywhere to a member of the circle, and each member knows the circle's lowest id.
    state = None
    while True:
        found = staff.agg(F.count_distinct("ahead"), F.sum(F.col("lowest").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
        staff = cut_lineage(_doubled(staff))

    circle = (staff.where("ahead is not null").select(F.col("ahead").alias("employee_id")).distinct()
              .join(staff.select("employee_id", F.col("lowest").alias("circle")), "employee_id"))
    totals = (staff.where("ahead is not null").select("ahead", F.col("salary").alias("s"))
              .groupBy("ahead").agg(F.count("*").alias("n"), F.sum("s").alias("s"))
              .join(circle.withColumnRenamed("employee_id", "ahead"), "ahead")
              .groupBy("circle").agg(F.sum("n").alias("circle_people"), F.sum("s").alias("circle_pay")))
    return (staff.join(direct, "employee_id", "left").join(circle.join(totals, "circle"), "employee_id", "left").select(
        "employee_id", F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        (F.coalesce("circle_people", "people") - 1).alias("all_reports"),
        (F.coalesce("circle_pay", "pay") - F.col("salary")).cast("decimal(20,0)").alias("payroll"),
        F.when(F.col("ahead").isNull(), F.col("levels")).alias("levels_up"),
        F.when(F.col("ahead").isNull(), F.col("top")).alias("top_manager_id")))

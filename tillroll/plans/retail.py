"""Store sales and stock analytics over the sales fact and the inventory fact.

Sales lines: ``store_id, geo, scan_id, scan_type, dept_no, item_id, upc, units, amount,
cost, visit_date, returns, currency, company``; a repeated ``scan_id`` is a copy of the
same line.  Stock rows: ``store_id, geo, item_id, ..., load_ts, updated_ts, on_hand,
business_date, company``; restatements of a (store, item, day) carry a later ``load_ts``.

Scale notes: one store may hold a large share of all lines, so per-store work is done
with hash aggregates (partial aggregation before the shuffle) rather than windows over
a store; dimensions (items, stores, regions) join without hints, and Spark broadcasts those it measures as small;
the two facts meet only after each is aggregated to one row per (store, item, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numeric import ratio_half_up, safe_ratio
from tillroll.operators.relational import top_n_per_group
from tillroll.session import cut_lineage


def distinct_scans(sales: DataFrame, *columns: str) -> DataFrame:
    """Sales lines with a repeated ``scan_id`` counted once (copies are identical)."""
    cols = ["scan_id", *[c for c in columns if c != "scan_id"]]
    return sales.select(*cols).dropDuplicates(["scan_id"])


def store_item_daily_sales(sales: DataFrame) -> DataFrame:
    """Lines and exact sums of units, amount, cost and returns per store, item and day."""
    return (distinct_scans(sales, "store_id", "item_id", "visit_date", "units", "amount", "cost",
                           "returns")
            .groupBy("store_id", "item_id", "visit_date")
            .agg(F.count(F.lit(1)).alias("lines"),
                 *[F.sum(c).cast("decimal(19,2)").alias(c)
                   for c in ("units", "amount", "cost", "returns")]))


def dept_daily_return_rate(sales: DataFrame) -> DataFrame:
    """Sales, returns and returns / sales per company, department and day."""
    return (distinct_scans(sales, "company", "dept_no", "visit_date", "amount", "returns")
            .groupBy("company", "dept_no", "visit_date")
            .agg(F.sum("amount").cast("decimal(19,2)").alias("amount"),
                 F.sum("returns").cast("decimal(19,2)").alias("returns"))
            .withColumn("return_rate", safe_ratio(F.col("returns"), F.col("amount"))))


def store_sales_day_span(sales: DataFrame) -> DataFrame:
    """First and last sales day, active days and extreme line amounts per store."""
    return (sales.groupBy("store_id")
            .agg(F.min("visit_date").alias("first_day"), F.max("visit_date").alias("last_day"),
                 F.count_distinct("visit_date").alias("active_days"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount")))


def distinct_items_per_store_day(sales: DataFrame) -> DataFrame:
    """Exact distinct items and distinct lines per store and day."""
    return (distinct_scans(sales, "store_id", "visit_date", "item_id")
            .groupBy("store_id", "visit_date")
            .agg(F.count_distinct("item_id").alias("items"), F.count(F.lit(1)).alias("lines")))


def approx_distinct_items_per_store(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per store (relative std. error ``rsd``)."""
    return (sales.groupBy("store_id")
            .agg(F.approx_count_distinct("item_id", rsd).cast("bigint").alias("approx_items")))


def latest_stock(stock: DataFrame) -> DataFrame:
    """The latest on-hand figure per store, item and business day, with its version count.

    Latest = greatest load_ts, then greatest updated_ts, then greatest on_hand (nulls
    lowest).  A max over a struct does this in one hash aggregate, with no sort.
    """
    pick = F.max(F.struct("load_ts", "updated_ts", "on_hand", "company")).alias("_p")
    return (stock.groupBy("store_id", "item_id", "business_date")
            .agg(pick, F.count(F.lit(1)).alias("versions"))
            .select("store_id", "item_id", "business_date", F.col("_p.company").alias("company"),
                    F.col("_p.on_hand").alias("on_hand"), F.col("_p.load_ts").alias("load_ts"),
                    "versions"))


def inventory_cover_days(stock: DataFrame, sales: DataFrame, window_days: int = 7) -> DataFrame:
    """Days of stock cover per store and item.

    as_of is the latest business day with stock for the pair, on_hand its latest figure
    (restatements resolved as in :func:`latest_stock`); avg_daily_units is the units sold
    over the ``window_days`` days ending at as_of (distinct lines), divided by
    ``window_days``; cover_days = on_hand / avg_daily_units, null when either is null or
    the average is 0.  Both facts are reduced per (store, item, day) before they meet.
    """
    latest_day = (latest_stock(stock).groupBy("store_id", "item_id")
                  .agg(F.max(F.struct("business_date", "on_hand")).alias("_l"))
                  .select("store_id", "item_id", F.col("_l.business_date").alias("as_of"),
                          F.col("_l.on_hand").alias("on_hand")))
    daily = (distinct_scans(sales, "store_id", "item_id", "visit_date", "units")
             .where(F.col("item_id").isNotNull())
             .groupBy("store_id", "item_id", "visit_date").agg(F.sum("units").alias("units")))
    l, d = latest_day.alias("l"), daily.alias("d")
    in_window = ((F.col("l.store_id") == F.col("d.store_id")) & (F.col("l.item_id") == F.col("d.item_id"))
                 & F.col("d.visit_date").between(F.date_sub(F.col("l.as_of"), window_days - 1),
                                                 F.col("l.as_of")))
    per_pair = (l.join(d, in_window, "left")
                .groupBy("l.store_id", "l.item_id", "l.as_of", "l.on_hand")
                .agg(F.coalesce(F.sum("d.units"), F.lit(0)).alias("units")))
    avg = (per_pair["units"] / F.lit(window_days)).cast("decimal(19,4)")
    return per_pair.select("store_id", "item_id", "as_of", "on_hand", avg.alias("avg_daily_units"),
                           F.when(avg > 0, F.col("on_hand") / avg.cast("double")).alias("cover_days"))


def stock_restatements(stock: DataFrame) -> DataFrame:
    """Store-item-days whose stock was loaded at two or more distinct times.

    first_on_hand is the figure of the earliest load (then earliest update, then smallest
    on-hand, nulls first); latest_on_hand follows :func:`latest_stock`; change is their
    difference, null when either is null.
    """
    order = F.struct("load_ts", "updated_ts", "on_hand")
    per = (stock.groupBy("store_id", "item_id", "business_date")
           .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("load_ts").alias("loads"),
                F.min(order).alias("_f"), F.max(order).alias("_l")))
    return (per.where(F.col("loads") >= 2)
            .select("store_id", "item_id", "business_date", "versions", "loads",
                    F.col("_f.on_hand").alias("first_on_hand"),
                    F.col("_l.on_hand").alias("latest_on_hand"),
                    (F.col("_l.on_hand") - F.col("_f.on_hand")).alias("change")))


def late_inventory_loads(stock: DataFrame) -> DataFrame:
    """Rows loaded after the normal next-day load, per company and business day."""
    days_late = F.datediff(F.to_date("load_ts"), F.col("business_date")) - 1
    return (stock.withColumn("_late", days_late)
            .groupBy("company", "business_date")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_late") >= 1).alias("late_rows"),
                 F.max("_late").cast("int").alias("max_days_late")))


def stock_without_sales(stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Latest stock rows of a store, item and day on which the item did not sell there."""
    sold = (sales.where(F.col("item_id").isNotNull())
            .select("store_id", "item_id", F.col("visit_date").alias("business_date")).distinct())
    return (latest_stock(stock).join(sold, ["store_id", "item_id", "business_date"], "left_anti")
            .select("store_id", "item_id", "business_date", "company", "on_hand"))


def top_category_per_store_day(sales: DataFrame, items: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store and day, the category with the greatest sales amount (ties: smallest name)."""
    cats = items.select("item_id", "category")
    names = stores.select("store_id", "store_name")
    totals = (distinct_scans(sales, "store_id", "item_id", "visit_date", "amount")
              .where(F.col("amount").isNotNull())
              .join(cats, "item_id").where(F.col("category").isNotNull())
              .groupBy("store_id", "visit_date", "category")
              .agg(F.sum("amount").alias("total_amount")))
    best = (totals.groupBy("store_id", "visit_date")
            .agg(F.min(F.struct((-F.col("total_amount")).alias("neg"), "category")).alias("_b")))
    return (best.join(names, "store_id")
            .select("store_id", "store_name", "visit_date", F.col("_b.category").alias("category"),
                    (-F.col("_b.neg")).cast("decimal(19,2)").alias("total_amount")))


def latest_region_names(feed: DataFrame, company: str | None = None) -> DataFrame:
    """One name per region id: the feed row with the greatest received time (ties: name)."""
    rows = feed if company is None else feed.where(F.col("record.company") == company)
    received = F.try_to_timestamp(F.col("record.received_ts"))
    return (rows.select(F.col("region.id").alias("region_id"),
                        F.struct(received.alias("r"), F.col("region.name").alias("name")).alias("s"))
            .groupBy("region_id").agg(F.max("s").alias("s"))
            .select("region_id", F.col("s.name").alias("region_name")))


def latest_region_records(feed: DataFrame) -> DataFrame:
    """The current record of each region from a feed that re-sends regions.

    Current = greatest received time (parsed; unparsable or null lowest), then greatest
    name.  ``records`` counts the feed rows seen for the region.
    """
    received = F.try_to_timestamp(F.col("record.received_ts"))
    pick = F.max(F.struct(received.alias("r"), F.col("region.name").alias("name"),
                          F.col("region.manager").alias("manager"),
                          F.col("record.company").alias("company"), F.col("geo"),
                          F.col("record.received_ts").alias("received_ts"))).alias("p")
    return (feed.groupBy(F.col("region.id").alias("region_id"))
            .agg(pick, F.count(F.lit(1)).alias("records"))
            .select("region_id", F.col("p.name").alias("region_name"),
                    F.col("p.manager").alias("region_manager"), F.col("p.company").alias("company"),
                    F.col("p.geo").alias("geo"), F.col("p.received_ts").alias("received_ts"),
                    "records"))


def store_region_mismatches(stores: DataFrame, feed: DataFrame) -> DataFrame:
    """Stores whose region has no feed record, or whose own copy of the region name
    differs from the feed's current name (exact text; a null store-side name differs)."""
    current = (latest_region_records(feed).select("region_id",
                                                       F.col("region_name").alias("feed_region_name")))
    joined = stores.select("store_id", "store_name", "company", "region_id",
                           F.col("region_name").alias("store_region_name")).join(
        current, "region_id", "left")
    issue = (F.when(F.col("feed_region_name").isNull(), F.lit("missing_region"))
             .when(~F.col("store_region_name").eqNullSafe(F.col("feed_region_name")),
                   F.lit("name_differs")))
    return (joined.withColumn("issue", issue).where(F.col("issue").isNotNull())
            .select("store_id", "store_name", "company", "region_id", "store_region_name",
                    "feed_region_name", "issue"))


def out_of_stock_daily(stock: DataFrame, sales: DataFrame, stores: DataFrame, items: DataFrame,
                       feed: DataFrame, company: str = "CO20", geo: str = "US",
                       only_out_of_stock: bool = False) -> DataFrame:
    """Each stock row of one company and geo beside the same day's summed sales.

    Every stock row (restatements and repeats) is kept; days without sales drop out
    (inner join).  ``is_out_of_stock`` is on_hand < units sold, null when either is;
    ``only_out_of_stock`` keeps just the rows where it is true.
    """
    st = (stores.where(F.col("company") == company)
               .select("store_id", "store_name", "region_id"))
    it = items.where(F.col("geo") == geo).select("item_id", "item_desc", "category")
    rg = latest_region_names(feed, company)
    sold = (sales.where(F.col("company") == company)
            .groupBy("store_id", "item_id", F.col("visit_date").alias("business_date"))
            .agg(F.sum("units").cast("decimal(19,2)").alias("units_sold"),
                 F.sum("amount").cast("decimal(19,2)").alias("amount_sold"),
                 F.sum("returns").cast("decimal(19,2)").alias("returns")))
    rows = (stock.where(F.col("company") == company)
            .select("store_id", "item_id", "business_date", "on_hand")
            .join(st, "store_id").join(it, "item_id").join(rg, "region_id")
            .join(sold, ["store_id", "item_id", "business_date"]))
    out = rows.select(
        "business_date", F.year("business_date").alias("year"), "store_id", "store_name",
        "region_id", "region_name", "item_id", "item_desc", "category", "on_hand", "units_sold",
        "amount_sold", "returns",
        (F.col("on_hand") < F.col("units_sold")).alias("is_out_of_stock"))
    return out.where(F.col("is_out_of_stock")) if only_out_of_stock else out


def out_of_stock_by_region_day(daily: DataFrame) -> DataFrame:
    """Distinct store-items checked and out of stock per region and day, with their share."""
    per_pair = (daily.groupBy("region_id", "region_name", "business_date", "store_id", "item_id")
                .agg(F.max(F.coalesce(F.col("is_out_of_stock"), F.lit(False))).alias("oos")))
    return (per_pair.groupBy("region_id", "region_name", "business_date")
            .agg(F.count(F.lit(1)).alias("checked"), F.count_if("oos").alias("out_of_stock"))
            .withColumn("share", safe_ratio(F.col("out_of_stock"), F.col("checked"))))


def referential_items(items: DataFrame, n: int = 500) -> DataFrame:
    """The ``n`` current items with the greatest item_id per department (null department too)."""
    return top_n_per_group(items.where(F.col("is_current") == 1), ["dept_no"],
                           [F.col("item_id").desc()], n)


def referential_sales(sales: DataFrame, subset: DataFrame, since: str = "2024-03-01") -> DataFrame:
    """Sales lines on or after ``since`` whose item is in ``subset`` (repeats stay)."""
    ids = subset.select("item_id").distinct()
    return (sales.where(F.col("visit_date") >= F.lit(since).cast("date"))
            .join(ids, "item_id", "left_semi").select(*sales.columns))


def _item_day_units(sales: DataFrame) -> DataFrame:
    """Units sold per store, item and day, each scan line once."""
    return (distinct_scans(sales, "store_id", "item_id", "visit_date", "units")
            .where(F.col("item_id").isNotNull())
            .groupBy("store_id", "item_id", "visit_date").agg(F.sum("units").alias("units")))


def stock_cover_alerts(stock: DataFrame, sales: DataFrame, most_cover: int = 7) -> DataFrame:
    """Store-items with fewer than ``most_cover`` days of stock left while their sales rise.

    The latest stock figure is set against the units of the 7 days up to its day, which must
    exceed those of the 7 days before.  ``priority`` ranks a store's alerts by cover.
    """
    latest = (stock.groupBy("store_id", "item_id")
              .agg(F.max(F.struct("business_date", "load_ts", "updated_ts", "on_hand")).alias("_p"))
              .select("store_id", "item_id", F.col("_p.business_date").alias("stock_day"),
                      F.col("_p.on_hand").alias("on_hand")).where(F.col("on_hand").isNotNull()))
    age = F.datediff("stock_day", "visit_date")
    units = {name: F.coalesce(F.sum(F.when(age.between(lo, lo + 6), F.col("units"))), F.lit(0))
             .cast("decimal(19,2)").alias(name) for name, lo in (("units_7d", 0), ("units_before", 7))}
    cover = ratio_half_up(F.col("on_hand").cast("decimal(19,2)"), F.col("units_7d"), 2, in_scale=2, times=7)
    alerts = (latest.join(_item_day_units(sales), ["store_id", "item_id"])
              .groupBy("store_id", "item_id", "stock_day", "on_hand").agg(*units.values())
              .where((F.col("units_7d") > 0) & (F.col("units_7d") > F.col("units_before")))
              .withColumn("days_of_cover", cover.cast("decimal(18,2)"))
              .where(F.col("days_of_cover") < most_cover))
    rank = F.rank().over(Window.partitionBy("store_id").orderBy("days_of_cover"))
    return alerts.withColumn("priority", rank.cast("bigint"))


def demand_forecast_accuracy(stock: DataFrame, sales: DataFrame, items: DataFrame) -> DataFrame:
    """Forecast against sold units per department and week: absolute error, its share and the bias.

    Each store, item and day counts once, with its latest forecast; those without one are left
    out.  Items without a department form one group.
    """
    forecasts = (stock.groupBy("store_id", "item_id", F.col("business_date").alias("visit_date"))
                 .agg(F.max(F.struct("load_ts", "updated_ts", "forecast")).alias("_p"))
                 .select("store_id", "item_id", "visit_date", F.col("_p.forecast").alias("forecast"))
                 .where(F.col("forecast").isNotNull()))
    sold = F.coalesce(F.col("units"), F.lit(0).cast("decimal(19,2)"))
    total = {"forecast_units": F.col("forecast"), "sold_units": sold, "abs_error": F.abs(F.col("forecast") - sold)}
    weeks = (forecasts.join(_item_day_units(sales), ["store_id", "item_id", "visit_date"], "left")
             .join(items.select("item_id", "dept_no"), "item_id", "left")
             .groupBy("dept_no", F.to_date(F.date_trunc("week", "visit_date")).alias("week_start"))
             .agg(F.count("*").alias("forecasts"),
                  *[F.sum(c).cast("decimal(38,2)").alias(name) for name, c in total.items()]))
    bias = F.col("forecast_units") - F.col("sold_units")
    return (weeks.withColumn("error_share", safe_ratio(F.col("abs_error"), F.col("sold_units")))
            .withColumn("bias", safe_ratio(bias, F.col("sold_units"))))


def store_sales_forecast(sales: DataFrame, days: int = 14, history: int = 8) -> DataFrame:
    """Forecast of each store's units for the last ``days`` days of the table, beside those sold.

    Only earlier lines are learned from.  A store's level is its daily mean over the last
    ``history`` weeks, or since its first sale.  The shape of a week is that of all stores
    together, as one store's weekdays are too few to tell it from noise.
    """
    daily = (distinct_scans(sales, "store_id", "visit_date", "units")
             .groupBy("store_id", "visit_date").agg(F.sum("units").alias("units")))
    daily = cut_lineage(daily.withColumn("_last", sales.agg(F.max("visit_date")).scalar()))
    age = F.datediff("_last", "visit_date") - days  # 0 on the last day that may be learned from
    span = 7 * history
    known = daily.where(age >= 0).withColumn("_age", age)
    levels = (known.groupBy("store_id", "_last")
              .agg(F.sum(F.when(F.col("_age") < span, F.col("units").cast("double"))).alias("_sum"),
                   F.least(F.max("_age") + 1, F.lit(span)).alias("_days"))
              .select("store_id", "_last", (F.coalesce("_sum", F.lit(0.0)) / F.col("_days")).alias("_level")))
    recent = known.where(F.col("_age") < span)
    shape = (recent.groupBy(F.dayofweek("visit_date").alias("_weekday"))
             .agg(F.sum(F.col("units").cast("double")).alias("_units"), F.count_distinct("visit_date").alias("_n"))
             .select("_weekday", (F.col("_units") / F.col("_n")).alias("_mean")))
    typical = shape.agg(F.avg("_mean")).scalar()
    shape = shape.select("_weekday", F.coalesce(F.try_divide("_mean", typical), F.lit(1.0)).alias("_share"))
    ahead = F.explode(F.sequence(F.date_sub("_last", days - 1), F.col("_last")))
    forecast = F.greatest(F.col("_level") * F.coalesce("_share", F.lit(1.0)), F.lit(0.0))
    return (levels.select("store_id", "_level", ahead.alias("visit_date"))
            .withColumn("_weekday", F.dayofweek("visit_date")).join(shape, "_weekday", "left")
            .join(daily.select("store_id", "visit_date", "units"), ["store_id", "visit_date"], "left")
            .select("store_id", "visit_date", forecast.alias("forecast_units"),
                    F.coalesce("units", F.lit(0)).cast("decimal(19,2)").alias("sold_units")))

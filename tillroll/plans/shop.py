"""Web-shop order analytics: profit, co-purchases, association rules, product lists.

Inputs are order lines in the shape ``line_id, order_id, order_date, order_number,
customer_id, product_id, unit_price, quantity`` and a product catalog
``product_id, product_name, supplier_id, supplier_name, unit_price, ...``.

Scale notes: co-purchase work is quadratic per customer or basket, so every pair join
keeps the anchor side to the top products and aggregates to one row per
(customer, product) or (basket, product) before joining; the hot-key cost is then
bounded by ``anchors x distinct products`` of that customer, not by its line count.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_name_timestamp
from tillroll.functions.numeric import ratio_half_up
from tillroll.operators.relational import salted_pairs, top_k_distinct, top_n_per_group
from tillroll.session import cut_lineage


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Order lines with repeated ``line_id`` counted once (repeats are identical rows)."""
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return lines.select(*cols).dropDuplicates(["line_id"])


def customer_product_rows(lines: DataFrame) -> DataFrame:
    """rows(c, p): distinct lines per customer and product, null customers ignored."""
    return (distinct_lines(lines, "customer_id", "product_id")
            .where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("rows")))


def _reused(df: DataFrame, materialize: bool) -> DataFrame:
    """Materialise a reduced table that several branches of one plan read.

    Without it every branch would scan and deduplicate the order lines again; with it
    the lines are shuffled once and the branches read the (smaller) reduced table.
    """
    return cut_lineage(df) if materialize else df


def order_timestamps(lines: DataFrame) -> DataFrame:
    """One row per line_id with the order date text parsed to a UTC timestamp and day."""
    ts = month_name_timestamp(F.col("order_date"))
    return (distinct_lines(lines, "order_id", "order_date")
            .select("line_id", "order_id", ts.alias("order_ts"))
            .withColumn("order_day", F.to_date("order_ts")))


def _priced_lines(lines: DataFrame, catalog: DataFrame, *extra: str) -> DataFrame:
    products = (catalog.select("product_id", F.col("unit_price").alias("list_price"),
                                    "product_name", "supplier_id", "supplier_name"))
    return (distinct_lines(lines, "product_id", "unit_price", "quantity", *extra)
            .where(F.col("quantity").isNotNull())
            .join(products, "product_id"))


def top_profit_per_month(lines: DataFrame, catalog: DataFrame, by_year: bool = False) -> DataFrame:
    """Most profitable products per month name (years pooled), ties kept, profit > 0.

    cost = sum(quantity * list price); profit = sum(quantity * sale price) - cost;
    margin_pct = profit / cost * 100 rounded half up to 2 places (null when cost is 0).
    With ``by_year`` the month is 'yyyy-MM' of the parsed order date, so years stay apart.
    """
    priced = _priced_lines(lines, catalog, "order_date")
    month = (F.date_format(month_name_timestamp(F.col("order_date")), "yyyy-MM") if by_year
             else F.substring("order_date", 1, 3))
    if by_year:
        priced = priced.where(month.isNotNull())
    per = (priced.groupBy(month.alias("month"), "product_id")
           .agg(F.sum(F.col("quantity") * F.col("list_price")).alias("cost"),
                F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
                F.first("product_name").alias("product_name"),
                F.first("supplier_name").alias("supplier_name"))
           .withColumn("profit", F.col("revenue") - F.col("cost")))
    # the rank limit is applied to each task's rows before the shuffle by month
    best = top_n_per_group(per.where(F.col("profit") > 0), ["month"], [F.col("profit").desc()], 1,
                           ties=True)
    return best.select(
        "month", "product_id", "product_name", "supplier_name",
        F.col("profit").cast("decimal(38,2)").alias("profit"),
        ratio_half_up(F.col("profit"), F.col("cost"), 2, in_scale=2, times=100).alias("margin_pct"))


def monthly_supplier_revenue(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Revenue, cost, profit and distinct orders per supplier and 'yyyy-MM' month."""
    priced = _priced_lines(lines, catalog, "order_id", "order_date")
    ym = F.date_format(month_name_timestamp(F.col("order_date")), "yyyy-MM")
    return (priced.withColumn("year_month", ym).where(F.col("year_month").isNotNull())
            .groupBy("supplier_id", "year_month")
            .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
                 F.sum(F.col("quantity") * F.col("list_price")).alias("cost"),
                 F.count_distinct("order_id").alias("orders"))
            .select("supplier_id", "year_month",
                    F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    F.col("cost").cast("decimal(38,2)").alias("cost"),
                    (F.col("revenue") - F.col("cost")).cast("decimal(38,2)").alias("profit"),
                    "orders"))


def top_products_with_ties(lines: DataFrame, k: int = 10) -> DataFrame:
    """Products whose total quantity is among the k greatest distinct totals, dense-ranked."""
    totals = (distinct_lines(lines, "product_id", "quantity").groupBy("product_id")
              .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    return (top_k_distinct(totals, "total_quantity", k, "rank")
            .select("product_id", "total_quantity", F.col("rank").cast("int").alias("rank")))


def customer_product_lists(lines: DataFrame) -> DataFrame:
    """Per customer: distinct products ascending, aligned quantity sums, and line count.

    The array per customer is bounded by the number of distinct products it bought
    (lines are summed per product first), not by its number of lines.
    """
    per = (distinct_lines(lines, "customer_id", "product_id", "quantity")
           .where(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "product_id")
           .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("q"),
                F.count(F.lit(1)).alias("n")))
    return (per.groupBy("customer_id")
            .agg(F.sort_array(F.collect_list(F.struct("product_id", "q"))).alias("_items"),
                 F.sum("n").cast("bigint").alias("lines"))
            .select("customer_id",
                    F.transform("_items", lambda x: x["product_id"]).alias("products"),
                    F.transform("_items", lambda x: x["q"]).alias("quantities"),
                    "lines"))


def also_bought_counts(lines: DataFrame, product_id: int = 1,
                       include_self: bool = False) -> DataFrame:
    """For one product P: per other product B, sum over customers of rows(c,P)*rows(c,B)."""
    cp = customer_product_rows(lines)
    anchor = cp.where(F.col("product_id") == product_id).select(
        "customer_id", F.col("rows").alias("p_rows"))
    out = (cp.join(anchor, "customer_id")
           .groupBy("product_id").agg(F.sum(F.col("p_rows") * F.col("rows")).cast("bigint")
                                      .alias("count")))
    if not include_self:
        out = out.where(F.col("product_id") != product_id)
    return out.where(F.col("count") > 0)


def co_purchase_recommendations(lines: DataFrame, catalog: DataFrame, top: int = 10,
                                n: int = 3, materialize: bool = True) -> DataFrame:
    """For products with the ``top`` greatest distinct line counts, their ``n`` best partners.

    score(A, B) = sum over customers of rows(c, A) * rows(c, B); ties by smaller id.
    Output arrays of ids, names and scores are aligned in rank order.
    """
    cp = _reused(customer_product_rows(lines), materialize)
    counts = cp.groupBy("product_id").agg(F.sum("rows").alias("n_lines"))
    anchors = top_k_distinct(counts, "n_lines", top).select(F.col("product_id").alias("anchor_id"))
    a = (cp.join(anchors, cp.product_id == anchors.anchor_id)
         .select("customer_id", "anchor_id", F.col("rows").alias("a_rows")))
    scores = (a.join(cp, "customer_id").where(F.col("product_id") != F.col("anchor_id"))
              .groupBy("anchor_id", "product_id")
              .agg(F.sum(F.col("a_rows") * F.col("rows")).cast("bigint").alias("score")))
    best = top_n_per_group(scores, ["anchor_id"], [F.col("score").desc(), F.col("product_id")],
                           n, rank_col="pos")
    names = catalog.select("product_id", "product_name")
    named = best.join(names, "product_id", "left")
    arrays = (named.groupBy("anchor_id")
              .agg(F.sort_array(F.collect_list(F.struct("pos", "product_id", "product_name",
                                                         "score"))).alias("_r")))
    anchor_names = (catalog.select(F.col("product_id").alias("anchor_id"),
                                        F.col("product_name").alias("anchor_name")))
    return (arrays.join(anchor_names, "anchor_id", "left")
            .select("anchor_id", "anchor_name",
                    F.transform("_r", lambda x: x["product_id"]).alias("recommended_ids"),
                    F.transform("_r", lambda x: x["product_name"]).alias("recommended_names"),
                    F.transform("_r", lambda x: x["score"]).alias("scores")))


def shared_product_customers(lines: DataFrame, products: Iterable[int] = (17,)) -> DataFrame:
    """Customer pairs per chosen product, both orders and self-pairs included."""
    chosen = list(products)
    d = (lines.where(F.col("product_id").isin(chosen) & F.col("customer_id").isNotNull())
         .select("product_id", "customer_id").distinct())
    return salted_pairs(d, "product_id", "customer_id", "customer_a", "customer_b")


def rebase_product_cost(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows of sold products with unit_price set to the lowest sale price."""
    lowest = lines.groupBy("product_id").agg(F.min("unit_price").alias("_low"))
    cols = [F.col("_low").alias("unit_price") if c == "unit_price" else F.col(c)
            for c in catalog.columns]
    return lowest.join(catalog, "product_id").select(*cols)


def association_rules(lines: DataFrame, top: int = 10, both_directions: bool = False,
                      all_baskets: bool = False, min_support: float | None = None,
                      min_confidence: float | None = None,
                      min_lift: float | None = None, materialize: bool = True,
                      places: int = 2) -> DataFrame:
    """Support, confidence and lift of product pairs led by the top-selling products.

    Baskets are orders.  Top products have a total quantity among the ``top`` greatest
    distinct totals.  By default pairs are (A, B) with A in the top set and A < B, and
    N counts the baskets holding a top product; ``both_directions`` takes every B != A
    and ``all_baskets`` makes N the number of all baskets.  Ratios are exact and
    rounded half up to ``places`` decimals.
    """
    # one row per (basket, product) with its quantity; every branch below reads this
    bp = _reused(distinct_lines(lines, "order_id", "product_id", "quantity")
                 .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("q")), materialize)
    totals = bp.groupBy("product_id").agg(F.sum("q").alias("tq"))
    tops = top_k_distinct(totals, "tq", top).select(F.col("product_id").alias("product_a"))
    bp = bp.select("order_id", "product_id")
    freq = bp.groupBy("product_id").agg(F.count(F.lit(1)).alias("f"))
    held = bp.join(tops, bp.product_id == tops.product_a).select("order_id", "product_a")
    if all_baskets:
        n_baskets = bp.agg(F.count_distinct("order_id")).scalar()
    else:
        n_baskets = held.agg(F.count_distinct("order_id")).scalar()
    pairs = held.join(bp, "order_id")
    cond = (F.col("product_id") != F.col("product_a")) if both_directions else (
        F.col("product_a") < F.col("product_id"))
    counted = (pairs.where(cond).groupBy("product_a", F.col("product_id").alias("product_b"))
               .agg(F.count(F.lit(1)).alias("occurrences")))
    fa = freq.select(F.col("product_id").alias("product_a"), F.col("f").alias("f_a"))
    fb = freq.select(F.col("product_id").alias("product_b"), F.col("f").alias("f_b"))
    n = F.col("occurrences")
    dec = f"decimal({8 + places},{places})"
    rules = (counted.join(fa, "product_a").join(fb, "product_b")
             .withColumn("_n", n_baskets)
             .select("product_a", "product_b", "occurrences",
                     ratio_half_up(n, F.col("_n"), places).cast(dec).alias("support"),
                     ratio_half_up(n, F.col("f_a"), places).cast(dec).alias("confidence"),
                     ratio_half_up(n.cast("decimal(38,0)") * F.col("_n"),
                                   F.col("f_a").cast("decimal(38,0)") * F.col("f_b"), places)
                     .cast(dec).alias("lift")))
    if min_support is not None:
        rules = rules.where(F.col("support") >= min_support)
    if min_confidence is not None:
        rules = rules.where(F.col("confidence") >= min_confidence)
    if min_lift is not None:
        rules = rules.where(F.col("lift") > min_lift)
    return rules


def approx_customers_per_product(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per product (relative std. error ``rsd``)."""
    return (lines.groupBy("product_id")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint")
                 .alias("approx_customers")))


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """Baskets per calendar month and basket size (distinct products in the order), with
    their lines and total quantity.  Lines whose order date does not parse are left out.
    """
    dl = distinct_lines(lines, "order_id", "order_date", "product_id", "quantity")
    ym = F.date_format(month_name_timestamp(F.col("order_date")), "yyyy-MM")
    baskets = (dl.withColumn("year_month", ym).where(F.col("year_month").isNotNull())
               .groupBy("year_month", "order_id")
               .agg(F.count_distinct("product_id").alias("basket_size"),
                    F.count(F.lit(1)).alias("lines"),
                    F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))
    return (baskets.groupBy("year_month", "basket_size")
            .agg(F.count(F.lit(1)).alias("baskets"), F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("quantity").cast("bigint").alias("quantity")))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many customers bought, and what they spent.

    Lines without a customer or a readable order date are left out; a null quantity counts as 0.
    Lines are summed per customer, month and order first, so a busy customer has few rows.
    """
    month = F.trunc(month_name_timestamp(F.col("order_date")), "month")
    amount = F.coalesce(F.col("quantity"), F.lit(0)) * F.col("unit_price")
    bought = (distinct_lines(lines, "customer_id", "order_id", "order_date", "unit_price", "quantity")
              .where(F.col("customer_id").isNotNull()).withColumn("month", month)
              .where(F.col("month").isNotNull())
              .groupBy("customer_id", "month", "order_id").agg(F.sum(amount).alias("revenue")))
    first = bought.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    since = F.months_between("month", "cohort").cast("int")
    cells = (bought.join(first, "customer_id").groupBy("cohort", since.alias("months_since"))
             .agg(F.count_distinct("customer_id").alias("customers"),
                  F.count_distinct("order_id").alias("orders"),
                  F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    size = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return cells.join(size, "cohort").select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size",
        "customers", (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue")


def rolling_active_customers(lines: DataFrame, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct customers of the last 1, 7 and 30 days for every day, and those who are new or came back.

    Each day's customers become bitmaps, of 32,768 customers each.  A period's bitmaps are merged, so its exact count
    needs neither the order lines nor a list of customers.  A customer came back after an absence of the longest span.
    """
    active = (lines.select("customer_id", F.to_date(month_name_timestamp(F.col("order_date"))).alias("day"))
              .where("customer_id is not null and day is not null").distinct())
    bitmaps = active.groupBy("day", F.bitmap_bucket_number("customer_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("bits"))
    ends = active.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    days = ends.select(F.explode(F.sequence("first", "last")).alias("day"))
    before = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    back = F.col("before") < F.date_sub("day", max(spans))
    changes = active.withColumn("before", before).groupBy("day").agg(
        F.count(F.when(F.col("before").isNull(), 1)).alias("new_customers"), F.count(F.when(back, 1)).alias("returned_customers"))
    out, counts = days, []
    for span in spans:
        name = f"active_{span}d"
        reached = bitmaps.withColumn("day", F.explode(F.sequence("day", F.date_add("day", span - 1))))
        merged = reached.groupBy("day", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
        out = out.join(merged.groupBy("day").agg(F.sum(F.bitmap_count("bits")).alias(name)), "day", "left")
        counts.append(name)
    return out.join(changes, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*counts, "new_customers", "returned_customers")])

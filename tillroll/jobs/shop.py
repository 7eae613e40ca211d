"""Web-shop jobs over a folder of tables (``shop_lines``, ``catalog``).

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named like the tables;
the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs._sql import half_up
from tillroll.plans import shop
from tillroll.session import read_table


def top_profit_product_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most profitable products of each month name (years pooled), with supplier and margin."""
    return shop.top_profit_per_month(read_table(spark, tables_dir, "shop_lines"),
                                     read_table(spark, tables_dir, "catalog"))


TOP_PROFIT_PRODUCT_PER_MONTH_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, order_date, product_id, unit_price, quantity
           FROM shop_lines WHERE quantity IS NOT NULL),
p AS (SELECT substr(l.order_date, 1, 3) AS month, l.product_id,
             any_value(c.product_name) AS product_name, any_value(c.supplier_name) AS supplier_name,
             sum(l.quantity * c.unit_price) AS cost,
             sum(l.quantity * l.unit_price) - sum(l.quantity * c.unit_price) AS profit
      FROM l JOIN catalog c USING (product_id) GROUP BY 1, 2),
b AS (SELECT *, max(profit) OVER (PARTITION BY month) AS best FROM p)
SELECT month, product_id, product_name, supplier_name, CAST(profit AS DECIMAL(38,2)) AS profit,
       {half_up("profit * 100", "cost * 100", 10000)} AS margin_pct
FROM b WHERE profit = best AND profit > 0
"""


def monthly_supplier_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, cost, profit and distinct orders per supplier and calendar month."""
    return shop.monthly_supplier_revenue(read_table(spark, tables_dir, "shop_lines"),
                                         read_table(spark, tables_dir, "catalog"))


# Order dates: 'Mon d yyyy h:mm:ss:SSSAM' with blank runs; parsed with a pattern and a
# month lookup so the reference does not depend on DuckDB's strptime leniency.
ORDER_TS_SQL = r"""
CASE WHEN regexp_matches(s, '^[A-Za-z]{3} \d{1,2} \d{4} \d{1,2}:\d{2}:\d{2}:\d{3}[AaPp][Mm]$')
      AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                        upper(split_part(s, ' ', 1))) IS NOT NULL
      AND CAST(split_part(split_part(s, ' ', 4), ':', 1) AS INT) BETWEEN 1 AND 12
 THEN try_cast(make_timestamp(
        CAST(split_part(s, ' ', 3) AS BIGINT),
        list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                      upper(split_part(s, ' ', 1))),
        CAST(split_part(s, ' ', 2) AS BIGINT),
        CAST(split_part(split_part(s, ' ', 4), ':', 1) AS INT) % 12
          + CASE WHEN upper(right(s, 2)) = 'PM' THEN 12 ELSE 0 END,
        CAST(split_part(split_part(s, ' ', 4), ':', 2) AS BIGINT),
        CAST(split_part(split_part(s, ' ', 4), ':', 3) AS DOUBLE)
          + CAST(left(split_part(split_part(s, ' ', 4), ':', 4), 3) AS DOUBLE) / 1000) AS TIMESTAMP)
 END
"""

MONTHLY_SUPPLIER_REVENUE_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, order_id, order_date, product_id, unit_price, quantity
           FROM shop_lines WHERE quantity IS NOT NULL),
x AS (SELECT *, regexp_replace(trim(order_date), '\\s+', ' ', 'g') AS s FROM l),
t AS (SELECT *, {ORDER_TS_SQL} AS order_ts FROM x)
SELECT c.supplier_id, strftime(t.order_ts, '%Y-%m') AS year_month,
       CAST(sum(t.quantity * t.unit_price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(t.quantity * c.unit_price) AS DECIMAL(38,2)) AS cost,
       CAST(sum(t.quantity * t.unit_price) - sum(t.quantity * c.unit_price) AS DECIMAL(38,2)) AS profit,
       count(DISTINCT t.order_id) AS orders
FROM t JOIN catalog c USING (product_id)
WHERE t.order_ts IS NOT NULL
GROUP BY 1, 2
"""


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order date text ('Mon d yyyy h:mm:ss:SSSAM') parsed to a UTC timestamp and day per line."""
    return shop.order_timestamps(read_table(spark, tables_dir, "shop_lines"))


PARSE_ORDER_DATES_SQL = f"""
WITH x AS (SELECT DISTINCT line_id, order_id, regexp_replace(trim(order_date), '\\s+', ' ', 'g') AS s
           FROM shop_lines),
t AS (SELECT line_id, order_id, {ORDER_TS_SQL} AS order_ts FROM x)
SELECT line_id, order_id, order_ts, CAST(order_ts AS DATE) AS order_day FROM t
"""


def top_products_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose total ordered quantity is among the 10 greatest distinct totals."""
    return shop.top_products_with_ties(read_table(spark, tables_dir, "shop_lines"), k=10)


TOP_PRODUCTS_WITH_TIES_SQL = """
WITH t AS (SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
           FROM (SELECT DISTINCT line_id, product_id, quantity FROM shop_lines)
           GROUP BY product_id HAVING sum(quantity) IS NOT NULL),
r AS (SELECT *, CAST(dense_rank() OVER (ORDER BY total_quantity DESC) AS INT) AS rank FROM t)
SELECT product_id, total_quantity, rank FROM r WHERE rank <= 10
"""


def customer_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: products bought (ascending) with aligned quantity sums and line count."""
    return shop.customer_product_lists(read_table(spark, tables_dir, "shop_lines"))


CUSTOMER_PRODUCT_LISTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, customer_id, product_id, quantity FROM shop_lines
           WHERE customer_id IS NOT NULL),
p AS (SELECT customer_id, product_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS q, count(*) AS n
      FROM l GROUP BY 1, 2)
SELECT customer_id, list(product_id ORDER BY product_id) AS products,
       list(q ORDER BY product_id) AS quantities, CAST(sum(n) AS BIGINT) AS lines
FROM p GROUP BY customer_id
"""


def also_bought_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each other product was bought by the customers of product 1."""
    return shop.also_bought_counts(read_table(spark, tables_dir, "shop_lines"), product_id=1,
                                   include_self=False)


ALSO_BOUGHT_COUNTS_SQL = """
WITH l AS (SELECT DISTINCT line_id, customer_id, product_id FROM shop_lines WHERE customer_id IS NOT NULL),
cp AS (SELECT customer_id, product_id, count(*) AS r FROM l GROUP BY 1, 2)
SELECT b.product_id, CAST(sum(a.r * b.r) AS BIGINT) AS count
FROM cp a JOIN cp b USING (customer_id)
WHERE a.product_id = 1 AND b.product_id <> 1
GROUP BY b.product_id
"""


def co_purchase_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For the most-ordered products, the three products their customers also bought most."""
    return shop.co_purchase_recommendations(read_table(spark, tables_dir, "shop_lines"),
                                            read_table(spark, tables_dir, "catalog"), top=10, n=3)


CO_PURCHASE_RECOMMENDATIONS_SQL = """
WITH l AS (SELECT DISTINCT line_id, customer_id, product_id FROM shop_lines WHERE customer_id IS NOT NULL),
cp AS (SELECT customer_id, product_id, count(*) AS r FROM l GROUP BY 1, 2),
cnt AS (SELECT product_id, sum(r) AS n FROM cp GROUP BY 1),
anchors AS (SELECT product_id AS anchor_id FROM
            (SELECT product_id, dense_rank() OVER (ORDER BY n DESC) AS dr FROM cnt) WHERE dr <= 10),
s AS (SELECT a.product_id AS anchor_id, b.product_id, CAST(sum(a.r * b.r) AS BIGINT) AS score
      FROM cp a JOIN cp b USING (customer_id)
      WHERE a.product_id IN (SELECT anchor_id FROM anchors) AND b.product_id <> a.product_id
      GROUP BY 1, 2),
best AS (SELECT *, row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, product_id) AS pos FROM s)
SELECT best.anchor_id, an.product_name AS anchor_name,
       list(best.product_id ORDER BY pos) AS recommended_ids,
       list(c.product_name ORDER BY pos) AS recommended_names,
       list(best.score ORDER BY pos) AS scores
FROM best LEFT JOIN catalog c ON c.product_id = best.product_id
LEFT JOIN catalog an ON an.product_id = best.anchor_id
WHERE pos <= 3
GROUP BY best.anchor_id, an.product_name
"""


def shared_product_customer_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered customer pairs (self-pairs included) who bought product 17."""
    return shop.shared_product_customers(read_table(spark, tables_dir, "shop_lines"), products=[17])


SHARED_PRODUCT_CUSTOMER_PAIRS_SQL = """
WITH d AS (SELECT DISTINCT product_id, customer_id FROM shop_lines
           WHERE product_id IN (17) AND customer_id IS NOT NULL)
SELECT a.product_id, a.customer_id AS customer_a, b.customer_id AS customer_b
FROM d a JOIN d b USING (product_id)
"""


def rebase_product_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows of sold products with unit price set to the lowest sale price."""
    return shop.rebase_product_cost(read_table(spark, tables_dir, "shop_lines"),
                                    read_table(spark, tables_dir, "catalog"))


REBASE_PRODUCT_COST_SQL = """
SELECT c.product_id, c.product_name, c.supplier_id, c.supplier_name, m.low AS unit_price,
       c.package, c.is_discontinued
FROM catalog c JOIN (SELECT product_id, min(unit_price) AS low FROM shop_lines GROUP BY 1) m
USING (product_id)
"""


def basket_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Support, confidence and lift of pairs led by a top-selling product (A < B)."""
    return shop.association_rules(read_table(spark, tables_dir, "shop_lines"), top=10)


def basket_association_rules_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules from every top-selling product to every co-bought product, over all baskets."""
    return shop.association_rules(read_table(spark, tables_dir, "shop_lines"), top=10,
                                  both_directions=True, all_baskets=True)


def _rules_sql(pair_cond: str, n_source: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT line_id, order_id, product_id, quantity FROM shop_lines),
tq AS (SELECT product_id, sum(quantity) AS q FROM l GROUP BY 1 HAVING sum(quantity) IS NOT NULL),
tops AS (SELECT product_id FROM (SELECT product_id, dense_rank() OVER (ORDER BY q DESC) AS dr FROM tq)
         WHERE dr <= 10),
bp AS (SELECT DISTINCT order_id, product_id FROM l),
f AS (SELECT product_id, count(*) AS f FROM bp GROUP BY 1),
n_all AS (SELECT count(DISTINCT order_id) AS n FROM {n_source}),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS occurrences
          FROM bp a JOIN bp b USING (order_id)
          WHERE a.product_id IN (SELECT product_id FROM tops) AND {pair_cond}
          GROUP BY 1, 2)
SELECT p.product_a, p.product_b, p.occurrences,
       CAST({half_up("p.occurrences", "n_all.n")} AS DECIMAL(10,2)) AS support,
       CAST({half_up("p.occurrences", "fa.f")} AS DECIMAL(10,2)) AS confidence,
       CAST({half_up("p.occurrences * n_all.n", "fa.f * fb.f")} AS DECIMAL(10,2)) AS lift
FROM pairs p JOIN f fa ON fa.product_id = p.product_a JOIN f fb ON fb.product_id = p.product_b,
     n_all
"""


BASKET_ASSOCIATION_RULES_SQL = _rules_sql(
    "a.product_id < b.product_id",
    "bp WHERE product_id IN (SELECT product_id FROM tops)")

BASKET_ASSOCIATION_RULES_ALL_PAIRS_SQL = _rules_sql("a.product_id <> b.product_id", "bp")


def approx_customers_per_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per product (HyperLogLog++, 1% relative error)."""
    return shop.approx_customers_per_product(read_table(spark, tables_dir, "shop_lines"))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets per month and basket size, with their lines and quantity."""
    return shop.basket_size_distribution(read_table(spark, tables_dir, "shop_lines"))


BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH l AS (SELECT DISTINCT line_id, order_id, order_date, product_id, quantity FROM shop_lines),
x AS (SELECT *, regexp_replace(trim(order_date), '\\s+', ' ', 'g') AS s FROM l),
t AS (SELECT *, strftime({ORDER_TS_SQL}, '%Y-%m') AS year_month FROM x),
b AS (SELECT year_month, order_id, count(DISTINCT product_id) AS basket_size, count(*) AS lines,
             coalesce(sum(quantity), 0) AS quantity
      FROM t WHERE year_month IS NOT NULL GROUP BY 1, 2)
SELECT year_month, basket_size, count(*) AS baskets, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity
FROM b GROUP BY 1, 2
"""


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and their spending."""
    return shop.customer_cohort_retention(read_table(spark, tables_dir, "shop_lines"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM shop_lines WHERE customer_id IS NOT NULL),
x AS (SELECT *, regexp_replace(trim(order_date), '\\s+', ' ', 'g') AS s FROM l),
t AS (SELECT *, date_trunc('month', {ORDER_TS_SQL}) AS m FROM x),
k AS (SELECT *, min(m) OVER (PARTITION BY customer_id) AS c FROM t WHERE m IS NOT NULL),
n AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM k GROUP BY 1)
SELECT strftime(k.c, '%Y-%m') AS cohort_month, CAST(date_diff('month', k.c, m) AS INT) AS months_since,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(cohort_size) AS retention,
       count(DISTINCT order_id) AS orders,
       CAST(sum(coalesce(quantity, 0) * unit_price) AS DECIMAL(38,2)) AS revenue
FROM k JOIN n ON n.c = k.c GROUP BY k.c, m
"""


def rolling_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day the distinct customers of the last 1, 7 and 30 days, and those who are new or came back."""
    return shop.rolling_active_customers(read_table(spark, tables_dir, "shop_lines"))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH x AS (SELECT customer_id, regexp_replace(trim(order_date), '\\s+', ' ', 'g') AS s FROM shop_lines),
a AS (SELECT DISTINCT customer_id AS c, CAST({ORDER_TS_SQL} AS DATE) AS d FROM x WHERE customer_id IS NOT NULL),
b AS (SELECT *, lag(d) OVER (PARTITION BY c ORDER BY d) AS p FROM a WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT day, count(DISTINCT c) FILTER (d = day) AS active_1d, count(DISTINCT c) FILTER (d > day - 7) AS active_7d, count(DISTINCT c) AS active_30d,
       count(*) FILTER (d = day AND p IS NULL) AS new_customers, count(*) FILTER (d = day AND p < day - 30) AS returned_customers
FROM days LEFT JOIN b ON d BETWEEN day - 29 AND day GROUP BY day
"""

"""Analytics over the published star and the cleansed sales.

Every report is a grouped aggregation: partial aggregates combine map-side,
so a hot product, customer or order collapses before the shuffle.  Windows
appear only over already-aggregated rows (per category, per customer), and
global ranks use the range-partitioned numbering instead of an unpartitioned
window.  Only the dimension columns a report needs are joined to the fact.

Conventions shared by the star reports: revenue is the sum of non-NULL
``sales_amount`` (0.0 when none), units the sum of non-NULL quantities
(0 when none), and orders count distinct order numbers as exact text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import norm_key
from strata.functions.cleanse import product_number
from strata.operators.intervals import next_in_group
from strata.operators.joins import ensure_adaptive, sized
from strata.operators.ranking import with_ntile
from strata.plans import gold, silver
from strata.plans.sqlref import with_ctes
from strata.session import checkpoint_dir, run_concurrently
from strata.sources.tables import read_raw

DEFAULT_TOP_K = 5
# Frequent products of one basket that are paired in one piece.
BASKET_BLOCK = 500
DEFAULT_MIN_ORDERS = 20
DEFAULT_INACTIVE_DAYS = 365


def revenue() -> Column:
    return F.coalesce(F.sum("sales_amount"), F.lit(0.0))


def units(c: str = "quantity") -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def orders(c: str = "order_number") -> Column:
    return F.countDistinct(c)


def lines() -> Column:
    return F.count(F.lit(1))


def month_of(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_index(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * 12 + F.month(c)


# Reports over a star.

def by_month_category(star: gold.Star) -> DataFrame:
    s = star.joined(["category"], [])
    return s.groupBy(month_of("order_date").alias("order_month"), "category").agg(
        lines().alias("lines"), orders().alias("orders"), units().alias("units"), revenue().alias("revenue")
    )


def by_country_year(star: gold.Star) -> DataFrame:
    s = star.joined([], ["country"])
    return s.groupBy(F.year("order_date").alias("order_year"), "country").agg(
        F.countDistinct("customer_key").alias("customers"), orders().alias("orders"), revenue().alias("revenue")
    )


def lifetime_value(star: gold.Star) -> DataFrame:
    """Orders and revenue per customer; the dimension is joined to the totals, not to every order line."""
    totals = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        orders().alias("orders"),
        lines().alias("lines"),
        revenue().alias("revenue"),
    )
    g = totals.join(star.dim_customers.select("customer_key", "customer_id"), "customer_key", "left")
    return g.select(
        "customer_key", "customer_id", "first_order", "last_order", "orders", "lines", "revenue",
        F.try_divide(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
    )


def top_products(star: gold.Star, k: int = DEFAULT_TOP_K) -> DataFrame:
    s = star.joined(["category", "product_number"], []).where(F.col("product_key").isNotNull())
    g = s.groupBy("category", "product_number").agg(revenue().alias("revenue"), units().alias("units"))
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_number").asc_nulls_first())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_number", "revenue", "units")


def rfm_base(star: gold.Star, as_of: dt.date) -> DataFrame:
    """Per customer with a dated order: recency in days, orders and revenue."""
    f = star.fact_sales.where(F.col("customer_key").isNotNull())
    g = f.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"), orders().alias("frequency"), revenue().alias("monetary")
    )
    return g.where(F.col("_last").isNotNull()).select(
        "customer_key", F.datediff(F.lit(as_of), F.col("_last")).alias("recency_days"), "frequency", "monetary"
    )


def rfm(star: gold.Star, as_of: dt.date, buckets: int = 5) -> DataFrame:
    """Quintile scores; the three rankings are independent and run side by side."""
    checkpoint_dir(star.fact_sales.sparkSession)
    base = rfm_base(star, as_of).checkpoint(eager=True)
    total = base.count()
    key = F.col("customer_key").asc()
    orders = {
        "r_score": [F.col("recency_days").desc(), key],
        "f_score": [F.col("frequency").asc(), key],
        "m_score": [F.col("monetary").asc(), key],
    }
    scored = run_concurrently({
        name: (lambda n=name: with_ntile(base.select("customer_key", *[c for c in base.columns if c != "customer_key"]), n, orders[n], buckets, total)
               .select("customer_key", n))
        for name in orders
    })
    for s in scored.values():
        if isinstance(s, Exception):
            raise s
    out = base
    for name in orders:
        out = out.join(scored[name], "customer_key")
    return out.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def retention(star: gold.Star) -> DataFrame:
    f = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    active_months = f.select("customer_key", month_of("order_date").alias("m")).distinct()
    cohort = active_months.groupBy("customer_key").agg(F.min("m").alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = active_months.join(cohort, "customer_key").select(
        "cohort_month", (month_index("m") - month_index("cohort_month")).cast("int").alias("months_since")
    )
    g = act.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active"))
    g = g.join(sized(sizes), "cohort_month")
    return g.select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


def repeat_rate(star: gold.Star) -> DataFrame:
    f = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per = f.groupBy(F.year("order_date").alias("order_year"), "customer_key").agg(orders().alias("_n"))
    g = per.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_n") >= 2).alias("repeat_customers")
    )
    return g.withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def margin_as_of(star_as_of: gold.Star) -> DataFrame:
    s = star_as_of.joined(["product_number", "cost"], []).where(F.col("product_key").isNotNull())
    g = s.groupBy("product_key", "product_number").agg(
        lines().alias("lines"),
        units().alias("units"),
        revenue().alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("quantity").isNotNull(), F.col("quantity") * F.col("cost"))), F.lit(0.0)).alias("cost_total"),
    )
    g = g.withColumn("margin", F.col("revenue") - F.col("cost_total"))
    return g.withColumn("margin_pct", F.when(F.col("revenue") != 0, F.col("margin") / F.col("revenue")))


def running_revenue(star: gold.Star) -> DataFrame:
    s = star.joined(["category"], []).where(F.col("order_date").isNotNull())
    g = s.groupBy("category", month_of("order_date").alias("order_month")).agg(revenue().alias("revenue"))
    w = Window.partitionBy("category").orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return g.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def age_in_years(birth: str, on: str) -> Column:
    """Whole years from ``birth`` to ``on``; a birthday on ``on`` counts."""
    b, d = F.col(birth), F.col(on)
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band_sales(star: gold.Star) -> DataFrame:
    s = star.joined([], ["birthdate"])
    band = (F.floor(age_in_years("birthdate", "order_date") / 10) * 10).cast("int")
    return s.groupBy(band.alias("age_band")).agg(
        F.countDistinct("customer_key").alias("customers"), orders().alias("orders"), revenue().alias("revenue")
    )


def gaps(star: gold.Star) -> DataFrame:
    days = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull()).select(
        "customer_key", "order_date"
    ).distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    g = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    out = g.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("_gap").alias("min_gap_days"),
        F.max("_gap").alias("max_gap_days"),
        F.avg("_gap").alias("avg_gap_days"),
    )
    return out.where(F.col("order_days") >= 2)


def yoy_growth(star: gold.Star) -> DataFrame:
    s = star.joined(["category"], []).where(F.col("order_date").isNotNull())
    g = s.groupBy("category", F.year("order_date").alias("order_year")).agg(revenue().alias("revenue"))
    prev = g.select(F.col("category").alias("_pc"), (F.col("order_year") + 1).alias("_py"), F.col("revenue").alias("prev_revenue"))
    j = g.join(prev, g["category"].eqNullSafe(prev["_pc"]) & (g["order_year"] == prev["_py"]), "left")
    return j.select(
        "category",
        "order_year",
        "revenue",
        "prev_revenue",
        F.when(F.col("prev_revenue") != 0, F.col("revenue") / F.col("prev_revenue") - 1).alias("growth"),
    )


def inactive(star: gold.Star, as_of: dt.date, days: int = DEFAULT_INACTIVE_DAYS) -> DataFrame:
    last = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.max("order_date").alias("last_order")
    )
    d = star.dim_customers.select("customer_key", "customer_id").join(last, "customer_key", "left")
    d = d.withColumn("days_inactive", F.datediff(F.lit(as_of), F.col("last_order")))
    return d.where(F.col("last_order").isNull() | (F.col("days_inactive") > days)).select(
        "customer_key", "customer_id", "last_order", "days_inactive"
    )


def never_sold(dim_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    versions = dim_products.where(F.col("product_number").isNotNull()).groupBy("product_number").agg(
        F.count(F.lit(1)).alias("versions")
    )
    sold = raw_sales.select(norm_key("sls_prd_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return versions.join(sold, norm_key(versions["product_number"]) == sold["_k"], "left_anti")


# Reports over cleansed sales and products.

def basket_items(silver_sales: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs: trimmed order number, normalised product."""
    return (
        silver_sales.select(F.trim("sls_ord_num").alias("order"), norm_key("sls_prd_key").alias("product"))
        .where(F.col("order").isNotNull() & F.col("product").isNotNull())
        .distinct()
    )


def pair_counts(items: DataFrame, min_orders: int, block: int = BASKET_BLOCK) -> DataFrame:
    """Product pairs (product_a < product_b) in at least ``min_orders`` of the baskets of ``items``.

    A pair cannot occur in more baskets than either product, so products in
    fewer baskets are dropped before pairs are formed.  A basket of more than
    ``block`` such products is cut into blocks, and each pair of blocks is
    joined on its own, so one huge order is spread over tasks.
    """
    per_product = items.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
    frequent = per_product.where(F.col("_n") >= min_orders).select("product")
    kept = items.join(sized(frequent), "product", "left_semi")
    large = kept.groupBy("order").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") > block)
    blocks = F.coalesce(F.ceil(F.col("_size") / block), F.lit(1)).cast("int")
    placed = kept.join(sized(large), "order", "left").withColumn("_blocks", blocks)
    placed = placed.withColumn("_own", F.pmod(F.xxhash64("product"), F.col("_blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    a = placed.select("order", F.col("product").alias("product_a"), F.col("_own").alias("_i"), every.alias("_j"))
    b = placed.select("order", F.col("product").alias("product_b"), every.alias("_i"), F.col("_own").alias("_j"))
    pairs = a.join(b, ["order", "_i", "_j"]).where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def basket_pairs(silver_sales: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence."""
    checkpoint_dir(silver_sales.sparkSession)
    items = basket_items(silver_sales).checkpoint(eager=True)
    baskets = items.select("order").distinct().count()
    per_product = items.groupBy(F.col("product").alias("product_a")).agg(F.count(F.lit(1)).alias("_n"))
    return pair_counts(items, min_orders).join(per_product, "product_a").select(
        "product_a",
        "product_b",
        "orders",
        (F.col("orders") / F.lit(baskets)).alias("support"),
        (F.col("orders") / F.col("_n")).alias("confidence"),
    )


def lead_times(silver_sales: DataFrame) -> DataFrame:
    s = silver_sales.where(F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull())
    d = F.datediff("sls_ship_dt", "sls_order_dt")
    g = s.groupBy(month_of("sls_order_dt").alias("order_month")).agg(
        lines().alias("lines"),
        F.avg(d).alias("avg_days"),
        F.min(d).alias("min_days"),
        F.max(d).alias("max_days"),
        F.count_if(F.col("sls_ship_dt") < F.col("sls_order_dt")).alias("negative_lines"),
        F.count_if(F.coalesce(F.col("sls_ship_dt") > F.col("sls_due_dt"), F.lit(False))).alias("late_lines"),
    )
    return g.withColumn("late_share", F.col("late_lines") / F.col("lines"))


def rollup_orders(silver_sales: DataFrame) -> DataFrame:
    """One row per order. Dates are compared by their extremes: a second distinct count would multiply all lines."""
    g = silver_sales.groupBy(F.trim("sls_ord_num").alias("order_number")).agg(
        lines().alias("lines"),
        units("sls_quantity").alias("units"),
        F.coalesce(F.sum("sls_sales"), F.lit(0.0)).alias("total"),
        F.min("sls_order_dt").alias("order_date"),
        F.max("sls_ship_dt").alias("ship_date"),
        F.countDistinct(F.trim("sls_cust_id")).alias("customer_ids"),
        F.max("sls_order_dt").alias("_last"),
    )
    one_date = F.coalesce(F.col("order_date") == F.col("_last"), F.lit(True))
    return g.withColumn("consistent", (F.col("customer_ids") <= 1) & one_date).drop("_last")


def cost_changes(raw_products: DataFrame) -> DataFrame:
    """Cost change from each product version's previous version.

    Versions are grouped and ordered as for validity intervals; the previous
    version is the next one in the reversed order, found with
    ``next_in_group`` so a product with very many versions is spread over tasks.
    """
    ordered = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    reversed_order = [F.col(c).desc_nulls_last() for c in ordered]
    priced = raw_products.withColumn("_cost", F.coalesce(F.col("prd_cost"), F.lit(0.0)))
    linked = next_in_group(priced, [norm_key("prd_key")], reversed_order, "_cost", "prev_cost", exists_out="_has_prev")
    v = linked.where(F.col("_has_prev")).select(
        "prd_id",
        product_number("prd_key").alias("product_number"),
        "prd_start_dt",
        "prev_cost",
        F.col("_cost").alias("cost"),
    )
    change = F.col("cost") - F.col("prev_cost")
    return v.select(
        "prd_id", "product_number", "prd_start_dt", "prev_cost", "cost",
        change.alias("change"),
        F.when(F.col("prev_cost") != 0, change / F.col("prev_cost")).alias("change_pct"),
    )


# Jobs over a folder of raw tables.

def _star(spark: SparkSession, source_dir: str, dimension: str, version: str = "latest") -> gold.Star:
    """A star with only the dimension that a report needs."""
    return gold.star_from_raw(spark, source_dir, version=version, dimensions=(dimension,))


def sales_by_month_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_month_category(_star(spark, source_dir, "products"))


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return by_country_year(_star(spark, source_dir, "customers"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime_value(_star(spark, source_dir, "customers"))


def top_products_per_category(spark: SparkSession, source_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    return top_products(_star(spark, source_dir, "products"), k)


def rfm_scores(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    return rfm(_star(spark, source_dir, "customers"), as_of)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention(_star(spark, source_dir, "customers"))


def order_basket_pairs(spark: SparkSession, source_dir: str, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    ensure_adaptive(spark)
    return basket_pairs(silver.silver_sales(spark, source_dir), min_orders)


def ship_lead_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return lead_times(silver.silver_sales(spark, source_dir))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_rate(_star(spark, source_dir, "customers"))


def product_margin_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return margin_as_of(_star(spark, source_dir, "products", "as_of"))


def cost_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return cost_changes(read_raw(spark, source_dir, "crm_prd_info"))


def category_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return running_revenue(_star(spark, source_dir, "products"))


def customer_age_band_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return age_band_sales(_star(spark, source_dir, "customers"))


def order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return gaps(_star(spark, source_dir, "customers"))


def order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollup_orders(silver.silver_sales(spark, source_dir))


def yoy_category_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return yoy_growth(_star(spark, source_dir, "products"))


def inactive_customers(
    spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF, days: int = DEFAULT_INACTIVE_DAYS
) -> DataFrame:
    return inactive(_star(spark, source_dir, "customers"), as_of, days)


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    star = _star(spark, source_dir, "products")
    return never_sold(star.dim_products, read_raw(spark, source_dir, "crm_sales_details"))


# Reference SQL (DuckDB dialect) over the raw tables.

def _over_star(body: str) -> str:
    return with_ctes(gold.STAR_SQL_CTES, body)


SALES_BY_MONTH_CATEGORY_SQL = _over_star("""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category,
       count(*) AS lines, count(DISTINCT order_number) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(sales_amount), 0.0) AS revenue
FROM star GROUP BY 1, 2
""")

SALES_BY_COUNTRY_YEAR_SQL = _over_star("""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, country,
       count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
       coalesce(sum(sales_amount), 0.0) AS revenue
FROM star GROUP BY 1, 2
""")

CUSTOMER_LIFETIME_VALUE_SQL = _over_star("""
SELECT customer_key, customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_number) AS orders, count(*) AS lines, coalesce(sum(sales_amount), 0.0) AS revenue,
       coalesce(sum(sales_amount), 0.0) / nullif(count(DISTINCT order_number), 0) AS avg_order_value
FROM star WHERE customer_key IS NOT NULL GROUP BY customer_key, customer_id
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = _over_star("""
SELECT category, CAST(rank AS INTEGER) AS rank, product_number, revenue, units FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_number ASC NULLS FIRST) AS rank
  FROM (SELECT category, product_number, coalesce(sum(sales_amount), 0.0) AS revenue,
               CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units
        FROM star WHERE product_key IS NOT NULL GROUP BY category, product_number) g) r
WHERE rank <= 5
""")

RFM_SCORES_SQL = _over_star("""
SELECT customer_key, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_key ASC) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_key ASC) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_key ASC) AS INTEGER) AS m_score
FROM (SELECT customer_key, CAST(DATE '2026-01-01' - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency, coalesce(sum(sales_amount), 0.0) AS monetary
      FROM fact WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING max(order_date) IS NOT NULL) b
""")

COHORT_RETENTION_SQL = _over_star("""
SELECT a.cohort_month, CAST(a.months_since AS INTEGER) AS months_since, s.cohort_size, a.active,
       a.active / s.cohort_size AS retention
FROM (SELECT cohort_month, months_since, count(*) AS active FROM (
        SELECT m.customer_key, c.cohort_month,
               (year(m.m) * 12 + month(m.m)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS months_since
        FROM (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS m FROM fact
              WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) m
        JOIN (SELECT customer_key, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact
              WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) c
          ON m.customer_key = c.customer_key) x
      GROUP BY cohort_month, months_since) a
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT customer_key, min(CAST(date_trunc('month', order_date) AS DATE)) AS cohort_month FROM fact
        WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_key) y GROUP BY cohort_month) s
  ON s.cohort_month = a.cohort_month
""")

ORDER_BASKET_PAIRS_SQL = with_ctes({
    "silver_sales": silver.SILVER_SALES_SQL,
    "items": """SELECT DISTINCT trim(sls_ord_num, ' ') AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales
                WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL""",
    "per_product": "SELECT p, count(*) AS n FROM items GROUP BY p",
    "baskets": "SELECT count(DISTINCT o) AS n FROM items",
}, """
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders,
       count(*) / (SELECT n FROM baskets) AS support, count(*) / max(per_product.n) AS confidence
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p
JOIN per_product ON per_product.p = a.p
GROUP BY a.p, b.p HAVING count(*) >= 20
""")

SHIP_LEAD_TIME_STATS_SQL = with_ctes({"silver_sales": silver.SILVER_SALES_SQL}, """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days,
       CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS negative_lines,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt) / count(*) AS late_share
FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL GROUP BY 1
""")

REPEAT_PURCHASE_RATE_SQL = _over_star("""
SELECT order_year, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_rate
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key, count(DISTINCT order_number) AS n
      FROM fact WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2) g
GROUP BY order_year
""")

PRODUCT_MARGIN_AS_OF_SQL = with_ctes(
    gold.SILVER_CTES | {
        "dim_customers_keyed": gold.DIM_CUSTOMERS_KEYED_SQL,
        "dim_products_keyed": gold.DIM_PRODUCTS_KEYED_SQL,
    },
    """
SELECT product_key, product_number, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(sales_amount), 0.0) AS revenue,
       coalesce(sum(CASE WHEN quantity IS NOT NULL THEN quantity * cost END), 0.0) AS cost_total,
       coalesce(sum(sales_amount), 0.0) - coalesce(sum(CASE WHEN quantity IS NOT NULL THEN quantity * cost END), 0.0) AS margin,
       CASE WHEN coalesce(sum(sales_amount), 0.0) != 0 THEN
            (coalesce(sum(sales_amount), 0.0) - coalesce(sum(CASE WHEN quantity IS NOT NULL THEN quantity * cost END), 0.0))
            / coalesce(sum(sales_amount), 0.0) END AS margin_pct
FROM (
  SELECT d.product_key, d.product_number, d.cost, s.sls_quantity AS quantity, s.sls_sales AS sales_amount
  FROM (SELECT row_number() OVER () AS rid, * FROM silver_sales) s
  JOIN (SELECT rid, product_key FROM (
          SELECT s2.rid, d.product_key,
                 row_number() OVER (PARTITION BY s2.rid ORDER BY d.prd_start_dt DESC, d.product_key DESC) AS rn
          FROM (SELECT row_number() OVER () AS rid, * FROM silver_sales) s2
          JOIN dim_products_keyed d
            ON upper(rtrim(d.product_number, ' ')) = upper(rtrim(s2.sls_prd_key, ' '))
           AND d.prd_start_dt <= s2.sls_order_dt
           AND (d.prd_end_dt IS NULL OR s2.sls_order_dt <= d.prd_end_dt)) y
        WHERE rn = 1) pv ON pv.rid = s.rid
  JOIN dim_products_keyed d ON d.product_key = pv.product_key) x
GROUP BY product_key, product_number
""",
)

COST_CHANGE_HISTORY_SQL = """
SELECT prd_id, product_number, prd_start_dt, prev_cost, cost, cost - prev_cost AS change,
       CASE WHEN prev_cost != 0 THEN (cost - prev_cost) / prev_cost END AS change_pct
FROM (
  SELECT prd_id, substr(prd_key, 7) AS product_number, prd_start_dt, coalesce(prd_cost, 0.0) AS cost,
         lag(coalesce(prd_cost, 0.0)) OVER w AS prev_cost, row_number() OVER w AS pos
  FROM crm_prd_info
  WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' '))
               ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                        prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                        prd_end_dt ASC NULLS FIRST)) v
WHERE pos > 1
"""

CATEGORY_RUNNING_REVENUE_SQL = _over_star("""
SELECT category, order_month, revenue,
       sum(revenue) OVER (PARTITION BY category ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS cumulative_revenue
FROM (SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             coalesce(sum(sales_amount), 0.0) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2) g
""")

CUSTOMER_AGE_BAND_SALES_SQL = _over_star("""
SELECT CAST(floor((year(order_date) - year(birthdate)
              - CASE WHEN month(order_date) * 100 + day(order_date) < month(birthdate) * 100 + day(birthdate)
                     THEN 1 ELSE 0 END) / 10.0) * 10 AS INTEGER) AS age_band,
       count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
       coalesce(sum(sales_amount), 0.0) AS revenue
FROM star GROUP BY 1
""")

ORDER_GAPS_SQL = _over_star("""
SELECT customer_key, count(*) AS order_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days, avg(gap) AS avg_gap_days
FROM (SELECT customer_key, order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
      FROM (SELECT DISTINCT customer_key, order_date FROM fact
            WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) d) g
GROUP BY customer_key HAVING count(*) >= 2
""")

ORDER_ROLLUP_SQL = with_ctes({"silver_sales": silver.SILVER_SALES_SQL}, """
SELECT trim(sls_ord_num, ' ') AS order_number, count(*) AS lines,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, coalesce(sum(sls_sales), 0.0) AS total,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date,
       count(DISTINCT trim(sls_cust_id, ' ')) AS customer_ids,
       count(DISTINCT trim(sls_cust_id, ' ')) <= 1 AND count(DISTINCT sls_order_dt) <= 1 AS consistent
FROM silver_sales GROUP BY 1
""")

YOY_CATEGORY_GROWTH_SQL = _over_star("""
SELECT g.category, g.order_year, g.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue != 0 THEN g.revenue / p.revenue - 1 END AS growth
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, coalesce(sum(sales_amount), 0.0) AS revenue
      FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2) g
LEFT JOIN (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, coalesce(sum(sales_amount), 0.0) AS revenue
           FROM star WHERE order_date IS NOT NULL GROUP BY 1, 2) p
  ON g.category IS NOT DISTINCT FROM p.category AND p.order_year = g.order_year - 1
""")

INACTIVE_CUSTOMERS_SQL = _over_star("""
SELECT d.customer_key, d.customer_id, l.last_order, CAST(DATE '2026-01-01' - l.last_order AS INTEGER) AS days_inactive
FROM dim_customers_keyed d
LEFT JOIN (SELECT customer_key, max(order_date) AS last_order FROM fact WHERE customer_key IS NOT NULL GROUP BY 1) l
  ON l.customer_key = d.customer_key
WHERE l.last_order IS NULL OR DATE '2026-01-01' - l.last_order > 365
""")

PRODUCTS_NEVER_SOLD_SQL = _over_star("""
SELECT product_number, count(*) AS versions FROM dim_products_keyed
WHERE product_number IS NOT NULL
  AND upper(rtrim(product_number, ' ')) NOT IN (
      SELECT upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details WHERE sls_prd_key IS NOT NULL)
GROUP BY product_number
""")

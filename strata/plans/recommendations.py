"""Products to offer next, from what other baskets hold together.

The chance of a product, given one the customer already has, is the share of
that product's baskets which hold both.  Pair counts come from
``analytics.pair_counts``, so products below the support threshold never form
pairs and a huge order is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import integer_text, norm_key
from strata.operators.joins import ensure_adaptive, sized
from strata.plans import silver
from strata.plans.analytics import DEFAULT_MIN_ORDERS, basket_items, pair_counts
from strata.plans.sqlref import with_ctes
from strata.session import checkpoint_dir

DEFAULT_OFFERS = 5
# Candidates of one product that are joined to a customer's purchase at a time.
PAGE = 16


def chances(items: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS) -> DataFrame:
    """Per ordered pair of products: the share of ``given``'s baskets that hold ``product`` too."""
    pairs = pair_counts(items, min_orders)
    both = F.explode(F.array(
        F.struct(F.col("product_a").alias("given"), F.col("product_b").alias("product")),
        F.struct(F.col("product_b").alias("given"), F.col("product_a").alias("product")),
    ))
    per_product = items.groupBy(F.col("product").alias("given")).agg(F.count(F.lit(1)).alias("baskets"))
    return pairs.select(both.alias("pair"), "orders").select("pair.*", "orders").join(per_product, "given").select(
        "given", "product", (F.col("orders") / F.col("baskets")).alias("chance")
    )


def candidates(bought: DataFrame, likely: DataFrame, k: int) -> DataFrame:
    """Per customer and product bought, the products that can be among the customer's ``k`` best offers.

    A product that sells with everything has a chance for every product, but only
    the first ones of its list matter: ahead of an offer stand fewer than ``k``
    other offers, and products that the customer has.  Lists are joined page by
    page, so nobody meets a longer part of them.
    """
    best = Window.partitionBy("given").orderBy(F.desc("chance"), "product")
    placed = likely.withColumn("_place", F.row_number().over(best))
    placed = placed.withColumn("_page", F.floor((F.col("_place") - 1) / PAGE)).checkpoint(eager=True)
    last = placed.groupBy("given").agg(F.max("_page").alias("_last"))
    reach = bought.groupBy("cst_id").agg((F.count(F.lit(1)) + k).alias("_reach"))
    pages = F.sequence(F.lit(0).cast("bigint"), F.least("_last", F.floor((F.col("_reach") - 1) / PAGE)))
    asked = bought.join(sized(last), "given").join(reach, "cst_id").withColumn("_page", F.explode(pages))
    near = asked.join(sized(placed), ["given", "_page"]).where(F.col("_place") <= F.col("_reach"))
    return near.select("cst_id", "given", "product", "chance")


def recommend(sales: DataFrame, customers: DataFrame, products: DataFrame, min_orders: int = DEFAULT_MIN_ORDERS, k: int = DEFAULT_OFFERS) -> DataFrame:
    """The ``k`` best offers per customer, among listed products that the customer has not bought.

    All three tables are cleansed ones.  A score is the greatest chance given
    any product bought; ties go to the smaller product number.
    """
    checkpoint_dir(sales.sparkSession)
    items = basket_items(sales).checkpoint(eager=True)
    listed = products.select(norm_key("prd_key").alias("product")).distinct()
    likely = chances(items, min_orders).join(listed, "product", "left_semi")
    lines = sales.select(integer_text("sls_cust_id").alias("cst_id"), norm_key("sls_prd_key").alias("given")).distinct()
    bought = lines.join(customers.select("cst_id"), "cst_id", "left_semi").where(F.col("given").isNotNull()).checkpoint(eager=True)
    offers = candidates(bought, likely, k).groupBy("cst_id", "product").agg(F.max("chance").alias("score"))
    new = offers.join(bought.withColumnRenamed("given", "product"), ["cst_id", "product"], "left_anti")
    best = Window.partitionBy("cst_id").orderBy(F.desc("score"), "product")
    ranked = new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("cst_id").alias("customer_id"), "rank", F.col("product").alias("product_number"), "score")


def product_recommendations(spark: SparkSession, source_dir: str, min_orders: int = DEFAULT_MIN_ORDERS, k: int = DEFAULT_OFFERS) -> DataFrame:
    ensure_adaptive(spark)
    tables = (job(spark, source_dir) for job in (silver.silver_sales, silver.silver_customers, silver.silver_products))
    return recommend(*tables, min_orders, k)


# Reference SQL (DuckDB dialect) over the raw tables.

PRODUCT_RECOMMENDATIONS_SQL = with_ctes({
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "items": """
SELECT DISTINCT trim(sls_ord_num, ' ') AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_sales
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL""",
    "chances": """
SELECT a.p AS given, b.p AS product, count(*) / max(n) AS chance
FROM items a JOIN items b ON a.o = b.o AND a.p != b.p JOIN (SELECT p, count(*) AS n FROM items GROUP BY p) s ON s.p = a.p
GROUP BY a.p, b.p HAVING count(*) >= 20""",
    "bought": """
SELECT DISTINCT c.cst_id, upper(rtrim(sls_prd_key, ' ')) AS p
FROM silver_sales JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) c
  ON c.cst_id = CASE WHEN regexp_full_match(trim(sls_cust_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(sls_cust_id, ' ') AS BIGINT) END
WHERE sls_prd_key IS NOT NULL""",
    "offers": """
SELECT cst_id, product, max(chance) AS score FROM bought JOIN chances ON given = p
WHERE product IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products WHERE prd_key IS NOT NULL)
  AND (cst_id, product) NOT IN (SELECT (cst_id, p) FROM bought)
GROUP BY cst_id, product""",
}, """
SELECT cst_id AS customer_id, CAST(rank AS INTEGER) AS rank, product AS product_number, score
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY score DESC, product) AS rank FROM offers) r WHERE rank <= 5
""")

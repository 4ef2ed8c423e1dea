"""How much late order lines change months that were already published.

Two times belong to a sale: its order month, and the moment its line arrived.
A month is published a few days after it ends; lines that arrive later restate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import norm_key
from strata.operators.joins import ensure_adaptive, lookup_value
from strata.plans import gold, silver
from strata.plans.bronze import sql_first_delivery_rows
from strata.plans.incremental import delivered_lines
from strata.plans.sqlref import with_ctes
from strata.sources import feeds as fl
from strata.sources.tables import read_feed_lines, read_raw

DEFAULT_CLOSE_DAYS = 7
DAY_MICROS = 86_400_000_000


def received_sales(raw_sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Cleansed order lines with their arrival: null for the given table, else the file's first delivery."""
    given = silver.clean_sales(raw_sales.withColumn("received_at", F.lit(None).cast("timestamp")), keep=("received_at",))
    bound = fl.bind(delivered_lines(lines, "sales_details"), "sales_details", keep=("received_at",))
    return given.unionByName(silver.clean_sales(bound.where(F.col("reason").isNull()), keep=("received_at",)))


def product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The category of each normalised product number's latest version."""
    dim = gold.build_dim_products(products, categories)
    return gold.latest_product_lookup(dim).join(dim.select("product_key", "category"), "product_key").select("_pn", "category")


def restated_revenue(sales: DataFrame, categories: DataFrame, close_days: int = DEFAULT_CLOSE_DAYS) -> DataFrame:
    """Revenue per order month and category as first published, and after late lines.

    ``sales`` comes from ``received_sales``, ``categories`` from
    ``product_categories``.  Lines without an order date are left out.
    """
    month = F.trunc("sls_order_dt", "month")
    published = F.unix_date(F.date_add(F.add_months(month, 1), close_days)) * F.lit(DAY_MICROS)
    dated = sales.where(F.col("sls_order_dt").isNotNull()).select(
        month.cast("date").alias("order_month"),
        F.col("sls_prd_key"),
        F.coalesce(F.unix_micros("received_at") >= published, F.lit(False)).alias("late"),
        F.coalesce("sls_sales", F.lit(0.0)).alias("revenue"),
    )
    known = lookup_value(dated, categories, norm_key("sls_prd_key"), "_pn", "category")
    late = F.col("late")
    return known.groupBy("order_month", "category").agg(
        F.sum(F.when(late, 0.0).otherwise(F.col("revenue"))).alias("first_revenue"),
        F.sum(F.when(late, F.col("revenue")).otherwise(0.0)).alias("late_revenue"),
        F.sum("revenue").alias("restated_revenue"),
        F.count_if(late).alias("late_lines"),
    )


def late_sales_restatement(spark: SparkSession, source_dir: str, close_days: int = DEFAULT_CLOSE_DAYS) -> DataFrame:
    ensure_adaptive(spark)
    sales = received_sales(read_raw(spark, source_dir, "crm_sales_details"), read_feed_lines(spark, source_dir))
    categories = product_categories(silver.silver_products(spark, source_dir), silver.silver_categories(spark, source_dir))
    return restated_revenue(sales, categories, close_days)


# Reference SQL (DuckDB dialect) over the raw tables.

_RECEIVED = "SELECT received_at, sls_ord_num,"
LATE_SALES_RESTATEMENT_SQL = with_ctes(
    gold.STAR_SQL_CTES | {
        "delivered": sql_first_delivery_rows("sales_details"),
        "received": f"""
SELECT sls_prd_key, sls_order_dt, sls_sales, CAST(NULL AS TIMESTAMPTZ) AS received_at FROM silver_sales
UNION ALL SELECT sls_prd_key, sls_order_dt, sls_sales, received_at
FROM ({silver.SILVER_SALES_SQL.replace("SELECT sls_ord_num,", _RECEIVED, 1).replace("FROM crm_sales_details", "FROM delivered")}) d""",
        "latest": """
SELECT number, category FROM (
  SELECT upper(rtrim(product_number, ' ')) AS number, category,
         row_number() OVER (PARTITION BY upper(rtrim(product_number, ' ')) ORDER BY prd_start_dt DESC NULLS LAST, product_key DESC) AS rn
  FROM dim_products_keyed WHERE product_number IS NOT NULL) p WHERE rn = 1""",
        "judged": """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, category, coalesce(sls_sales, 0.0) AS revenue,
       coalesce(timezone('UTC', received_at) >= date_trunc('month', sls_order_dt) + INTERVAL 1 MONTH + INTERVAL 7 DAY, false) AS late
FROM received LEFT JOIN latest ON number = upper(rtrim(sls_prd_key, ' ')) WHERE sls_order_dt IS NOT NULL""",
    },
    """
SELECT order_month, category, sum(CASE WHEN late THEN 0.0 ELSE revenue END) AS first_revenue,
       sum(CASE WHEN late THEN revenue ELSE 0.0 END) AS late_revenue, sum(revenue) AS restated_revenue,
       count(*) FILTER (WHERE late) AS late_lines
FROM judged GROUP BY order_month, category
""",
)

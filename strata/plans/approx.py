"""Cheap statistics over the whole sales history: sketches, samples, robust outliers.

* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``),
  whose per-partition sketches merge in the shuffle, so no customer list is
  ever gathered per month.
* Order-value quantiles use ``percentile_approx`` (a mergeable quantile
  summary with a chosen rank accuracy).
* Heavy hitters are exact counts: a grouped count combines map-side, so a
  product on a tenth of all lines costs one row per partition, as cheap as a
  sketch and without its error.
* Sampling keeps each row independently with a per-stratum probability: a
  hash of the seed and the row's place in its file decides, so the sample
  does not depend on how files are split into tasks.
* Price medians are exact and skew-safe: prices are first counted per
  (product, price), and the medians are found on those counts with a
  running sum, so a hot product never has its lines gathered in one buffer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import norm_key
from strata.plans import silver
from strata.plans.analytics import month_of, rollup_orders
from strata.plans.sqlref import with_ctes
from strata.schemas import SILVER_SALES_DETAILS, column_names
from strata.sources.tables import read_raw

DEFAULT_RSD = 0.01
DEFAULT_QUANTILE_ACCURACY = 10_000
DEFAULT_HEAVY_SHARE = 0.01
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SEED = 42
OUTLIER_SPREADS = 5.0
MIN_RELATIVE_SPREAD = 0.01


def monthly_customers(silver_sales: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    s = silver_sales.where(F.col("sls_order_dt").isNotNull())
    customer = F.trim("sls_cust_id")
    return s.groupBy(month_of("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(customer, rsd).cast("double").alias("approx_customers"),
    )


def order_value_quantiles(silver_sales: DataFrame, accuracy: int = DEFAULT_QUANTILE_ACCURACY) -> DataFrame:
    orders = rollup_orders(silver_sales).where(F.col("order_date").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    g = orders.groupBy(F.year("order_date").alias("order_year")).agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select("order_year", "orders", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(raw_sales: DataFrame, share: float = DEFAULT_HEAVY_SHARE) -> DataFrame:
    products = raw_sales.select(norm_key("sls_prd_key").alias("product_number")).where(F.col("product_number").isNotNull())
    total = products.count()
    counts = products.groupBy("product_number").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(total * share))


def fraction_for(stratum: Column, fraction: float | Mapping[object, float]) -> Column:
    """Keep probability per stratum: one number for all, or a mapping (missing keys keep 0)."""
    if not isinstance(fraction, Mapping):
        return F.lit(float(fraction))
    expr = F.lit(0.0)
    for key, f in fraction.items():
        cond = stratum.isNull() if key is None else (stratum == F.lit(key))
        expr = F.when(cond, F.lit(float(f))).otherwise(expr)
    return expr


def stratified_sample(
    df: DataFrame, stratum: Column, fraction: float | Mapping[object, float], row_id: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Bernoulli sample: each row kept independently with its stratum's probability.

    The columns ``row_id`` tell rows apart.  The same seed over the same rows
    gives the same sample, whatever their order or partitioning.
    """
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), *row_id), F.lit(steps)) / F.lit(float(steps))
    return df.where(draw < fraction_for(stratum, fraction))


def weighted_median(df: DataFrame, groups: list[str], value: str, weight: str) -> DataFrame:
    """Exact median of ``value`` per group, each row counting ``weight`` times.

    For an even total the mean of the two middle values.  Works on
    pre-counted rows, so its cost follows the distinct values per group.
    """
    w = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*groups)
    ranked = df.withColumn("_cum", F.sum(weight).over(w)).withColumn("_n", F.sum(weight).over(total))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    g = ranked.groupBy(*groups).agg(
        F.min(F.when(F.col("_cum") >= lo, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi, F.col(value))).alias("_hi"),
    )
    return g.select(*groups, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def flag_price_outliers(silver_sales: DataFrame, spreads: float = OUTLIER_SPREADS) -> DataFrame:
    lines = silver_sales.where(F.col("sls_prd_key").isNotNull() & F.col("sls_price").isNotNull()).select(
        "sls_ord_num", norm_key("sls_prd_key").alias("product_number"), F.col("sls_price").alias("price")
    )
    counted = lines.groupBy("product_number", "price").agg(F.count(F.lit(1)).alias("_w"))
    medians = weighted_median(counted, ["product_number"], "price", "_w").withColumnRenamed("median", "median_price")
    deviations = counted.join(medians, "product_number").select(
        "product_number", F.abs(F.col("price") - F.col("median_price")).alias("_dev"), "_w"
    ).groupBy("product_number", "_dev").agg(F.sum("_w").alias("_w"))
    mads = weighted_median(deviations, ["product_number"], "_dev", "_w").withColumnRenamed("median", "_mad")
    stats = medians.join(mads, "product_number").select(
        "product_number",
        "median_price",
        F.greatest(F.col("_mad"), F.lit(MIN_RELATIVE_SPREAD) * F.abs(F.col("median_price"))).alias("spread"),
    )
    flagged = lines.join(stats, "product_number").where(
        (F.col("spread") > 0) & (F.abs(F.col("price") - F.col("median_price")) > F.lit(spreads) * F.col("spread"))
    )
    return flagged.select("sls_ord_num", "product_number", "price", "median_price", "spread")


# Jobs over a folder of raw tables.

def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_customers(silver.silver_sales(spark, source_dir))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_value_quantiles(silver.silver_sales(spark, source_dir))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return heavy_hitters(read_raw(spark, source_dir, "crm_sales_details"))


def sample_sales_by_year(
    spark: SparkSession, source_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    place = ("_metadata.file_name", "_metadata.row_index")
    sales = silver.clean_sales(read_raw(spark, source_dir, "crm_sales_details"), keep=place)
    sales = sales.withColumn("order_year", F.year("sls_order_dt"))
    kept = stratified_sample(sales, F.col("order_year"), fraction, ("file_name", "row_index"), seed)
    return kept.select("order_year", *column_names(SILVER_SALES_DETAILS))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_price_outliers(silver.silver_sales(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables, for the exactly stated results.

PRICE_OUTLIERS_SQL = with_ctes(
    {
        "silver_sales": silver.SILVER_SALES_SQL,
        "lines": """SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_price AS price
                    FROM silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL""",
        "med": "SELECT product_number, median(price) AS m FROM lines GROUP BY product_number",
        "mad": """SELECT l.product_number, median(abs(l.price - med.m)) AS mad
                  FROM lines l JOIN med ON med.product_number = l.product_number GROUP BY l.product_number""",
    },
    """
SELECT l.sls_ord_num, l.product_number, l.price, med.m AS median_price, greatest(mad.mad, 0.01 * abs(med.m)) AS spread
FROM lines l JOIN med ON med.product_number = l.product_number JOIN mad ON mad.product_number = l.product_number
WHERE greatest(mad.mad, 0.01 * abs(med.m)) > 0 AND abs(l.price - med.m) > 5 * greatest(mad.mad, 0.01 * abs(med.m))
""",
)

"""Surrogate keys that survive every refresh.

The warehouse's dimensions are numbered anew on each refresh.  Reports and
extracts that outlive a refresh use the register kept here instead: every
customer id and product number gets its key when it first arrives, and keeps
it.  The register only grows.  Keys are dense per entity, in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleanse import product_number
from strata.functions.keys import norm_key
from strata.operators.surrogate import with_surrogate_key
from strata.plans.bronze import sql_first_delivery_rows
from strata.plans.sqlref import with_ctes
from strata.sources import feeds as fl
from strata.sources.store import TableStore, run_root
from strata.sources.tables import read_feed_lines, read_raw

MEMBER_KEYS = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("business_key", T.StringType()),
    T.StructField("surrogate_key", T.LongType()),
    T.StructField("first_received", T.TimestampType()),
])


def members(customers: DataFrame, products: DataFrame, received: Column) -> DataFrame:
    """Customer ids and normalised product numbers that raw rows name, with their arrival."""
    ids = customers.select(F.lit("customer").alias("entity"), F.col("cst_id").cast("string").alias("business_key"), received.alias("first_received"))
    numbers = products.select(F.lit("product"), norm_key(product_number("prd_key")), received)
    return ids.union(numbers).where(F.col("business_key").isNotNull())


def extend_register(store: TableStore, arrived: DataFrame, sources: tuple[str, ...]) -> None:
    """Give members that have no key yet the next ones, by arrival, then by id or product number."""
    register = store.read("gold", "member_keys", MEMBER_KEYS)
    first = arrived.groupBy("entity", "business_key").agg(F.min("first_received").alias("first_received"))
    new = first.join(register, ["entity", "business_key"], "left_anti")
    number = F.when(F.col("entity") == "customer", F.col("business_key").cast("long")).asc_nulls_first()
    ranked = with_surrogate_key(new, "rank", ["entity", "first_received", number, "business_key"])
    # one row per entity: where its keys go on, and where its ranks begin
    last = register.groupBy("entity").agg(F.max("surrogate_key").alias("last"))
    offsets = ranked.groupBy("entity").agg(F.min("rank").alias("begin")).join(last, "entity", "left")
    keyed = ranked.join(F.broadcast(offsets), "entity")
    key = F.col("rank") - F.col("begin") + 1 + F.coalesce("last", F.lit(0))
    store.append(keyed.withColumn("surrogate_key", key).select(*MEMBER_KEYS.names), "gold", "member_keys", sources, "member keys extended")


def register_members(store: TableStore, customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Extend the register by everything that arrived since the last run; return it.

    The first run numbers the members of the raw tables ``customers`` and
    ``products``.  Deliveries in ``lines`` that were seen before are skipped.
    """
    if not store.exists("gold", "member_keys"):
        extend_register(store, members(customers, products, F.lit(None).cast("timestamp")), ("first load",))
    ours = fl.with_file_parts(lines).where(F.col("feed").isin("cust_info", "prd_info"))
    delivery = F.concat_ws("@", "file_name", F.unix_micros("received_at"))
    seen = store.loaded_sources("gold", "member_keys")
    new = sorted({r[0] for r in ours.select(delivery).distinct().collect()} - seen)
    if new:
        chosen = lines.sparkSession.createDataFrame([(n,) for n in new], "delivery string")
        pending = ours.withColumn("delivery", delivery).join(chosen, "delivery", "left_semi")
        bound = [fl.bind(pending, feed, keep=("received_at",)).where(F.col("reason").isNull()) for feed in ("cust_info", "prd_info")]
        extend_register(store, members(*bound, F.col("received_at")), tuple(new))
    return store.read("gold", "member_keys", MEMBER_KEYS)


def persistent_dimension_keys(spark: SparkSession, source_dir: str, store_root: str | None = None) -> DataFrame:
    """Number all customers and products of the raw tables and of the delivered files."""
    store = TableStore(spark, store_root or run_root(spark, "member-keys"))
    customers, products = (read_raw(spark, source_dir, n) for n in ("crm_cust_info", "crm_prd_info"))
    return register_members(store, customers, products, read_feed_lines(spark, source_dir))


# Reference SQL (DuckDB dialect) over the raw tables.

_NUMBER_SQL = "upper(rtrim(substr(prd_key, 7), ' '))"
PERSISTENT_DIMENSION_KEYS_SQL = with_ctes(
    {
        "customers": sql_first_delivery_rows("cust_info"),
        "products": sql_first_delivery_rows("prd_info"),
        "arrivals": f"""
SELECT 'customer' AS entity, CAST(cst_id AS VARCHAR) AS business_key, cst_id AS id, CAST(NULL AS TIMESTAMPTZ) AS arrived FROM crm_cust_info
UNION ALL SELECT 'customer', CAST(cst_id AS VARCHAR), cst_id, received_at FROM customers
UNION ALL SELECT 'product', {_NUMBER_SQL}, NULL, NULL FROM crm_prd_info
UNION ALL SELECT 'product', {_NUMBER_SQL}, NULL, received_at FROM products""",
        "firsts": """
SELECT entity, business_key, id, CASE WHEN count(*) = count(arrived) THEN min(arrived) END AS first_received
FROM arrivals WHERE business_key IS NOT NULL GROUP BY entity, business_key, id""",
    },
    """
SELECT entity, business_key,
       row_number() OVER (PARTITION BY entity ORDER BY first_received ASC NULLS FIRST, id, business_key) AS surrogate_key, first_received
FROM firsts
""",
)

"""Gold layer: the published star schema.

``dim_customers`` and ``dim_products`` are enriched cleansed tables numbered
with dense surrogate keys; ``fact_sales`` swaps each order line's customer id
and product number for those keys.  The dimensions are materialised once
(the key assignment is checkpointed), so the fact and the published
dimensions always agree on keys.

Lookups take one row per key from the dimension (the lowest customer key per
id; the latest version per product number, or the version valid on the
order date), so the fact keeps exactly one row per order line.  Each lookup
is broadcast only after its row count is checked; otherwise it shuffles and
adaptive execution splits hot keys (a product on a tenth of all lines, a
reseller on a fiftieth) across tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import prefer
from strata.functions.keys import integer_text, norm_key
from strata.operators.intervals import elementary_intervals
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, enrich, ensure_adaptive, lookup_value, sized
from strata.operators.surrogate import with_surrogate_key
from strata.plans import silver
from strata.plans.sqlref import with_ctes
from strata.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, column_names
from strata.session import run_concurrently
from strata.sources.tables import read_all_raw

DIMENSIONS = ("customers", "products")
DIM_CUSTOMER_ORDER = ["customer_id", "customer_number", "first_name", "country", "marital_status", "gender", "birthdate", "create_date"]
DIM_PRODUCT_ORDER = [
    "product_number", "prd_start_dt", "product_id", "product_name", "category_key", "category",
    "subcategory", "maintenance", "cost", "product_line", "prd_end_dt",
]


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers (already purged of NULL ids) enriched with ERP data, keyed.

    Repeated ERP ids multiply rows.  Gender comes from CRM unless unknown,
    then from ERP.  Keys follow customer id, then the other output columns.
    """
    enriched = enrich(customers, demographics, "cst_key", "cid", ["bdate", F.col("gen").alias("erp_gen")])
    enriched = enrich(enriched, locations, "cst_key", "cid", ["cntry"])
    rows = enriched.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        prefer("cst_gndr", "erp_gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return with_surrogate_key(rows, "customer_key", DIM_CUSTOMER_ORDER)


def build_dim_products(products: DataFrame, categories: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every product version with its category, keyed.

    Keeps the version dates (``prd_start_dt``, ``prd_end_dt``) for lookups;
    ``publish_products`` drops them.
    """
    enriched = enrich(products, categories, "cat_key", "id", ["cat", "subcat", "maintenance"], max_broadcast_rows)
    rows = enriched.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_key").alias("category_key"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        "prd_start_dt",
        "prd_end_dt",
    )
    return with_surrogate_key(rows, "product_key", DIM_PRODUCT_ORDER)


def publish_customers(dim: DataFrame) -> DataFrame:
    return dim.select(*column_names(DIM_CUSTOMERS))


def publish_products(dim: DataFrame) -> DataFrame:
    return dim.select(*column_names(DIM_PRODUCTS))


def customer_lookup(dim_customers: DataFrame) -> DataFrame:
    """Lowest customer key per customer id."""
    return dim_customers.groupBy("customer_id").agg(F.min("customer_key").alias("customer_key"))


def latest_product_lookup(dim_products: DataFrame) -> DataFrame:
    """Per normalised product number: the latest version, then the highest key."""
    best = F.max(F.struct("prd_start_dt", "product_key")).getField("product_key")
    return dim_products.groupBy(norm_key("product_number").alias("_pn")).agg(best.alias("product_key"))


def as_of_product_lookup(dim_products: DataFrame) -> DataFrame:
    """Per normalised product number: disjoint date ranges and their version.

    In each range the valid version with the latest start (then the highest
    key) wins; versions with a NULL start never match.
    """
    versions = dim_products.select(norm_key("product_number").alias("_pn"), "prd_start_dt", "prd_end_dt", "product_key")
    ranges = elementary_intervals(versions, "_pn", "prd_start_dt", "prd_end_dt", F.struct("prd_start_dt", "product_key"), "_best")
    return ranges.select("_pn", "valid_from", "valid_to", F.col("_best").getField("product_key").alias("product_key"))


def build_fact_sales(
    sales: DataFrame,
    dim_customers: DataFrame | None,
    dim_products: DataFrame | None,
    version: str = "latest",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cleansed order lines with surrogate keys; one row per order line.

    ``version="latest"`` takes the latest version of the product number;
    ``version="as_of"`` takes the version valid on the order date.  Columns
    of the order line listed in ``keep`` are carried after the fact columns.
    The key of a dimension that is not given stays NULL.
    """
    if dim_customers is None:
        keyed = sales.withColumn("customer_key", F.lit(None).cast("bigint"))
    else:
        keyed = lookup_value(
            sales, customer_lookup(dim_customers), integer_text("sls_cust_id"), "customer_id", "customer_key", max_broadcast_rows
        )
    if dim_products is None:
        keyed = keyed.withColumn("product_key", F.lit(None).cast("bigint"))
    elif version == "latest":
        keyed = lookup_value(
            keyed, latest_product_lookup(dim_products), norm_key("sls_prd_key"), "_pn", "product_key", max_broadcast_rows
        )
    elif version == "as_of":
        in_range = (F.col("valid_from") <= F.col("sls_order_dt")) & (
            F.col("valid_to").isNull() | (F.col("sls_order_dt") <= F.col("valid_to"))
        )
        keyed = lookup_value(
            keyed, as_of_product_lookup(dim_products), norm_key("sls_prd_key"), "_pn", "product_key", max_broadcast_rows, in_range
        )
    else:
        raise ValueError(f"unknown version rule {version!r}")
    return keyed.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *keep,
    )


@dataclass
class Star:
    """The published star: dimensions keep their internal version dates; one that was not asked for is None."""

    dim_customers: DataFrame | None
    dim_products: DataFrame | None
    fact_sales: DataFrame

    def joined(
        self,
        product_columns: Sequence[str] | None = None,
        customer_columns: Sequence[str] | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> DataFrame:
        """Fact rows left-joined to both dimensions on their surrogate keys.

        Only the listed dimension columns are joined (default: all published
        ones); an empty list skips that dimension.  Surrogate keys are unique,
        so the row count stays that of the fact.  Each dimension side is
        broadcast only when its checked size allows.
        """
        if product_columns is None:
            product_columns = [c for c in column_names(DIM_PRODUCTS) if c != "product_key"]
        if customer_columns is None:
            customer_columns = [c for c in column_names(DIM_CUSTOMERS) if c != "customer_key"]
        out = self.fact_sales
        if product_columns:
            dim = sized(self.dim_products.select("product_key", *product_columns), max_broadcast_rows)
            out = out.join(dim, "product_key", "left")
        if customer_columns:
            dim = sized(self.dim_customers.select("customer_key", *customer_columns), max_broadcast_rows)
            out = out.join(dim, "customer_key", "left")
        return out


def build_star(
    silver_tables: dict[str, DataFrame], version: str = "latest", keep: Sequence[str] = (), dimensions: Sequence[str] = DIMENSIONS
) -> Star:
    """Dimensions and fact from the six silver tables (customers not yet purged).

    Only the named ``dimensions`` are built; reports that need one save the other.
    """
    customers = silver.purge_null_ids(silver_tables["crm_cust_info"])
    builders = {
        "customers": lambda: build_dim_customers(customers, silver_tables["erp_cust_az12"], silver_tables["erp_loc_a101"]),
        "products": lambda: build_dim_products(silver_tables["crm_prd_info"], silver_tables["erp_px_cat_g1v2"]),
    }
    dims = run_concurrently({name: builders[name] for name in dimensions})
    for built in dims.values():
        if isinstance(built, Exception):
            raise built
    dim_c, dim_p = dims.get("customers"), dims.get("products")
    fact = build_fact_sales(silver_tables["crm_sales_details"], dim_c, dim_p, version, keep=keep)
    return Star(dim_c, dim_p, fact)


def star_from_raw(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    version: str = "latest",
    keep: Sequence[str] = (),
    dimensions: Sequence[str] = DIMENSIONS,
) -> Star:
    raw = read_all_raw(spark, source_dir)
    ensure_adaptive(spark, raw["crm_sales_details"].count())
    return build_star(silver.cleanse_all(raw, as_of), version, keep, dimensions)


# Jobs over a folder of raw tables.

def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    ensure_adaptive(spark)
    customers = silver.purge_null_ids(silver.silver_customers(spark, source_dir))
    demographics = silver.silver_demographics(spark, source_dir, as_of)
    return publish_customers(build_dim_customers(customers, demographics, silver.silver_locations(spark, source_dir)))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_adaptive(spark)
    products = silver.silver_products(spark, source_dir)
    return publish_products(build_dim_products(products, silver.silver_categories(spark, source_dir)))


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_from_raw(spark, source_dir).fact_sales.select(*column_names(FACT_SALES))


def fact_sales_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_from_raw(spark, source_dir, version="as_of").fact_sales.select(*column_names(FACT_SALES))


# Reference SQL (DuckDB dialect) over the raw tables.

SILVER_CTES = {
    "silver_customers": silver.SILVER_CUSTOMERS_SQL,
    "silver_products": silver.SILVER_PRODUCTS_SQL,
    "silver_sales": silver.SILVER_SALES_SQL,
    "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": silver.SILVER_LOCATIONS_SQL,
    "silver_categories": silver.SILVER_CATEGORIES_SQL,
}

DIM_CUSTOMERS_KEYED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST,
            first_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST,
            gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         l.cntry AS country, c.cst_material_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'N/A'), nullif(d.gen, 'N/A'), 'N/A') AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
  LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
  WHERE c.cst_id IS NOT NULL) b
"""

DIM_PRODUCTS_KEYED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_number ASC NULLS FIRST, prd_start_dt ASC NULLS FIRST,
            product_id ASC NULLS FIRST, product_name ASC NULLS FIRST, category_key ASC NULLS FIRST,
            category ASC NULLS FIRST, subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST,
            cost ASC NULLS FIRST, product_line ASC NULLS FIRST, prd_end_dt ASC NULLS FIRST) AS BIGINT) AS product_key,
       *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_key AS category_key,
         k.cat AS category, k.subcat AS subcategory, k.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
         p.prd_start_dt, p.prd_end_dt
  FROM silver_products p
  LEFT JOIN silver_categories k ON upper(rtrim(p.cat_key, ' ')) = upper(rtrim(k.id, ' '))) b
"""

FACT_SALES_BODY_SQL = """
SELECT s.sls_ord_num AS order_number, pl.product_key, cl.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN (
  SELECT pn, product_key FROM (
    SELECT upper(rtrim(product_number, ' ')) AS pn, product_key,
           row_number() OVER (PARTITION BY upper(rtrim(product_number, ' '))
                              ORDER BY prd_start_dt DESC NULLS LAST, product_key DESC) AS rn
    FROM dim_products_keyed) x WHERE rn = 1) pl
  ON upper(rtrim(s.sls_prd_key, ' ')) = pl.pn
LEFT JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM dim_customers_keyed GROUP BY customer_id) cl
  ON CASE WHEN regexp_full_match(trim(s.sls_cust_id, ' '), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(s.sls_cust_id, ' ') AS BIGINT) END = cl.customer_id
"""

DIM_CUSTOMERS_SQL = with_ctes(SILVER_CTES | {"dim_customers_keyed": DIM_CUSTOMERS_KEYED_SQL}, """
SELECT customer_key, customer_id, customer_number, first_name, country, marital_status, gender, birthdate, create_date
FROM dim_customers_keyed
""")

DIM_PRODUCTS_SQL = with_ctes(SILVER_CTES | {"dim_products_keyed": DIM_PRODUCTS_KEYED_SQL}, """
SELECT product_key, product_id, product_number, product_name, category_key, category, subcategory,
       maintenance, cost, product_line
FROM dim_products_keyed
""")

FACT_SALES_SQL = with_ctes(
    SILVER_CTES | {"dim_customers_keyed": DIM_CUSTOMERS_KEYED_SQL, "dim_products_keyed": DIM_PRODUCTS_KEYED_SQL},
    FACT_SALES_BODY_SQL,
)

FACT_SALES_AS_OF_SQL = with_ctes(
    SILVER_CTES | {"dim_customers_keyed": DIM_CUSTOMERS_KEYED_SQL, "dim_products_keyed": DIM_PRODUCTS_KEYED_SQL},
    """
SELECT s.sls_ord_num AS order_number, pv.product_key, cl.customer_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM (SELECT row_number() OVER () AS rid, * FROM silver_sales) s
LEFT JOIN (
  SELECT rid, product_key FROM (
    SELECT s2.rid, d.product_key,
           row_number() OVER (PARTITION BY s2.rid ORDER BY d.prd_start_dt DESC, d.product_key DESC) AS rn
    FROM (SELECT row_number() OVER () AS rid, * FROM silver_sales) s2
    JOIN dim_products_keyed d
      ON upper(rtrim(d.product_number, ' ')) = upper(rtrim(s2.sls_prd_key, ' '))
     AND d.prd_start_dt <= s2.sls_order_dt
     AND (d.prd_end_dt IS NULL OR s2.sls_order_dt <= d.prd_end_dt)) y
  WHERE rn = 1) pv ON pv.rid = s.rid
LEFT JOIN (SELECT customer_id, min(customer_key) AS customer_key FROM dim_customers_keyed GROUP BY customer_id) cl
  ON CASE WHEN regexp_full_match(trim(s.sls_cust_id, ' '), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(s.sls_cust_id, ' ') AS BIGINT) END = cl.customer_id
""",
)

# The star as analytics read it: fact left-joined to both dimensions.
STAR_SQL_CTES = SILVER_CTES | {
    "dim_customers_keyed": DIM_CUSTOMERS_KEYED_SQL,
    "dim_products_keyed": DIM_PRODUCTS_KEYED_SQL,
    "fact": FACT_SALES_BODY_SQL,
    "star": """
SELECT f.*, p.product_id, p.product_number, p.product_name, p.category_key, p.category, p.subcategory,
       p.maintenance, p.cost, p.product_line,
       c.customer_id, c.customer_number, c.first_name, c.country, c.marital_status, c.gender, c.birthdate, c.create_date
FROM fact f
LEFT JOIN dim_products_keyed p ON f.product_key = p.product_key
LEFT JOIN dim_customers_keyed c ON f.customer_key = c.customer_key
""",
}

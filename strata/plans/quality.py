"""Data-quality checks of the warehouse and the one-job quality report.

The checks read raw tables (and cleansed ones where a rule needs them) and
return offending rows.  ``quality_summary`` runs every check as one Spark
action: the per-row checks of each table are folded into a single
aggregation of conditional counts, and the set-based checks (repeated keys,
distinct values, orphans) add one aggregation each, all unioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import category_key
from strata.functions.keys import integer_text, norm_key
from strata.operators.joins import ensure_adaptive, orphans
from strata.operators.quality import (
    domain,
    inconsistent_amounts,
    key_violations,
    malformed_compact_date,
    out_of_order,
    out_of_range,
    preview,
    untrimmed,
    untrimmed_values,
    zero_as_null,
)
from strata.plans import gold, silver
from strata.plans.sqlref import with_ctes
from strata.sources.store import TableStore, run_root
from strata.sources.tables import read_all_raw, read_raw

DATE_LO = 19000101
DATE_HI = 20260101
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)

# Predicates over raw tables, named by check.
def _date_format(c="sls_order_dt"):
    return malformed_compact_date(c)


def _future(c="sls_order_dt", hi=DATE_HI):
    return out_of_range(c, hi=hi)


def _range(c="sls_order_dt", lo=DATE_LO, hi=DATE_HI):
    return out_of_range(c, lo=lo, hi=hi)


def _chronology():
    return out_of_order("sls_order_dt", ["sls_ship_dt", "sls_due_dt"])


def _cost():
    return out_of_range("prd_cost", lo=0, nulls=True)


def _interval_order():
    return F.col("prd_end_dt") < F.col("prd_start_dt")


def _birthdate(as_of):
    return out_of_range("bdate", lo=OLDEST_BIRTHDATE, hi=as_of)


# Checks as DataFrame functions.

def key_unique(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated or NULL customer and product ids with their row counts."""
    def one(df, table, key):
        return key_violations(df, key).select(
            F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "occurrences"
        )
    return one(customers, "crm_cust_info", "cst_id").unionByName(one(products, "crm_prd_info", "prd_id"))


def orphan_products(sales: DataFrame, silver_products: DataFrame, include_nulls: bool = False) -> DataFrame:
    return orphans(sales, norm_key("sls_prd_key"), silver_products, norm_key("prd_key"), include_nulls)


def orphan_customers(sales: DataFrame, silver_customers: DataFrame, include_nulls: bool = False) -> DataFrame:
    return orphans(
        sales,
        integer_text("sls_cust_id"),
        silver_customers,
        F.col("cst_id"),
        include_nulls,
        child_missing=F.col("sls_cust_id").isNull(),
    )


def amounts(silver_sales: DataFrame) -> DataFrame:
    return (
        silver_sales.where(inconsistent_amounts("sls_sales", "sls_quantity", "sls_price"))
        .select("sls_sales", "sls_quantity", F.col("sls_price").alias("old_price"))
        .distinct()
        .orderBy(F.col("sls_sales").asc_nulls_first(), F.col("sls_quantity").asc_nulls_first(), F.col("old_price").asc_nulls_first())
    )


def orphan_categories(raw_products: DataFrame, categories: DataFrame) -> DataFrame:
    products = raw_products.select("prd_id", "prd_key", category_key("prd_key").alias("cat_key"))
    return orphans(products, norm_key("cat_key"), categories, norm_key("id"), include_nulls=True)


def erp_orphans(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed ERP rows whose customer number matches no CRM customer."""
    def one(df, table):
        return orphans(df.select("cid"), norm_key("cid"), customers, norm_key("cst_key"), include_nulls=True).select(
            F.lit(table).alias("table_name"), "cid"
        )
    return one(demographics, "erp_cust_az12").unionByName(one(locations, "erp_loc_a101"))


def whitespace(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    parts = [
        ("crm_cust_info", "cst_lastname", customers),
        ("crm_prd_info", "prd_nm", products),
        ("crm_sales_details", "sls_ord_num", sales),
    ]
    out = None
    for table, column, df in parts:
        one = untrimmed_values(df, column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences"
        )
        out = one if out is None else out.unionByName(one)
    return out


def profile(raw: dict[str, DataFrame], cleansed_customers: DataFrame, cleansed_demographics: DataFrame) -> DataFrame:
    parts = [
        ("bronze", "crm_prd_info", "prd_line", raw["crm_prd_info"]),
        ("bronze", "erp_cust_az12", "gen", raw["erp_cust_az12"]),
        ("bronze", "erp_loc_a101", "cntry", raw["erp_loc_a101"]),
        ("silver", "crm_cust_info", "cst_gndr", cleansed_customers),
        ("silver", "erp_cust_az12", "gen", cleansed_demographics),
    ]
    out = None
    for layer, table, column, df in parts:
        one = domain(df, column).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value"
        )
        out = one if out is None else out.unionByName(one)
    return out


def fact_keys(star: gold.Star) -> DataFrame:
    f = star.fact_sales
    missing = (
        F.when(F.col("product_key").isNull() & F.col("customer_key").isNull(), F.lit("both"))
        .when(F.col("product_key").isNull(), F.lit("product"))
        .when(F.col("customer_key").isNull(), F.lit("customer"))
    )
    return f.where(F.col("product_key").isNull() | F.col("customer_key").isNull()).select(
        "order_number", "sls_prd_key", "sls_cust_id", missing.alias("missing")
    )


def dimension_fanout(dim_customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer ids spread over several dimension rows, with ERP row counts."""
    fanned = (
        dim_customers.groupBy("customer_id", "customer_number")
        .agg(F.count(F.lit(1)).alias("dim_rows"))
        .where(F.col("dim_rows") > 1)
        .withColumn("_k", norm_key("customer_number"))
    )
    demo = demographics.groupBy(norm_key("cid").alias("_k")).agg(F.count(F.lit(1)).alias("demographic_rows"))
    loc = locations.groupBy(norm_key("cid").alias("_k")).agg(F.count(F.lit(1)).alias("location_rows"))
    joined = fanned.join(demo, "_k", "left").join(loc, "_k", "left")
    return joined.select(
        "customer_id",
        "dim_rows",
        F.coalesce("demographic_rows", F.lit(0)).cast("bigint").alias("demographic_rows"),
        F.coalesce("location_rows", F.lit(0)).cast("bigint").alias("location_rows"),
    )


def quality_summary(raw: dict[str, DataFrame], as_of: dt.date, lo: int = DATE_LO, hi: int = DATE_HI) -> DataFrame:
    """Violations per check, table and column (zero counts included)."""
    cust, prod, sales = raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"]
    cleansed = silver.cleanse_all(raw, as_of)
    s_cust = silver.purge_null_ids(cleansed["crm_cust_info"])

    def count_if(pred):
        return F.count_if(F.coalesce(pred, F.lit(False)))

    def unpivot(df: DataFrame, table: str, names: list[tuple[str, str]]) -> DataFrame:
        stacked = df.unpivot([], [c for c, _ in names], "check_col", "violations")
        mapping = F.create_map(*[x for c, col in names for x in (F.lit(c), F.lit(col))])
        return stacked.select(
            F.split(F.col("check_col"), "__").getItem(0).alias("check_name"),
            F.lit(table).alias("table_name"),
            mapping[F.col("check_col")].alias("column_name"),
            F.col("violations").cast("bigint").alias("violations"),
        )

    sales_rows = sales.agg(
        count_if(_date_format()).alias("check_date_format__o"),
        count_if(_future(hi=hi)).alias("check_future_date__o"),
        count_if(_range(lo=lo, hi=hi)).alias("check_date_range__o"),
        count_if(_chronology()).alias("check_chronology__o"),
    )
    sales_part = unpivot(sales_rows, "crm_sales_details", [
        ("check_date_format__o", "sls_order_dt"), ("check_future_date__o", "sls_order_dt"),
        ("check_date_range__o", "sls_order_dt"), ("check_chronology__o", "sls_order_dt"),
    ])
    prod_rows = prod.agg(count_if(_cost()).alias("check_cost__c"), count_if(_interval_order()).alias("check_interval_order__e"))
    prod_part = unpivot(prod_rows, "crm_prd_info", [("check_cost__c", "prd_cost"), ("check_interval_order__e", "prd_end_dt")])
    cust_rows = cust.agg(count_if(F.col("cst_id").isNull()).alias("check_not_null__i"))
    cust_part = unpivot(cust_rows, "crm_cust_info", [("check_not_null__i", "cst_id")])

    def counted(df: DataFrame, check: str, table: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "violations"
        )

    ws = [
        counted(untrimmed_values(cust, "cst_lastname"), "check_whitespace", "crm_cust_info", "cst_lastname"),
        counted(untrimmed_values(prod, "prd_nm"), "check_whitespace", "crm_prd_info", "prd_nm"),
        counted(sales.where(untrimmed("sls_ord_num")).select("sls_ord_num").distinct(), "check_whitespace", "crm_sales_details", "sls_ord_num"),
    ]
    erp = erp_orphans(s_cust, cleansed["erp_cust_az12"], cleansed["erp_loc_a101"])
    parts = [
        counted(key_violations(cust, "cst_id"), "check_key_unique", "crm_cust_info", "cst_id"),
        counted(key_violations(prod, "prd_id"), "check_key_unique", "crm_prd_info", "prd_id"),
        cust_part,
        *ws,
        prod_part,
        sales_part,
        counted(orphan_products(sales, cleansed["crm_prd_info"]), "check_orphan_products", "crm_sales_details", "sls_prd_key"),
        counted(orphan_customers(sales, s_cust), "check_orphan_customers", "crm_sales_details", "sls_cust_id"),
        counted(amounts(cleansed["crm_sales_details"]), "check_amounts", "crm_sales_details", "sls_sales"),
        counted(raw["erp_cust_az12"].where(_birthdate(as_of)).select("bdate").distinct(), "check_birthdates", "erp_cust_az12", "bdate"),
        counted(orphan_categories(prod, cleansed["erp_px_cat_g1v2"]), "check_orphan_categories", "crm_prd_info", "prd_key"),
        counted(erp.where(F.col("table_name") == "erp_cust_az12"), "check_erp_orphans", "erp_cust_az12", "cid"),
        counted(erp.where(F.col("table_name") == "erp_loc_a101"), "check_erp_orphans", "erp_loc_a101", "cid"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_quality_report(
    store, raw: dict[str, DataFrame], as_of: dt.date, run_at: dt.datetime, lo: int = DATE_LO, hi: int = DATE_HI
):
    """Append this run's violation counts, stamped with ``run_at``, to the stored report."""
    report = quality_summary(raw, as_of, lo, hi).withColumn("run_at", F.lit(run_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    return store.append(report, "quality", "quality_report", (), f"quality report {run_at.isoformat()}")


# Jobs over a folder of raw tables.

def check_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_unique(read_raw(spark, source_dir, "crm_cust_info"), read_raw(spark, source_dir, "crm_prd_info"))


def profile_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_all_raw(spark, source_dir)
    return profile(raw, silver.clean_customers(raw["crm_cust_info"]), silver.clean_demographics(raw["erp_cust_az12"], silver.DEFAULT_AS_OF))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "crm_cust_info").where(F.col("cst_id").isNull())


def check_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_all_raw(spark, source_dir)
    return whitespace(raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"])


def check_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "crm_prd_info").where(_cost())


def check_interval_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "crm_prd_info").where(_interval_order())


def check_date_format(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = read_raw(spark, source_dir, "crm_sales_details")
    return sales.where(_date_format()).select(zero_as_null("sls_order_dt").alias("sls_order_dt"))


def check_future_date(spark: SparkSession, source_dir: str, hi: int = DATE_HI) -> DataFrame:
    return read_raw(spark, source_dir, "crm_sales_details").where(_future(hi=hi)).select("sls_order_dt")


def check_date_range(spark: SparkSession, source_dir: str, lo: int = DATE_LO, hi: int = DATE_HI) -> DataFrame:
    sales = read_raw(spark, source_dir, "crm_sales_details")
    return sales.where(_range(lo=lo, hi=hi)).select(zero_as_null("sls_order_dt").alias("sls_order_dt"))


def check_chronology(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "crm_sales_details").where(_chronology())


def check_orphan_products(spark: SparkSession, source_dir: str, include_nulls: bool = False) -> DataFrame:
    ensure_adaptive(spark)
    return orphan_products(read_raw(spark, source_dir, "crm_sales_details"), silver.silver_products(spark, source_dir), include_nulls)


def check_orphan_customers(spark: SparkSession, source_dir: str, include_nulls: bool = False) -> DataFrame:
    ensure_adaptive(spark)
    customers = silver.purge_null_ids(silver.silver_customers(spark, source_dir))
    return orphan_customers(read_raw(spark, source_dir, "crm_sales_details"), customers, include_nulls)


def check_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return amounts(silver.silver_sales(spark, source_dir))


def check_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    return read_raw(spark, source_dir, "erp_cust_az12").where(_birthdate(as_of)).select("bdate").distinct()


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(read_raw(spark, source_dir, "erp_loc_a101"), 5)


def check_orphan_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_categories(read_raw(spark, source_dir, "crm_prd_info"), silver.silver_categories(spark, source_dir))


def check_erp_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = silver.purge_null_ids(silver.silver_customers(spark, source_dir))
    return erp_orphans(customers, silver.silver_demographics(spark, source_dir), silver.silver_locations(spark, source_dir))


def check_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_keys(gold.star_from_raw(spark, source_dir, keep=("sls_prd_key", "sls_cust_id")))


def check_dimension_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    star = gold.star_from_raw(spark, source_dir)
    return dimension_fanout(
        star.dim_customers, silver.silver_demographics(spark, source_dir), silver.silver_locations(spark, source_dir)
    )


def quality_report(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date = silver.DEFAULT_AS_OF,
    store_root: str | None = None,
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Append this run's violations to the stored report, stamped with the run time, and return them."""
    ensure_adaptive(spark)
    store = TableStore(spark, store_root or run_root(spark, "quality"))
    staged = store_quality_report(store, read_all_raw(spark, source_dir), as_of, run_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    return spark.read.parquet(staged.path).drop("run_at")


# Reference SQL (DuckDB dialect) over the raw tables.

CHECK_KEY_UNIQUE_SQL = """
SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS BIGINT) AS key_value, count(*) AS occurrences
FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS BIGINT), count(*)
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

PROFILE_DOMAIN_SQL = with_ctes(
    {"silver_customers": silver.SILVER_CUSTOMERS_SQL, "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL},
    """
SELECT DISTINCT 'bronze' AS layer, 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value FROM crm_prd_info
UNION ALL SELECT DISTINCT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
UNION ALL SELECT DISTINCT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
UNION ALL SELECT DISTINCT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_customers
UNION ALL SELECT DISTINCT 'silver', 'erp_cust_az12', 'gen', gen FROM silver_demographics
""",
)

CHECK_NOT_NULL_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NULL"

CHECK_WHITESPACE_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value, count(*) AS occurrences
FROM crm_cust_info WHERE cst_lastname != trim(cst_lastname, ' ') GROUP BY cst_lastname
UNION ALL
SELECT 'crm_prd_info', 'prd_nm', prd_nm, count(*) FROM crm_prd_info WHERE prd_nm != trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL
SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num, count(*) FROM crm_sales_details
WHERE sls_ord_num != trim(sls_ord_num, ' ') GROUP BY sls_ord_num
"""

CHECK_COST_SQL = "SELECT * FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL"

CHECK_INTERVAL_ORDER_SQL = "SELECT * FROM crm_prd_info WHERE prd_end_dt < prd_start_dt"

CHECK_DATE_FORMAT_SQL = """
SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(CAST(sls_order_dt AS VARCHAR)) != 8
"""

CHECK_FUTURE_DATE_SQL = "SELECT sls_order_dt FROM crm_sales_details WHERE sls_order_dt > 20260101"

CHECK_DATE_RANGE_SQL = """
SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt < 19000101 OR sls_order_dt > 20260101
"""

CHECK_CHRONOLOGY_SQL = "SELECT * FROM crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"

CHECK_ORPHAN_PRODUCTS_SQL = with_ctes({"silver_products": silver.SILVER_PRODUCTS_SQL}, """
SELECT s.* FROM crm_sales_details s
WHERE s.sls_prd_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_products p
                  WHERE p.prd_key IS NOT NULL AND upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
""")

CHECK_ORPHAN_CUSTOMERS_SQL = with_ctes({"silver_customers": silver.SILVER_CUSTOMERS_SQL}, """
SELECT s.* FROM crm_sales_details s
WHERE s.sls_cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM silver_customers c
                  WHERE c.cst_id IS NOT NULL
                    AND c.cst_id = CASE WHEN regexp_full_match(trim(s.sls_cust_id, ' '), '[+-]?[0-9]+')
                                        THEN TRY_CAST(trim(s.sls_cust_id, ' ') AS BIGINT) END)
""")

CHECK_AMOUNTS_SQL = with_ctes({"silver_sales": silver.SILVER_SALES_SQL}, """
SELECT DISTINCT sls_sales, sls_quantity, sls_price AS old_price FROM silver_sales
WHERE sls_sales != sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST
""")

CHECK_BIRTHDATES_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'
"""

CHECK_ORPHAN_CATEGORIES_SQL = """
SELECT p.prd_id, p.prd_key, replace(substr(p.prd_key, 1, 5), '-', '_') AS cat_key FROM crm_prd_info p
WHERE p.prd_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 k
                  WHERE k.id IS NOT NULL
                    AND upper(rtrim(k.id, ' ')) = upper(rtrim(replace(substr(p.prd_key, 1, 5), '-', '_'), ' ')))
"""

CHECK_ERP_ORPHANS_SQL = with_ctes(
    {
        "silver_customers": silver.SILVER_CUSTOMERS_SQL,
        "silver_demographics": silver.SILVER_DEMOGRAPHICS_SQL,
        "silver_locations": silver.SILVER_LOCATIONS_SQL,
        "keys": "SELECT DISTINCT upper(rtrim(cst_key, ' ')) AS k FROM silver_customers WHERE cst_id IS NOT NULL AND cst_key IS NOT NULL",
    },
    """
SELECT 'erp_cust_az12' AS table_name, d.cid FROM silver_demographics d
WHERE d.cid IS NULL OR upper(rtrim(d.cid, ' ')) NOT IN (SELECT k FROM keys)
UNION ALL
SELECT 'erp_loc_a101', l.cid FROM silver_locations l
WHERE l.cid IS NULL OR upper(rtrim(l.cid, ' ')) NOT IN (SELECT k FROM keys)
""",
)

CHECK_FACT_KEYS_SQL = with_ctes(
    gold.SILVER_CTES | {
        "dim_customers_keyed": gold.DIM_CUSTOMERS_KEYED_SQL,
        "dim_products_keyed": gold.DIM_PRODUCTS_KEYED_SQL,
        "fact_raw": gold.FACT_SALES_BODY_SQL.replace(
            "SELECT s.sls_ord_num AS order_number, pl.product_key, cl.customer_key,",
            "SELECT s.sls_ord_num AS order_number, s.sls_prd_key, s.sls_cust_id, pl.product_key, cl.customer_key,",
        ),
    },
    """
SELECT order_number, sls_prd_key, sls_cust_id,
       CASE WHEN product_key IS NULL AND customer_key IS NULL THEN 'both'
            WHEN product_key IS NULL THEN 'product' ELSE 'customer' END AS missing
FROM fact_raw WHERE product_key IS NULL OR customer_key IS NULL
""",
)

CHECK_DIMENSION_FANOUT_SQL = with_ctes(
    gold.SILVER_CTES | {"dim_customers_keyed": gold.DIM_CUSTOMERS_KEYED_SQL},
    """
SELECT f.customer_id, f.dim_rows,
       CAST((SELECT count(*) FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(f.customer_number, ' '))) AS BIGINT) AS demographic_rows,
       CAST((SELECT count(*) FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(f.customer_number, ' '))) AS BIGINT) AS location_rows
FROM (SELECT customer_id, customer_number, count(*) AS dim_rows FROM dim_customers_keyed
      GROUP BY customer_id, customer_number HAVING count(*) > 1) f
""",
)

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, '{table}' AS table_name, '{column}' AS column_name, "
    f"CAST(count(*) AS BIGINT) AS violations FROM ({sql.strip()}) q{i}"
    for i, (check, table, column, sql) in enumerate([
        ("check_key_unique", "crm_cust_info", "cst_id", CHECK_KEY_UNIQUE_SQL.split("UNION ALL")[0]),
        ("check_key_unique", "crm_prd_info", "prd_id",
         "SELECT prd_id FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"),
        ("check_not_null", "crm_cust_info", "cst_id", CHECK_NOT_NULL_SQL),
        ("check_whitespace", "crm_cust_info", "cst_lastname",
         "SELECT DISTINCT cst_lastname FROM crm_cust_info WHERE cst_lastname != trim(cst_lastname, ' ')"),
        ("check_whitespace", "crm_prd_info", "prd_nm",
         "SELECT DISTINCT prd_nm FROM crm_prd_info WHERE prd_nm != trim(prd_nm, ' ')"),
        ("check_whitespace", "crm_sales_details", "sls_ord_num",
         "SELECT DISTINCT sls_ord_num FROM crm_sales_details WHERE sls_ord_num != trim(sls_ord_num, ' ')"),
        ("check_cost", "crm_prd_info", "prd_cost", CHECK_COST_SQL),
        ("check_interval_order", "crm_prd_info", "prd_end_dt", CHECK_INTERVAL_ORDER_SQL),
        ("check_date_format", "crm_sales_details", "sls_order_dt", CHECK_DATE_FORMAT_SQL),
        ("check_future_date", "crm_sales_details", "sls_order_dt", CHECK_FUTURE_DATE_SQL),
        ("check_date_range", "crm_sales_details", "sls_order_dt", CHECK_DATE_RANGE_SQL),
        ("check_chronology", "crm_sales_details", "sls_order_dt", CHECK_CHRONOLOGY_SQL),
        ("check_orphan_products", "crm_sales_details", "sls_prd_key", CHECK_ORPHAN_PRODUCTS_SQL),
        ("check_orphan_customers", "crm_sales_details", "sls_cust_id", CHECK_ORPHAN_CUSTOMERS_SQL),
        ("check_amounts", "crm_sales_details", "sls_sales", CHECK_AMOUNTS_SQL.replace("ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST", "")),
        ("check_birthdates", "erp_cust_az12", "bdate", CHECK_BIRTHDATES_SQL),
        ("check_orphan_categories", "crm_prd_info", "prd_key", CHECK_ORPHAN_CATEGORIES_SQL),
        ("check_erp_orphans", "erp_cust_az12", "cid", f"SELECT * FROM ({CHECK_ERP_ORPHANS_SQL}) e WHERE table_name = 'erp_cust_az12'"),
        ("check_erp_orphans", "erp_loc_a101", "cid", f"SELECT * FROM ({CHECK_ERP_ORPHANS_SQL}) e WHERE table_name = 'erp_loc_a101'"),
    ])
)

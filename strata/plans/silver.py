"""Silver layer: cleanse each raw table.

Each ``clean_*`` function is one Spark plan over one raw table.  Only
customers (top-1 per id) and products (validity intervals) need a shuffle;
the other four are single projections that stay map-side.  The ``*_SQL``
constants state the same results in plain SQL over the raw tables (as views
under their own names) and serve as test references.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleanse import (
    COUNTRY,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    category_key,
    decode,
    decode_passthrough,
    derived_price,
    null_after,
    parse_compact_date,
    product_number,
    remove_chars,
    repaired_amount,
    strip_prefix,
    trim_spaces,
)
from strata.functions.keys import norm_key
from strata.operators.dedup import latest_per_key
from strata.operators.intervals import close_intervals
from strata.sources.tables import read_raw

# Run date used by the published query set (birth-date and range checks).
DEFAULT_AS_OF = dt.date(2026, 1, 1)

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]


def cleanse_customer_columns(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Column rules of CRM customers: trimmed names, decoded codes; ``keep`` is carried last."""
    return df.select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_material_status", MARITAL_STATUS).alias("cst_material_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        *keep,
    )


def clean_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Newest row per ``cst_id`` (NULL ids form one group), then column rules.

    Newest is the latest ``cst_create_date`` with NULL dates last; ties go to
    the row greatest on key, names and codes in turn, raw values, NULLs lowest.
    """
    newest = latest_per_key(raw, ["cst_id"], ["cst_create_date"], CUSTOMER_TIEBREAK)
    return cleanse_customer_columns(newest, keep)


def clean_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Split the composite key, default cost, decode line, derive end dates.

    Every version and repeat stays.  Versions are grouped by the *raw* key
    compared without case or trailing spaces, and ordered by start date, id
    and the other raw columns; the source end date is discarded.
    """
    ordered = ["prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
    closed = close_intervals(raw, [norm_key("prd_key")], ordered, "prd_start_dt", "_next_end")
    return closed.select(
        "prd_id",
        category_key("prd_key").alias("cat_key"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0.0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE).alias("prd_line"),
        "prd_start_dt",
        F.col("_next_end").alias("prd_end_dt"),
        *keep,
    )


def clean_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse integer dates and repair amount and price; no row is dropped.

    Amount and price are computed in the same projection from raw values.
    Columns in ``keep`` are carried first.
    """
    return raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        parse_compact_date("sls_order_dt").alias("sls_order_dt"),
        parse_compact_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_compact_date("sls_due_dt").alias("sls_due_dt"),
        repaired_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        derived_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def clean_demographics(raw: DataFrame, as_of: dt.date, keep: tuple[str, ...] = ()) -> DataFrame:
    """Strip the NAS id prefix, null future birth dates, map gender synonyms; ``keep`` is carried last."""
    return raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
        *keep,
    )


def clean_locations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove hyphens from ids and turn country codes into names."""
    return raw.select(
        remove_chars("cid", "-").alias("cid"),
        decode_passthrough("cntry", COUNTRY).alias("cntry"),
        *keep,
    )


def clean_categories(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The category table, copied unchanged."""
    return raw.select("id", "cat", "subcat", "maintenance", *keep)


def cleanse_all(raw: dict[str, DataFrame], as_of: dt.date) -> dict[str, DataFrame]:
    """All six silver tables from the six raw tables (customers not purged)."""
    return {
        "crm_cust_info": clean_customers(raw["crm_cust_info"]),
        "crm_prd_info": clean_products(raw["crm_prd_info"]),
        "crm_sales_details": clean_sales(raw["crm_sales_details"]),
        "erp_cust_az12": clean_demographics(raw["erp_cust_az12"], as_of),
        "erp_loc_a101": clean_locations(raw["erp_loc_a101"]),
        "erp_px_cat_g1v2": clean_categories(raw["erp_px_cat_g1v2"]),
    }


def purge_null_ids(customers: DataFrame) -> DataFrame:
    """Drop customers without an id (the purge applied before publishing)."""
    return customers.where(F.col("cst_id").isNotNull())


# Jobs over a folder of raw tables.

def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_customers(read_raw(spark, source_dir, "crm_cust_info"))


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_products(read_raw(spark, source_dir, "crm_prd_info"))


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sales(read_raw(spark, source_dir, "crm_sales_details"))


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return clean_demographics(read_raw(spark, source_dir, "erp_cust_az12"), as_of)


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_locations(read_raw(spark, source_dir, "erp_loc_a101"))


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_categories(read_raw(spark, source_dir, "erp_px_cat_g1v2"))


# Reference SQL (DuckDB dialect) over the raw tables.

SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'N/A' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_key,
       substr(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0.0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Montain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
            WHEN 'S' THEN 'Others Sales' ELSE 'N/A' END AS prd_line,
       prd_start_dt,
       lead(prd_start_dt) OVER (
           PARTITION BY upper(rtrim(prd_key, ' '))
           ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, prd_key ASC NULLS FIRST,
                    prd_nm ASC NULLS FIRST, prd_cost ASC NULLS FIRST, prd_line ASC NULLS FIRST,
                    prd_end_dt ASC NULLS FIRST) - 1 AS prd_end_dt
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales / nullif(sls_quantity, 0) ELSE sls_price END AS sls_price
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '2026-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'N/A' END AS gen
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') IS NULL OR trim(cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
"""

"""Declared schemas of the three layers and the mapping of delivered feeds.

Every column is nullable and carries no key or constraint: the sources are
raw operational extracts.  Text in the sources is limited to 50 characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEXT_LIMIT = 50

# Bronze: the six raw tables, columns bound by position in this order.
CRM_CUST_INFO = T.StructType([
    T.StructField("cst_id", T.LongType()),
    T.StructField("cst_key", T.StringType()),
    T.StructField("cst_firstname", T.StringType()),
    T.StructField("cst_lastname", T.StringType()),
    T.StructField("cst_material_status", T.StringType()),
    T.StructField("cst_gndr", T.StringType()),
    T.StructField("cst_create_date", T.DateType()),
])

CRM_PRD_INFO = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.DoubleType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.DateType()),
    T.StructField("prd_end_dt", T.DateType()),
])

CRM_SALES_DETAILS = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.StringType()),
    T.StructField("sls_order_dt", T.IntegerType()),
    T.StructField("sls_ship_dt", T.IntegerType()),
    T.StructField("sls_due_dt", T.IntegerType()),
    T.StructField("sls_sales", T.DoubleType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.DoubleType()),
])

ERP_CUST_AZ12 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("bdate", T.DateType()),
    T.StructField("gen", T.StringType()),
])

ERP_LOC_A101 = T.StructType([
    T.StructField("cid", T.StringType()),
    T.StructField("cntry", T.StringType()),
])

ERP_PX_CAT_G1V2 = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("subcat", T.StringType()),
    T.StructField("maintenance", T.StringType()),
])

RAW_TABLES: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Delivered feeds: file-name stem -> raw table, in load order.
FEEDS: dict[str, str] = {
    "cust_info": "crm_cust_info",
    "prd_info": "crm_prd_info",
    "sales_details": "crm_sales_details",
    "CUST_AZ12": "erp_cust_az12",
    "LOC_A101": "erp_loc_a101",
    "PX_CAT_G1V2": "erp_px_cat_g1v2",
}

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

AUDIT_COLUMN = "dwh_create_date"

# Silver: cleansed columns (without the audit column).
SILVER_PRD_INFO = T.StructType([
    T.StructField("prd_id", T.LongType()),
    T.StructField("cat_key", T.StringType()),
    T.StructField("prd_key", T.StringType()),
    T.StructField("prd_nm", T.StringType()),
    T.StructField("prd_cost", T.DoubleType()),
    T.StructField("prd_line", T.StringType()),
    T.StructField("prd_start_dt", T.DateType()),
    T.StructField("prd_end_dt", T.DateType()),
])

SILVER_SALES_DETAILS = T.StructType([
    T.StructField("sls_ord_num", T.StringType()),
    T.StructField("sls_prd_key", T.StringType()),
    T.StructField("sls_cust_id", T.StringType()),
    T.StructField("sls_order_dt", T.DateType()),
    T.StructField("sls_ship_dt", T.DateType()),
    T.StructField("sls_due_dt", T.DateType()),
    T.StructField("sls_sales", T.DoubleType()),
    T.StructField("sls_quantity", T.IntegerType()),
    T.StructField("sls_price", T.DoubleType()),
])

SILVER_TABLES: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": SILVER_PRD_INFO,
    "crm_sales_details": SILVER_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

# Gold: the published star schema.
DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("create_date", T.DateType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_key", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("maintenance", T.StringType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("product_line", T.StringType()),
])

FACT_SALES = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
])

GOLD_TABLES: dict[str, T.StructType] = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "fact_sales": FACT_SALES,
}

# Totals for dashboards, one row per drill level and group.
SALES_CUBE = T.StructType([
    T.StructField("time_level", T.StringType()),
    T.StructField("product_level", T.StringType()),
    T.StructField("customer_level", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("customers", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DoubleType()),
])


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]

"""Golden cases of the cleansing rules and of a tiny end-to-end warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import cleanse, keys
from strata.plans import gold, silver
from strata.schemas import CRM_CUST_INFO, CRM_PRD_INFO, CRM_SALES_DETAILS, ERP_CUST_AZ12, ERP_LOC_A101, ERP_PX_CAT_G1V2

D = dt.date

# Made-up order-line amounts for the test: amount, quantity, price -> amount out, price out.
AMOUNT_CASES = [
    (50.0, 2, 25.0, 50.0, 25.0),
    (None, 2, 25.0, 50.0, 25.0),
    (0.0, 2, 25.0, 50.0, 25.0),
    (-50.0, 2, 25.0, 50.0, 25.0),
    (60.0, 2, 25.0, 50.0, 25.0),
    (50.0, 2, None, 50.0, 25.0),
    (50.0, 2, -25.0, 50.0, 25.0),
    (50.0, 2, 0.0, 0.0, 25.0),
    (None, 2, -25.0, 50.0, None),
    (60.0, 2, -25.0, 50.0, 30.0),
    (-50.0, 2, None, None, -25.0),
    (None, 2, None, None, None),
    (50.0, 0, None, 50.0, None),
    (50.0, 0, 25.0, 0.0, 25.0),
    (50.0, None, 25.0, 50.0, 25.0),
    (0.3, 3, 0.1, 0.30000000000000004, 0.1),
]


def test_amount_and_price_repair(spark):
    df = spark.createDataFrame([c[:3] for c in AMOUNT_CASES], "a double, q int, p double")
    out = df.select(
        cleanse.repaired_amount("a", "q", "p").alias("a2"), cleanse.derived_price("a", "q", "p").alias("p2")
    ).collect()
    assert [(r.a2, r.p2) for r in out] == [(c[3], c[4]) for c in AMOUNT_CASES]


def test_compact_dates(spark):
    values = [20101229, 20240229, 18991231, 20500101, 0, 5489, 202401011, None, 20230230, -2024011]
    expected = [D(2010, 12, 29), D(2024, 2, 29), D(1899, 12, 31), D(2050, 1, 1), None, None, None, None, None, None]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    assert [r[0] for r in df.select(cleanse.parse_compact_date("d")).collect()] == expected


def test_code_decoding_ignores_case_and_spaces_only(spark):
    rows = [("s",), (" M ",), ("\tS",), ("Single",), (None,), ("",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(cleanse.decode("c", cleanse.MARITAL_STATUS)).collect()]
    assert got == ["Single", "Married", "N/A", "N/A", "N/A", "N/A"]


def test_country_passthrough(spark):
    rows = [("DE",), (" usa ",), ("Us",), (" ",), (None,), (" Österreich ",), ("\tDE",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(cleanse.decode_passthrough("c", cleanse.COUNTRY)).collect()]
    assert got == ["Germany", "United States", "United States", "N/A", "N/A", "Österreich", "\tDE"]


def test_prefix_key_split_and_integer_text(spark):
    df = spark.createDataFrame([("nasCU1", "BI-RB-PK-1", " 12 "), ("CU2", "AB", "\t12"), ("NAS", None, "N/A")], "c string, k string, t string")
    out = df.select(
        cleanse.strip_prefix("c", "NAS"), cleanse.category_key("k"), cleanse.product_number("k"), keys.integer_text("t")
    ).collect()
    assert [tuple(r) for r in out] == [("CU1", "BI_RB", "PK-1", 12), ("CU2", "AB", "", None), ("", None, None, None)]


def _tiny(spark):
    # A made-up miniature warehouse: padded names, code variants, a NULL id, repeated ids,
    # an open and a closed product version, a sale with no matching product.
    customers = spark.createDataFrame([
        (10, "CU10", " Ana", "Roy ", "s", None, D(2024, 1, 1)),
        (10, "CU10", "Ana ", " Roy", "m ", None, D(2024, 3, 1)),
        (20, "CU20", "Bo", "Li", "X", " m", None),
        (30, "CU30", "Cy", "Ng", "S", "U", D(2024, 2, 1)),
        (None, "CU99", "Di", "Wu", "S", "F", D(2024, 2, 1)),
    ], CRM_CUST_INFO)
    demographics = spark.createDataFrame([("NASCU10", D(1980, 5, 1), "female"), ("CU20", D(2099, 1, 1), "F")], ERP_CUST_AZ12)
    locations = spark.createDataFrame([("CU-10", " USA"), ("CU-20", " ")], ERP_LOC_A101)
    products = spark.createDataFrame([
        (1, "BI-RB-PK-1", "Frame", None, "r ", D(2022, 1, 1), D(2021, 1, 1)),
        (2, "BI-RB-PK-1", "Frame", 12.0, "R", D(2023, 1, 1), None),
        (3, "AC-HE-PK-2", "Helmet", -5.0, "M", D(2022, 6, 1), None),
    ], CRM_PRD_INFO)
    categories = spark.createDataFrame([("BI_RB", "Bikes", "Road", "Yes")], ERP_PX_CAT_G1V2)
    sales = spark.createDataFrame([
        ("SO1", "PK-1", "10", 20220315, 20220320, 20220325, None, 2, 25.0),
        ("SO2", "PK-2", "20", 0, 20230105, 20230110, 30.0, 3, None),
        ("SO3", "PK-9", "2", 20230201, 20230130, 20230210, 10.0, 1, 10.0),
    ], CRM_SALES_DETAILS)
    raw = {
        "crm_cust_info": customers, "crm_prd_info": products, "crm_sales_details": sales,
        "erp_cust_az12": demographics, "erp_loc_a101": locations, "erp_px_cat_g1v2": categories,
    }
    return silver.cleanse_all(raw, D(2026, 1, 1))


def test_tiny_warehouse(spark):
    star = gold.build_star(_tiny(spark))
    customers = [tuple(r) for r in gold.publish_customers(star.dim_customers).orderBy("customer_key").collect()]
    assert customers == [
        (1, 10, "CU10", "Ana", "United States", "Married", "Female", D(1980, 5, 1), D(2024, 3, 1)),
        (2, 20, "CU20", "Bo", "N/A", "N/A", "Male", None, None),
        (3, 30, "CU30", "Cy", None, "Single", "N/A", None, D(2024, 2, 1)),
    ]
    products = [tuple(r) for r in gold.publish_products(star.dim_products).orderBy("product_key").collect()]
    assert products == [
        (1, 1, "PK-1", "Frame", "BI_RB", "Bikes", "Road", "Yes", 0.0, "Road"),
        (2, 2, "PK-1", "Frame", "BI_RB", "Bikes", "Road", "Yes", 12.0, "Road"),
        (3, 3, "PK-2", "Helmet", "AC_HE", None, None, None, -5.0, "Montain"),
    ]
    fact = [tuple(r) for r in star.fact_sales.orderBy("order_number").collect()]
    assert fact == [
        ("SO1", 2, 1, D(2022, 3, 15), D(2022, 3, 20), D(2022, 3, 25), 50.0, 2, 25.0),
        ("SO2", 3, 2, None, D(2023, 1, 5), D(2023, 1, 10), 30.0, 3, 10.0),
        ("SO3", None, None, D(2023, 2, 1), D(2023, 1, 30), D(2023, 2, 10), 10.0, 1, 10.0),
    ]
    ends = {r.prd_id: r.prd_end_dt for r in _tiny(spark)["crm_prd_info"].collect()}
    assert ends == {1: D(2022, 12, 31), 2: None, 3: None}


def test_tiny_warehouse_as_of(spark):
    star = gold.build_star(_tiny(spark), version="as_of")
    keys_ = [r.product_key for r in star.fact_sales.orderBy("order_number").collect()]
    assert keys_ == [1, None, None]


def test_latest_version_joins_ignore_case_and_trailing_spaces(spark):
    tables = _tiny(spark)
    tables["crm_sales_details"] = tables["crm_sales_details"].withColumn(
        "sls_prd_key", F.when(F.col("sls_ord_num") == "SO1", F.lit("pk-1  ")).otherwise(F.col("sls_prd_key"))
    )
    star = gold.build_star(tables)
    assert star.fact_sales.where("order_number = 'SO1'").first().product_key == 2

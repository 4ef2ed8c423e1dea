"""What cleansing changed, on small rows made up for the test and on whole tables."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from strata.plans import audit, refresh, silver
from strata.schemas import RAW_TABLES


def report(spark, rows: dict[str, list[tuple]]) -> dict[tuple[str, str], tuple]:
    raw = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in RAW_TABLES.items()}
    found = audit.changes_by_column(audit.with_raw_rows(raw, silver.DEFAULT_AS_OF)).collect()
    return {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in found}


def test_counts_what_became_of_each_value(spark):
    day = dt.date(2024, 1, 1)
    got = report(spark, {
        "crm_cust_info": [
            (1, "A", " Ann", "Li", "S", "x", day), (1, "A", "old", "Li", "S", "x", dt.date(2020, 1, 1)), (None, "B", "b", "b", "M", "F", day),
        ],
        "crm_sales_details": [("S1", "P", "1", 20240101, 0, None, None, 2, 5.0), ("S1", "P", "1", 20240101, 20249999, 20240105, 10.0, 2, 5.0)],
        "crm_prd_info": [(1, "AB-CD-P1", "n", None, "M", day, None), (2, "AB-CD-P1", "n", 3.0, "M", dt.date(2024, 3, 1), day)],
        "erp_loc_a101": [("C-1", None), ("C1", "DE")],
    })
    assert len(got) == 32
    # rows, unchanged, rewritten, emptied, filled, change of the amount
    assert got["crm_cust_info", "cst_firstname"] == (1, 0, 1, 0, 0, None)
    assert got["crm_cust_info", "cst_gndr"] == (1, 0, 0, 1, 0, None)
    assert got["crm_sales_details", "sls_order_dt"] == (2, 2, 0, 0, 0, None)
    assert got["crm_sales_details", "sls_ship_dt"] == (2, 0, 0, 2, 0, None)
    assert got["crm_sales_details", "sls_due_dt"] == (2, 2, 0, 0, 0, None)
    assert got["crm_sales_details", "sls_sales"] == (2, 1, 0, 0, 1, 10.0)
    assert got["crm_prd_info", "prd_cost"] == (2, 1, 0, 0, 1, 0.0)
    assert got["crm_prd_info", "prd_end_dt"] == (2, 0, 0, 1, 1, None)
    assert got["erp_loc_a101", "cid"] == (2, 1, 1, 0, 0, None)
    assert got["erp_px_cat_g1v2", "cat"] == (0, 0, 0, 0, 0, None)


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_covers_every_cleansed_row(spark, size):
    found = audit.cleansing_audit(spark, data_dir(size)).collect()
    written = {r["table_name"]: r["rows"] for r in refresh.silver_load(spark, data_dir(size)).collect()}
    assert len(found) == 32
    for r in found:
        assert r["row_count"] == written[r["table_name"]] == r["unchanged"] + r["rewritten"] + r["emptied"] + r["filled"]

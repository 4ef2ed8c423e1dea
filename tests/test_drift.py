"""Delivery drift against plain SQL and on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import data_dir, duck_over
from helpers import assert_same_rows
from pyspark.sql import functions as F

from strata.plans import drift


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_plain_sql(spark, folder):
    got = drift.delivery_drift(spark, data_dir(folder))
    want = duck_over(data_dir(folder)).execute(drift.DELIVERY_DRIFT_SQL)
    rows = want.fetchall()
    assert rows
    assert_same_rows(got.collect(), rows, got.columns, [c[0] for c in want.description])


def test_small_cases(spark):
    month = dt.date(2024, 3, 1)
    products = "prd_line string, prd_cost long"
    old = spark.createDataFrame([("R", 1), ("r ", 2), ("M", 3), ("", 4)], products)
    new = spark.createDataFrame([("R", 3), ("X", 5000), (None, None), ("X", 4)], products).withColumn("delivery_month", F.lit(month))

    def compare(new, old):
        found = drift.drift(drift.value_counts(new, "crm_prd_info", "delivery_month"), drift.value_counts(old, "crm_prd_info"))
        return {r.column_name: (r.lines, r.null_share, r.history_null_share, r.new_codes, r.drift) for r in found.collect()}

    # codes: R 1/3 and X 2/3 now, R 2/3 and M 1/3 before; numbers: none up to 2 now, half of them before
    found = compare(new, old)
    assert found["prd_line"] == pytest.approx((4, 0.25, 0.25, 1, 2 / 3))
    assert found["prd_cost"][:3] == pytest.approx((4, 0.25, 0.0)) and found["prd_cost"][3] is None
    assert found["prd_cost"][4] == pytest.approx(0.5)
    without_history = compare(new, old.limit(0))
    assert without_history["prd_line"] == (4, 0.25, None, 2, None) and without_history["prd_cost"][2:] == (None, None, None)
    assert compare(new.limit(0), old) == {}

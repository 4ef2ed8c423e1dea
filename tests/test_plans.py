"""Physical plans: pushdown, pruning, no Cartesian products, no Python in the core jobs."""

from __future__ import annotations

import pytest

from strata.plans import analytics, bronze, gold, quality, silver


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE_JOBS = [
    silver.silver_customers, silver.silver_products, silver.silver_sales, gold.fact_sales, gold.fact_sales_as_of,
    quality.quality_report, quality.check_orphan_customers, analytics.sales_by_month_category, analytics.order_rollup,
    analytics.order_basket_pairs, bronze.csv_reject_quarantine, bronze.feed_delivery_audit,
]


@pytest.mark.parametrize("job", CORE_JOBS, ids=[j.__name__ for j in CORE_JOBS])
def test_no_cartesian_product_and_no_python(spark, small, job):
    text = plan_of(job(spark, small))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in text


def test_filters_reach_the_scan(spark, small):
    text = plan_of(quality.check_cost(spark, small))
    assert "PushedFilters: [" in text and "prd_cost" in text.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_columns_are_pruned(spark, small):
    text = plan_of(quality.check_date_format(spark, small))
    read_schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert read_schema.startswith("struct<sls_order_dt:int>")


def test_top_per_key_combines_before_the_shuffle(spark, small):
    text = plan_of(silver.silver_customers(spark, small))
    assert "partial_max" in text


def test_dimension_keys_use_range_partitions(spark, small):
    rows = gold.build_dim_customers(
        silver.purge_null_ids(silver.silver_customers(spark, small)),
        silver.silver_demographics(spark, small),
        silver.silver_locations(spark, small),
    )
    text = plan_of(rows)
    assert "BroadcastHashJoin" in text and "_part" in text


SINGLE_TASK_JOBS = [gold.fact_sales, gold.dim_customers, analytics.rfm_scores, analytics.sales_by_month_category, silver.silver_products]


@pytest.mark.parametrize("job", SINGLE_TASK_JOBS, ids=[j.__name__ for j in SINGLE_TASK_JOBS])
def test_only_per_partition_counts_go_through_one_task(spark, small, job):
    lines = plan_of(job(spark, small)).split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1]
            assert "HashAggregate(keys=[_part" in below, below

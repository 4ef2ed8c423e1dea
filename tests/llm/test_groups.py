"""Candidate groups of near copies: which of them a row must stay in, and what a join with their sets sends."""

from __future__ import annotations

from strata.llm.jaccard import needed_groups
from strata.llm.storage import stored_by


def test_rows_leave_groups_they_hardly_share_anything_with(spark):
    # rows 1 and 2 have 9 n-grams in common; each also shares single ones with unrelated rows
    shares = [(1, 5, 1, 9), (1, 5, 2, 9), (-7, 5, 1, 1), (-7, 5, 7, 1), (-8, 5, 2, 1), (-8, 5, 8, 1)]
    sizes = spark.createDataFrame([(k, 100) for k in (1, 2, 7, 8)], "key long, n long")
    found = needed_groups(spark.createDataFrame(shares, "head long, grade int, key long, grams long"), sizes, 80)
    assert sorted(map(tuple, found.collect())) == [(1, 5, 1, 9), (1, 5, 2, 9)]


def test_a_table_in_buckets_is_not_shuffled_by_a_join_on_its_key(spark):
    table = stored_by(spark.range(1000).selectExpr("id AS key", "id * 2 AS twice"), "key")
    joined = table.hint("merge").join(spark.range(0, 1000, 3).withColumnRenamed("id", "key"), "key")
    assert joined.count() == 334
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[0].count("Exchange hashpartitioning") <= 1

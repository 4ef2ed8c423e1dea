"""Operator properties, checked against brute-force Python on generated rows."""

from __future__ import annotations

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.dedup import latest_per_key
from strata.operators.intervals import elementary_intervals
from strata.operators.ranking import ntile_of_rank, with_ntile
from strata.operators.surrogate import with_surrogate_key
from strata.plans.approx import weighted_median

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.integers(0, 4))
small_text = st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B", ""]))
dates = st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 3, 1)))


@SETTINGS
@given(st.lists(st.tuples(keys, dates, small_text), max_size=40), st.integers(1, 7))
def test_surrogate_keys_are_dense_and_ordered(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, d date, t string").repartition(parts)
    keyed = with_surrogate_key(df, "sk", ["k", "d", "t"], num_partitions=parts).collect()
    assert sorted(r.sk for r in keyed) == list(range(1, len(rows) + 1))

    def order(r):
        return tuple((v is not None, v) for v in (r.k, r.d, r.t))

    by_key = [order(r) for r in sorted(keyed, key=lambda r: r.sk)]
    assert by_key == sorted(by_key)


@SETTINGS
@given(st.lists(st.tuples(keys, dates, small_text, small_text), max_size=40))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, d date, a string, b string")
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["d"], ["a", "b"]).collect()), key=repr)

    def rank(r):
        return tuple((v is not None, v) for v in (r[1], r[2], r[3]))

    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    assert got == sorted(best.values(), key=repr)


@SETTINGS
@given(st.integers(1, 60), st.integers(1, 9))
def test_ntile_arithmetic_matches_definition(spark, total, buckets):
    df = spark.range(1, total + 1).select(ntile_of_rank(F.col("id"), total, buckets).alias("g"))
    got = [r.g for r in df.orderBy(F.monotonically_increasing_id()).collect()]
    q, r = divmod(total, buckets)
    expected = []
    for g in range(1, buckets + 1):
        expected += [g] * (q + (1 if g <= r else 0))
    assert got == expected[:total]


def test_with_ntile_over_ties(spark):
    rows = [(i, i % 3) for i in range(23)]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.g for r in with_ntile(df, "g", [F.col("v").asc(), F.col("id").asc()], 5).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    sizes = [5, 5, 5, 4, 4]
    expected, pos = {}, 0
    for g, n in enumerate(sizes, start=1):
        for r in ordered[pos:pos + n]:
            expected[r[0]] = g
        pos += n
    assert got == expected


interval = st.tuples(
    st.sampled_from(["P1", "P2"]),
    st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 20))),
    st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 20))),
    st.integers(1, 50),
)


@SETTINGS
@given(st.lists(interval, max_size=12, unique_by=lambda r: r[3]))
def test_elementary_intervals_pick_latest_valid_version(spark, rows):
    df = spark.createDataFrame(rows, "k string, s date, e date, v int")
    ranges = elementary_intervals(df, "k", "s", "e", F.struct("s", "v"), "best").collect()
    day = dt.date(2019, 12, 30)
    while day <= dt.date(2020, 1, 25):
        for key in ("P1", "P2"):
            valid = [r for r in rows if r[0] == key and r[1] is not None and r[1] <= day and (r[2] is None or day <= r[2])]
            expected = max(((r[1], r[3]) for r in valid), default=None)
            hits = [r for r in ranges if r.k == key and r.valid_from <= day and (r.valid_to is None or day <= r.valid_to)]
            assert len(hits) <= 1
            got = (hits[0].best.s, hits[0].best.v) if hits else None
            assert got == expected
        day += dt.timedelta(days=1)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(-5, 5)), min_size=1, max_size=30))
def test_weighted_median_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int").groupBy("g", "v").agg(F.count(F.lit(1)).alias("w"))
    got = {r.g: r.median for r in weighted_median(df, ["g"], "v", "w").collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == statistics.median([v for k, v in rows if k == g])


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from(["h", "h", "h", "x", None]), dates, st.integers(0, 3)), max_size=40),
    st.integers(1, 6),
)
def test_next_in_group_matches_window_lead(spark, rows, parts):
    from pyspark.sql import Window
    from strata.operators.intervals import next_in_group
    df = spark.createDataFrame(rows, "k string, d date, v int")
    w = Window.partitionBy("k").orderBy(F.col("d").asc_nulls_first(), F.col("v").asc_nulls_first())
    expected = df.withColumn("n", F.lead("d").over(w)).collect()
    split = next_in_group(df, [F.col("k")], ["d", "v"], "d", "n", num_partitions=parts, max_group_rows=0).collect()
    plain = next_in_group(df, [F.col("k")], ["d", "v"], "d", "n").collect()
    assert sorted(map(tuple, split), key=repr) == sorted(map(tuple, expected), key=repr)
    assert sorted(map(tuple, plain), key=repr) == sorted(map(tuple, expected), key=repr)

"""Validity intervals of versioned rows.

A version is valid from its start date up to one day before the next
version of the same key starts; the last version stays open (NULL end).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, shuffle_partitions


_POSITION_MASK = (1 << 33) - 1

# Groups up to this many rows are ordered by a plain window in one task.
DEFAULT_MAX_GROUP_ROWS = 1_000_000


def next_in_group(
    df: DataFrame,
    keys: Sequence[Column],
    order_by: Sequence[str | Column],
    value: str,
    out: str,
    num_partitions: int | None = None,
    exists_out: str | None = None,
    max_group_rows: int | None = DEFAULT_MAX_GROUP_ROWS,
) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the same group, in ``order_by`` order.

    Same result as ``lead(value)`` over a window partitioned by ``keys`` and
    ordered by ``order_by`` (column names sort ascending with NULLs first;
    sort expressions are used as given; NULL keys form one group).  With
    ``exists_out``, a boolean column tells whether a next row exists at all
    (its value may be NULL).

    One grouped count first finds the largest group.  When it holds at most
    ``max_group_rows`` rows, a plain window does the work (one group fits one
    task).  Otherwise no whole group is sent to one task: rows are
    range-partitioned on (group, order), so a group holding a third of all
    rows spans many partitions; the next row is taken inside each partition,
    and the last row of a partition takes the first row of the next
    non-empty partition when it belongs to the same group.  That boundary
    table has one row per partition and is broadcast.  The partitioned rows
    are checkpointed, because range bounds come from a sample.
    """
    spark = df.sparkSession
    sort = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    if max_group_rows is not None:
        biggest = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
        if biggest <= max_group_rows:
            w = Window.partitionBy(*keys).orderBy(*sort)
            extra = [F.lead(F.lit(1)).over(w).isNotNull().alias(exists_out)] if exists_out else []
            return df.select(*[F.col(c) for c in df.columns], F.lead(F.col(value)).over(w).alias(out), *extra)
    checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    order = [F.col("_g").asc_nulls_first(), *sort]
    source = df.withColumn("_g", F.struct(*keys)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = (
            source.repartitionByRange(n, *order)
            .sortWithinPartitions(*order)
            .withColumn("_part", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    inside = Window.partitionBy("_part", "_g").orderBy("_pos")
    local = tagged.withColumn("_next", F.lead(F.col(value)).over(inside)).withColumn(
        "_last", F.lead(F.lit(1)).over(inside).isNull()
    )
    firsts = tagged.groupBy("_part").agg(F.min(F.struct("_pos", "_g", F.col(value).alias("_v"))).alias("_first"))
    heads = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_succ"))
    joined = local.join(F.broadcast(heads), "_part", "left")
    continues = F.col("_succ").getField("_g").eqNullSafe(F.col("_g"))
    successor = F.when(continues, F.col("_succ").getField("_v"))
    extra = []
    if exists_out:
        extra.append(F.when(F.col("_last"), F.coalesce(continues, F.lit(False))).otherwise(F.lit(True)).alias(exists_out))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_last"), successor).otherwise(F.col("_next")).alias(out),
        *extra,
    )


def close_intervals(
    df: DataFrame,
    partition_by: Sequence[Column],
    order_by: Sequence[str],
    start: str,
    end: str,
) -> DataFrame:
    """Set ``end`` to the next version's ``start`` minus one day.

    Versions are grouped by the ``partition_by`` expressions and ordered by
    ``order_by`` ascending with NULLs first; the last version of a group, or
    one whose successor has a NULL start, gets a NULL end.  An existing
    ``end`` column is replaced.  A group with very many versions is split
    over tasks (see ``next_in_group``).
    """
    base = df.drop(end) if end in df.columns else df
    with_next = next_in_group(base, partition_by, order_by, start, "_next_start")
    return with_next.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def elementary_intervals(
    versions: DataFrame,
    key: str,
    start: str,
    end: str,
    value: Column,
    value_name: str,
) -> DataFrame:
    """Flatten possibly overlapping versions into disjoint intervals per key.

    For every key, the boundary dates (starts, and ends plus one day) cut the
    time line into elementary intervals; each interval covered by at least
    one version gets the greatest ``value`` among the covering versions.
    Versions with a NULL start, or an end before their start, cover nothing.
    The result (``key``, ``valid_from``, ``valid_to``, ``value_name``) has at
    most one row per key and day, so an as-of lookup against it is a plain
    equi-join with a range condition that matches at most once.
    """
    v = versions.where(F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start))))
    bounds = (
        v.select(F.col(key), F.col(start).alias("b"))
        .unionByName(v.where(F.col(end).isNotNull()).select(F.col(key), F.date_add(F.col(end), 1).alias("b")))
        .distinct()
    )
    w = Window.partitionBy(key).orderBy("b")
    pieces = bounds.select(key, F.col("b").alias("valid_from"), F.date_sub(F.lead("b").over(w), 1).alias("valid_to"))
    covering = pieces.alias("p").join(
        v.alias("v"),
        (F.col(f"p.{key}") == F.col(f"v.{key}"))
        & (F.col(f"v.{start}") <= F.col("p.valid_from"))
        & (F.col(f"v.{end}").isNull() | (F.col("p.valid_from") <= F.col(f"v.{end}"))),
        "inner",
    )
    return covering.groupBy(F.col(f"p.{key}").alias(key), F.col("p.valid_from"), F.col("p.valid_to")).agg(
        F.max(value).alias(value_name)
    )

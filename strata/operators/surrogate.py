"""Dense surrogate keys 1..N in a total order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the full order (Spark samples the
whole sort tuple, so a hot leading value is split by the later columns),
sorted within partitions, and tagged with their partition number and
position.  That tagging is materialised with a reliable checkpoint, because
range bounds come from a sample and a re-evaluation could draw different
ones.  The per-partition counts (one row per partition, a size we choose)
become offsets through a small broadcast, and key = offset + position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir, shuffle_partitions

_POSITION_MASK = (1 << 33) - 1


def _asc(c: str | Column) -> Column:
    """Column names sort ascending with NULLs first; Columns keep their given order."""
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def with_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``name`` (bigint): row numbers 1..N by ``order_by``, ascending, NULLs first.

    The result is checkpointed, so keys stay fixed however often it is read.
    Rows tied on the whole order get distinct keys in arbitrary order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    order = [_asc(c) for c in order_by]
    # Range bounds are sampled in one pass and the rows shuffled in another;
    # keeping the input between the two passes computes its joins only once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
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
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), "_part", "inner")
    return keyed.select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )

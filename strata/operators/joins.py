"""Enrichment joins, key lookups and orphan detection.

Text keys are compared in their normalised form (``norm_key``), so every
join stays an equi-join that Spark can hash-partition or broadcast.

Broadcasting is decided by a row count of the lookup side taken at run time
against an explicit bound; past the bound the join shuffles both sides, and
a hot key on the large side is split by adaptive execution's skew-join
handling (enabled by ``ensure_adaptive``) instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import norm_key
from strata.session import shuffle_partitions

# Lookups up to this many rows are broadcast; dimension lookups carry a key
# and one or two narrow columns, so this stays well below executor memory.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Rows of the largest table that one shuffle partition holds, about.
ROWS_PER_PARTITION = 500_000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def ensure_adaptive(spark: SparkSession, rows: int = 0) -> None:
    """Make sure adaptive execution and its skew-join splitting are on.

    With ``rows``, the size of the largest table, shuffles start with enough
    partitions for it, so that a task's share doesn't grow with the table.
    Adaptive execution joins small partitions again, up to 16 MB unless the
    session has a size of its own: order lines take many times their shuffled
    size while they are sorted and counted.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    needed = -(-rows // ROWS_PER_PARTITION)
    if needed > int(spark.conf.get(INITIAL_PARTITIONS, None) or shuffle_partitions(spark)):
        spark.conf.set(INITIAL_PARTITIONS, str(needed))
    if rows and spark.conf.get(PARTITION_SIZE, None) is None:
        spark.conf.set(PARTITION_SIZE, "16m")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; each task sends only its own count."""
    return df.count() <= max_rows


def sized(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its checked size allows it."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def enrich(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    columns: Sequence[str | Column],
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Left-join ``lookup`` on normalised text keys and add ``columns``.

    Unmatched rows keep NULLs; repeated lookup keys multiply rows.  The
    lookup's own key column is not carried unless listed in ``columns``.
    """
    right = lookup.select(norm_key(right_key).alias("_rk"), *columns)
    if max_broadcast_rows is not None:
        right = sized(right, max_broadcast_rows)
    joined = df.join(right, norm_key(F.col(left_key)) == F.col("_rk"), "left")
    return joined.drop("_rk")


def lookup_value(
    df: DataFrame,
    lookup: DataFrame,
    key: Column,
    lookup_key: str,
    value: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    condition: Column | None = None,
) -> DataFrame:
    """Add ``value`` from a lookup holding at most one matching row per key.

    ``key`` is an expression over ``df``; rows whose key is NULL or unmatched
    get NULL.  ``condition`` may add a range test over columns of both sides
    (the lookup must still match at most once).  The row count of ``df`` is
    unchanged.
    """
    right = sized(lookup, max_broadcast_rows)
    left = df.withColumn("_lk", key)
    cond = F.col("_lk") == right[lookup_key]
    if condition is not None:
        cond = cond & condition
    return left.join(right, cond, "left").drop("_lk", *[c for c in lookup.columns if c != value])


def orphans(
    child: DataFrame,
    child_key: Column,
    parent_keys: DataFrame,
    parent_key: Column,
    include_nulls: bool = False,
    child_missing: Column | None = None,
) -> DataFrame:
    """Child rows whose key matches no non-NULL parent key.

    Written as a left anti join, which can shuffle, rather than ``NOT IN``,
    which Spark plans as a null-aware broadcast of the whole parent.  NULL
    parent keys are ignored.  Keys are expressions, so callers choose the
    comparison (normalised text, parsed integers); a child key expression
    that yields NULL never matches.  Rows where ``child_missing`` holds
    (default: the child key is NULL) are reported only when
    ``include_nulls`` is true, so a key that is present but unreadable is
    still an orphan.
    """
    parents = parent_keys.select(parent_key.alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    keyed = child.withColumn("_ck", child_key)
    missing_flag = F.col("_ck").isNull() if child_missing is None else child_missing
    keyed = keyed.withColumn("_cmiss", missing_flag)
    missing = keyed.join(parents, F.col("_ck") == F.col("_pk"), "left_anti")
    if not include_nulls:
        missing = missing.where(~F.col("_cmiss"))
    return missing.drop("_ck", "_cmiss")

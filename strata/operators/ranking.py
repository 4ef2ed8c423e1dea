"""Global ranks and quantile groups without a single-task window.

``ntile`` over an unpartitioned window sorts every row in one task.  Here a
dense global rank comes from the range-partitioned numbering of
``with_surrogate_key``; the group of a rank then follows arithmetically from
the total row count, exactly as ``ntile`` assigns it (larger groups first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.surrogate import with_surrogate_key


def ntile_of_rank(rank: Column, total: int, buckets: int) -> Column:
    """The ``ntile(buckets)`` group (1-based) of a 1-based rank among ``total`` rows."""
    q, r = divmod(total, buckets)
    big = r * (q + 1)
    if q == 0:
        return rank.cast("int")
    return F.when(rank <= F.lit(big), F.floor((rank - 1) / F.lit(q + 1)) + 1).otherwise(
        F.floor((rank - F.lit(big) - 1) / F.lit(q)) + F.lit(r) + 1
    ).cast("int")


def with_ntile(df: DataFrame, name: str, order_by: Sequence[Column], buckets: int, total: int | None = None) -> DataFrame:
    """Add ``name``: the ``ntile(buckets)`` group of each row in ``order_by``."""
    total = df.count() if total is None else total
    ranked = with_surrogate_key(df, "_rank", order_by)
    return ranked.withColumn(name, ntile_of_rank(F.col("_rank"), total, buckets)).drop("_rank")

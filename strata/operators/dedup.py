"""Top-1 per key: keep the newest row of each key.

Written as a grouped ``max`` over a struct instead of a ranked window.  The
struct compares field by field with NULL lowest, which is exactly "greatest
order value wins, NULLs lose, then the remaining columns break ties".  Being
an aggregate, it combines map-side before the shuffle, so a key holding a
third of all rows shrinks to one row per input partition before it moves;
a window would ship every row of that key to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], tiebreak: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL keys form one group).

    The winner is greatest on ``order_by`` compared in turn, NULLs lowest;
    remaining ties go to the row greatest on ``tiebreak`` (default: every
    other column in table order), NULLs lowest.  Rows still tied are equal
    in every column, so the choice among them does not show.
    """
    keys = list(keys)
    order_by = list(order_by)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys and c not in order_by]
    packed = list(order_by) + [c for c in tiebreak if c not in order_by]
    carried = [c for c in df.columns if c not in keys and c not in packed]
    winner = F.max(F.struct(*[F.col(c) for c in packed + carried])).alias("_top")
    return df.groupBy(*keys).agg(winner).select(
        *[F.col(c) if c in keys else F.col("_top").getField(c).alias(c) for c in df.columns]
    )

"""Reusable data-quality operators.

Each check returns the offending rows (empty means pass); a row whose
predicate is NULL is not reported.  Predicates are plain column expressions,
so the filters push down into the Parquet scans, and the summaries are
aggregations that combine map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleanse import col_


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that repeat or are NULL, with their row counts (``occurrences``).

    NULL counts as one value.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where((F.col("occurrences") > 1) | F.col(key).isNull())


def domain(df: DataFrame, column: str) -> DataFrame:
    """Distinct exact values of a column, NULL included."""
    return df.select(F.col(column).alias("value")).distinct()


def untrimmed(c: str | Column) -> Column:
    """Predicate: the text has a U+0020 space at either end."""
    c = col_(c)
    return c != F.trim(c)


def untrimmed_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values with a leading or trailing space, with row counts."""
    return (
        df.where(untrimmed(column))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def out_of_range(c: str | Column, lo=None, hi=None, nulls: bool = False) -> Column:
    """Predicate: below ``lo`` or above ``hi`` (either bound optional).

    NULL values are reported only when ``nulls`` is true.
    """
    c = col_(c)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (c < F.lit(lo))
    if hi is not None:
        cond = cond | (c > F.lit(hi))
    if nulls:
        cond = cond | c.isNull()
    return cond


def out_of_order(first: str | Column, later: Sequence[str | Column]) -> Column:
    """Predicate: ``first`` is greater than any of ``later``."""
    f = col_(first)
    cond = F.lit(False)
    for c in later:
        cond = cond | (f > col_(c))
    return cond


def malformed_compact_date(c: str | Column, digits: int = 8) -> Column:
    """Predicate: a ``yyyymmdd`` integer that is not positive or not 8 characters.

    NULL is not reported; impossible eight-digit dates pass.
    """
    c = col_(c)
    return (c <= 0) | (F.length(c.cast("string")) != digits)


def zero_as_null(c: str | Column) -> Column:
    """Show 0 as NULL, as the reports of compact dates do."""
    return F.nullif(col_(c), F.lit(0))


def inconsistent_amounts(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Predicate: amount differs from qty * price, or any is NULL or not positive."""
    a, q, p = col_(amount), col_(qty), col_(price)
    cond = (a != q * p) | a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
    return F.coalesce(cond, F.lit(True))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows for a quick look; ordered only when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)

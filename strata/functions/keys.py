"""Key comparison rules shared by joins, lookups and checks.

The source systems compare text keys without regard to letter case or
trailing spaces; Spark compares exact bytes.  Joining and grouping on the
normalised form below reproduces the source semantics while keeping the key
an ordinary string, so the join stays a hash-partitioned equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.cleanse import col_


def norm_key(c: str | Column) -> Column:
    """Join form of a text key: trailing spaces removed, upper case.

    Leading spaces still count.
    """
    return F.upper(F.rtrim(col_(c)))


def integer_text(c: str | Column, type_: str = "bigint") -> Column:
    """A text read as an integer after trimming U+0020 spaces at both ends.

    NULL when the trimmed text is not an optionally signed run of digits
    (tabs, 'N/A', decimals) or does not fit the type.
    """
    t = F.trim(col_(c))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast(type_))

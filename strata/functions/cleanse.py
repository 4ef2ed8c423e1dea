"""Column-level cleansing rules.

Each rule is a ``Column -> Column`` builder made only of Spark built-ins, so
every rule runs inside whole-stage code generation and never leaves the JVM.
Rules know nothing about CRM or ERP tables; the code tables below and the
plans in ``strata.plans`` bind them to columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "N/A"

# Code tables of the source systems: normalised code -> business label.
# The labels (including the spellings "Montain" and "Others Sales") are the
# values the published warehouse has always shown, so they are kept as is.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Montain", "R": "Road", "T": "Touring", "S": "Others Sales"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other blanks are kept."""
    return F.trim(col_(c))


def code_of(c: str | Column) -> Column:
    """The comparable form of a code: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(col_(c)))


def decode(c: str | Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label; case and surrounding spaces do not matter.

    Anything not in ``mapping``, NULL included, becomes ``default``.
    """
    code = code_of(c)
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def decode_passthrough(c: str | Column, mapping: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Like ``decode`` but unknown values pass through, trimmed.

    Empty (after trimming) or NULL gives ``blank``; case and non-ASCII letters
    of passed-through values are kept.
    """
    t = trim_spaces(c)
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for key, label in mapping.items():
        expr = expr.when(F.upper(t) == F.lit(key), F.lit(label))
    return expr.otherwise(t)


def category_key(c: str | Column) -> Column:
    """Characters 1-5 of a composite product key, with '-' turned into '_'."""
    return F.replace(F.substring(col_(c), 1, 5), F.lit("-"), F.lit("_"))


def product_number(c: str | Column) -> Column:
    """Characters 7 onward of a composite product key (empty when shorter)."""
    return F.substring(col_(c), 7, 1 << 30)


def strip_prefix(c: str | Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, compared without regard to letter case."""
    c = col_(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()), F.substring(c, n + 1, 1 << 30)).otherwise(c)


def remove_chars(c: str | Column, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(col_(c), chars, "")


def parse_compact_date(c: str | Column) -> Column:
    """``yyyymmdd`` integer to date.

    NULL when the value is NULL or 0, when its decimal text is not eight
    characters long, or when it is not a real calendar date.  There is no
    range test: 18991231 and 20500101 both parse.
    """
    s = col_(c).cast("string")
    # a cast of yyyy-MM-dd is much faster than parsing by a pattern
    return F.when(F.length(s) == 8, F.concat_ws("-", s.substr(1, 4), s.substr(5, 2), s.substr(7, 2)).try_cast("date"))


def null_after(c: str | Column, as_of: dt.date) -> Column:
    """NULL for values later than ``as_of``; earlier values are kept."""
    c = col_(c)
    return F.when(c <= F.lit(as_of), c)


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Line amount, recomputed as ``qty * |price|`` when missing or wrong.

    The amount is replaced when it is NULL, not positive, or differs from
    ``qty * |price|`` by exact double comparison.  A comparison with NULL is
    not true, so a positive amount survives a NULL price or quantity.
    """
    a, q, p = col_(amount), col_(qty), col_(price)
    expected = q * F.abs(p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def derived_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Unit price, derived from the *raw* amount when missing or not positive.

    NULL when the quantity is 0 or NULL.  Must be evaluated on the same raw
    inputs as ``repaired_amount`` (one projection), so both can disagree.
    """
    a, q, p = col_(amount), col_(qty), col_(price)
    return F.when(p.isNull() | (p <= 0), F.try_divide(a, q)).otherwise(p)


def prefer(*cols: str | Column, unknown: str = UNKNOWN) -> Column:
    """First value that is neither NULL nor ``unknown``; else ``unknown``."""
    return F.coalesce(*[F.nullif(col_(c), F.lit(unknown)) for c in cols], F.lit(unknown))

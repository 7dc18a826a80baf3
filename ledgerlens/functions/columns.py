"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK_52 = (1 << 52) - 1


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_uniform(seed: int, *keys: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) per row, from a seeded hash of keys.

    The value depends only on the seed and the key values, never on
    partitioning or task order, so samples and splits repeat on any cluster.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col_(k) for k in keys])
    return (h.bitwiseAND(F.lit(_MASK_52)).cast("double") / float(1 << 52))


def full_name(first: str | Column, last: str | Column) -> Column:
    """'first last'; NULL when either part is missing (never a blank string)."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def in_band(amount: str | Column, lo=None, hi=None) -> Column:
    """Half-open band ``lo <= amount < hi``; a missing bound is unbounded.

    Bounds are compared as decimals so money never goes through a double.
    NULL amounts are in no band.
    """
    a = col_(amount)
    cond = a.isNotNull()
    if lo is not None:
        cond = cond & (a >= F.lit(lo).cast("decimal(20,2)"))
    if hi is not None:
        cond = cond & (a < F.lit(hi).cast("decimal(20,2)"))
    return cond


def years_between(start: str | Column, date: str | Column) -> Column:
    """Calendar-year boundaries crossed from ``start`` to ``date``.

    31 December to 1 January counts 1; it is a difference of years, not a
    count of elapsed 365-day periods.
    """
    return (F.year(col_(date)) - F.year(col_(start))).cast("int")


def currency_text(c: str | Column, places: int = 2) -> Column:
    """Dollar text with thousands separators, e.g. ``$1,234.50``."""
    v = col_(c)
    return F.when(v < 0, F.concat(F.lit("-$"), F.format_number(F.abs(v), places))) \
        .otherwise(F.concat(F.lit("$"), F.format_number(v, places)))


def key_text(*cols: str | Column, sep: str = "|") -> Column:
    """Key parts as text joined by ``sep``; a NULL part is written as empty."""
    return F.concat_ws(sep, *[F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols])


def try_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    n, d = col_(num).cast("double"), col_(den).cast("double")
    return F.when(d != 0, n / d)

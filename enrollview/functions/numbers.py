"""Lenient numbers, safe ratios and the two rounding modes of the dashboard.

Two rounding modes appear in the reports:

* ``round_decimal`` rounds the exact binary value to ``k`` decimals, the way
  decimal formatting does (``format_number`` formats the exact double).
* ``round_half_even`` scales by ``10**k``, rounds half to even and unscales,
  the way vectorised array rounding does.

They disagree on values like 0.15, so each report says which one it uses.
Spark's ``round`` and ``bround`` match neither exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollview.functions.text import strip

# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_TEXT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def to_number(col: Column | str, default: float = 0.0) -> Column:
    """Parse a plain decimal text to double; anything else gives ``default``."""
    return trimmed_to_number(strip(F.col(col) if isinstance(col, str) else col), default)


def trimmed_to_number(c: Column, default: float = 0.0) -> Column:
    """:func:`to_number` for a text that is already trimmed (a column reference)."""
    return F.coalesce(F.when(c.rlike(NUMBER_TEXT_PATTERN), c.try_cast("double")), F.lit(default))


def pct(n: Column, d: Column) -> Column:
    """``n / d * 100`` in doubles; null when ``d`` is 0 (callers default it)."""
    return F.try_divide(n.cast("double"), d.cast("double")) * F.lit(100.0)


def ratio(n: Column, d: Column) -> Column:
    """``n / d`` in doubles; null when ``d`` is 0."""
    return F.try_divide(n.cast("double"), d.cast("double"))


def round_decimal(x: Column, k: int) -> Column:
    """Round the exact binary value of ``x`` to ``k`` decimals (0 when null)."""
    text = F.regexp_replace(F.format_number(x, k), ",", "")
    return F.coalesce(text.cast("double"), F.lit(0.0))


def round_half_even(x: Column, k: int) -> Column:
    """Scale by ``10**k``, round half to even, unscale (0 when null)."""
    scale = float(10**k)
    return F.coalesce(F.rint(x * F.lit(scale)) / F.lit(scale), F.lit(0.0))

"""Number parsing and arithmetic that stays NULL-safe under ANSI mode.

Workbook cells arrive as text.  A cell is a number only when its trimmed text
is a plain decimal (optional sign, digits and/or a fraction, optional
exponent); ``inf``, ``-inf``, ``infinity`` and ``nan`` in any case are the
non-finite spellings; everything else (thousands separators, ``12d``, ``-``,
``n/a``, empty text) is missing.  Non-finite values are turned into NULL so
that NULL is the only missing value downstream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from names and cells: space, tab and no-break space.
WHITESPACE = " \t\u00a0"
_EDGE_WS = "^[ \\t\\u00A0]+|[ \\t\\u00A0]+$"

# A plain decimal number: sign, digits and/or fraction, optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite spellings, matched case-insensitively after trimming.
NON_FINITE_PATTERN = "^[+-]?(inf|infinity|nan)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing space, tab and no-break space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def finite_or_null(c) -> Column:
    """The value when it is a finite double, else NULL (NaN and +-inf become NULL)."""
    x = _col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_number(c, keep_non_finite: bool = False) -> Column:
    """Parse workbook text into a double.

    Plain decimals become their value; non-finite spellings become +-inf or
    NaN when ``keep_non_finite`` is set and NULL otherwise; anything else is
    NULL.
    """
    t = strip_ws(c)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.cast("double"))
    if keep_non_finite:
        lowered = F.lower(t)
        value = value.when(
            lowered.rlike(NON_FINITE_PATTERN),
            F.when(lowered.contains("nan"), F.lit(float("nan")))
            .when(lowered.startswith("-"), F.lit(float("-inf")))
            .otherwise(F.lit(float("inf"))),
        )
        return value
    return finite_or_null(value)


def safe_div(num, den, default=None) -> Column:
    """``num / den``; NULL (or ``default``) when the denominator is 0 or NULL."""
    q = F.try_divide(_col(num), _col(den))
    return q if default is None else F.coalesce(q, F.lit(float(default)))


def clip(c, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    x = _col(c)
    return F.when(x < lo, F.lit(float(lo))).when(x > hi, F.lit(float(hi))).otherwise(x)

"""Column expressions for numbers stored as text, rounding and number formatting.

All functions return built-in Spark expressions, so they run inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed or unsigned decimal or scientific literal, with spaces allowed at
# both ends: '12', ' 12 ', '-3.5', '.5', '5.', '1e3', '2.33e+01'.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """The value when it is a finite double, else NULL (drops NaN and infinities)."""
    v = _col(c)
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(_INF)), v)


def to_double(c: Column | str) -> Column:
    """Text to DOUBLE: the value of a finite decimal or scientific literal, else NULL.

    A plain cast is not enough: Spark accepts '12d' and 'Infinity', and
    '1e999' matches the pattern but overflows, so the literal is checked with
    a pattern before the cast and the result is checked for finiteness after.
    """
    text = _col(c).cast("string")
    parsed = F.when(text.rlike(NUMBER_PATTERN), F.trim(text).try_cast("double"))
    return finite(parsed)


def is_numeric(c: Column | str) -> Column:
    """True when the text reads as a finite number; False for NULL."""
    return to_double(c).isNotNull()


def plus_zero(c: Column | str) -> Column:
    """Turn a negative zero into a positive one; other values are unchanged."""
    return _col(c) + F.lit(0.0)


def round_half_away(c: Column | str, scale: int = 2) -> Column:
    """Round to `scale` decimals, halves away from zero, never giving -0.0.

    The value is scaled, rounded to a whole number and scaled back, so the
    rounding follows the stored binary value: 1.005 (stored just below the
    half) gives 1.0, while 0.125 (stored exactly) gives 0.13 and -0.125 gives
    -0.13.
    """
    factor = F.lit(float(10**scale))
    return plus_zero(F.round(_col(c) * factor) / factor)


def number_to_text(c: Column | str, scale: int = 2) -> Column:
    """Plain decimal text with at most `scale` decimals and no trailing zeros or point.

    70.24 -> '70.24', 70.5 -> '70.5', 65.0 -> '65', -0.5 -> '-0.5', 0.0 -> '0'.
    """
    fixed = _col(c).try_cast(f"decimal(38,{scale})").cast("string")
    if scale == 0:
        return fixed
    return F.regexp_replace(fixed, r"\.?0+$", "")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_col(numerator), _col(denominator))

"""Numeric column expressions: rounding rules, NaN handling, lenient parsing.

Two rounding rules are used on purpose:

* ``round_even`` scales by 10^n, rounds to the nearest integer with ties to
  even on the binary value, and scales back.  The snapshot transform uses it
  for every derived number, so ``1.015`` (stored just below the tie) gives
  ``1.01`` and ``-0.125`` gives ``-0.12``.
* ``round_half_up`` scales, rounds ties away from zero and scales back.  The
  history reports use it for their display columns.

Both add ``0.0`` so that a negative zero becomes ``0.0``; that keeps value
hashes and equality joins stable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" in a number column (after trimming blanks).
MISSING_NUMBER_TOKENS = [
    "", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A",
]

# Characters of plain decimal notation (sign, digits, point, exponent).  Text
# with any other character (thousands separators, infinity words, hex floats,
# type suffixes such as ``1d``) is rejected before the cast, because Java's
# number parser would accept some of those; malformed arrangements of these
# characters (``1e``, ``+-1``, ``1.2.3``) fail the cast itself.
_DECIMAL_CHARS = "0123456789+-.eE"


def _scale(n: int) -> Column:
    return F.lit(float(10 ** n))


def round_even(col: Column, n: int) -> Column:
    """x * 10^n rounded to an integer (ties to even), over 10^n; -0.0 -> 0.0."""
    return F.rint(col * _scale(n)) / _scale(n) + F.lit(0.0)


def round_half_up(col: Column, n: int) -> Column:
    """x * 10^n rounded to an integer (ties away from zero), over 10^n."""
    return F.round(col * _scale(n), 0) / _scale(n) + F.lit(0.0)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; every other value (infinities included) is kept."""
    return F.nanvl(col, F.lit(None).cast("double"))


def finite_or_null(col: Column) -> Column:
    """NaN and +/-infinity become NULL."""
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def safe_divide(num: Column, den: Column) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero.

    Independent of the session's ANSI setting.
    """
    return F.when(den != F.lit(0.0), num / den)


def trim_blanks(col: Column) -> Column:
    """Strip leading and trailing blanks."""
    return F.trim(col)


def is_missing_number_text(col: Column) -> Column:
    """True when number text is NULL, empty or a missing-value token."""
    return col.isNull() | trim_blanks(col).isin(MISSING_NUMBER_TOKENS)


def parse_number_text(col: Column) -> Column:
    """Lenient text -> double: blanks trimmed, anything not plain decimal -> NULL.

    Accepts ``42``, ``42.0``, ``-3.5``, ``6.9e-08``, ``1.4e+12``; the value is the
    nearest double to the decimal text.  Missing tokens, ``abc``, ``1,234.50``,
    ``NaN`` and infinity words give NULL, as does text that overflows a double.
    """
    text = trim_blanks(col)
    plain = (F.length(text) > 0) & (F.translate(text, _DECIMAL_CHARS, "") == F.lit(""))
    value = F.when(plain, text.try_cast("double"))
    return finite_or_null(value)


def parse_integer_text(col: Column) -> Column:
    """Lenient text -> bigint through a double, so ``42.0`` reads as 42."""
    return parse_number_text(col).cast("bigint")

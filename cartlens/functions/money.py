"""Price parsing and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign and surrounding white space.
# Thousands separators, currency signs and decimal commas are not numbers.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"

# The same with an optional exponent, as the export sink may write doubles.
DECIMAL_EXP_PATTERN = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_float(text: Column | str) -> Column:
    """Price text to the nearest single-precision float, or null if not a number.

    This is how the scorer has always read prices, so ``333.33 + 166.67``
    sums to just under 500.
    """
    # The cast trims the surrounding white space the pattern allows.
    return F.when(_col(text).rlike(DECIMAL_PATTERN), _col(text).try_cast("float"))


def price_cents(text: Column | str) -> Column:
    """Price text as an exact decimal, rounded half up to cents; null if not a number."""
    number = F.regexp_extract(_col(text), DECIMAL_PATTERN, 1)
    return F.when(_col(text).rlike(DECIMAL_PATTERN), number.try_cast(MONEY))


def round_money(value: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` on a double goes through the shortest decimal text of
    the value, so 1.005 rounds to 1.01 rather than to the binary neighbour.
    """
    return F.round(_col(value), scale)


def export_double(text: Column | str) -> Column:
    """A decimal number written by the export sink (exponent allowed) as a double."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_EXP_PATTERN), text.try_cast("double"))

"""Finite-value helpers and strict numeric parsing. Invalid input yields null, not an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column, quote_name

# Patterns for a decimal (optional sign, point and exponent) and an integer (optional sign).
DECIMAL_PATTERN = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
INTEGER = r"[+-]?+\d++"


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(column(value).cast("double")) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = column(value)
    return F.when(is_finite(value), value)


def finite_sql(col_name: str) -> str:
    """Return the SQL form of ``finite``, which also casts to double and normalizes -0.0 to 0.0."""
    value = f"double({quote_name(col_name)})"
    return f"CASE WHEN abs({value}) < double('inf') THEN {value} + 0d END"


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    value = column(value)
    return F.when(~F.isnan(value), value)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``; null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a finite decimal string as a double, allowing surrounding spaces; null if invalid.

    A plain cast is too permissive for uploaded data: it accepts '12d', 'NaN' and '0x1p3'.
    """
    text = column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z") & (F.abs(number) < math.inf), number
    )


def parse_integer(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse an integer, allowing surrounding spaces; null if invalid or outside the type's range."""
    text = column(text)
    return F.when(text.rlike(rf"\A *+{INTEGER} *+\z"), text.try_cast(data_type))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as ``data_type``, returning null for invalid values."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return parse_integer(text, data_type)
    if data_type in ("float", "double"):
        return parse_double(text).cast(data_type)
    return column(text).try_cast(data_type)

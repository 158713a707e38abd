"""Helpers for column references and literals in expressions and SQL strings.

Every operation on a ``Column`` object is a call into the JVM. Code that repeats an expression for
each column of a wide table therefore builds it as a SQL string.
"""

import json
import re
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quote_name(name: str) -> str:
    """Quote a name as a SQL identifier, so that it can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_string_literal(text: str) -> str:
    """Escape text as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"


def to_sql_double_literal(number: float | None) -> str:
    """Format a number or None as a SQL double without losing precision."""
    return "double(NULL)" if number is None else f"double('{float(number)!r}')"


def column(value: ColumnOrName) -> Column:
    """Resolve a string as an exact top-level column name, or return a Column unchanged."""
    return F.expr(quote_name(value)) if isinstance(value, str) else value


def to_double_array(col_names: Iterable[str]) -> Column:
    """Pack numeric columns into an ``array<double>`` so one expression can process them all."""
    return F.expr(
        f"CAST(array({', '.join(map(quote_name, col_names))}) AS array<double>)"
    )


def constant(value: Any, data_type: str) -> Column:
    """Embed a list or dict as a single literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def require_columns(
    df: DataFrame, col_names: Iterable[str], description: str = "column"
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the given columns."""
    missing = [name for name in col_names if name not in df.columns]
    if missing:
        raise ValueError(f"missing {description}: {', '.join(missing)}")

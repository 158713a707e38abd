"""Inspect a DataFrame's physical plan to assess its cost before execution."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def count_plan_operators(df: DataFrame) -> Counter[str]:
    """Count occurrences of each physical operator, such as 'Exchange' or 'Scan', in the plan."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_plan_text(df), flags=re.MULTILINE))

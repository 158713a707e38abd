"""DuckDB reference query for standardizing census block features."""

from millrace.jobs.inputs import HOUSING_FEATURES
from millrace.jobs.sql_parts import finite


def _scaled(name: str) -> str:
    def stat_sql(aggregate: str) -> str:
        return f"{aggregate}({finite(name)}) FILTER (isfinite(med_house_val)) OVER ()"

    stddev = f"if({stat_sql('min')} < {stat_sql('max')}, {stat_sql('stddev_pop')}, 1)"
    return f"({finite(name)} - {stat_sql('avg')}) / {stddev} AS {name}"


HOUSING_STANDARDIZE = f"""
SELECT block_id, {", ".join(map(_scaled, HOUSING_FEATURES))} FROM housing_blocks
"""

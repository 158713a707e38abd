"""DuckDB reference queries for the player jobs that do not fit a classifier."""

from millrace.jobs.inputs import PLAYER_STATISTICS
from millrace.jobs.sql_parts import parse_decimal_sql, column_names_sql, unpivot_sql

_STRING_COLUMNS = ["player", "team", "player_position"]
_ROW_COLUMNS = "row_id, player_position IS NOT NULL AS trains"
_UNPIVOTED_CTE = f"""
WITH numbers AS ({unpivot_sql("player_stats", PLAYER_STATISTICS, parse_decimal_sql("{}") + " + 0", _ROW_COLUMNS)}),
texts AS ({unpivot_sql("player_stats", _STRING_COLUMNS, "{}", _ROW_COLUMNS)}),
cells AS (
    SELECT * EXCLUDE (x), x AS number, NULL::VARCHAR AS text FROM numbers
    UNION ALL SELECT * EXCLUDE (x), NULL, x FROM texts
), kinds AS (
    SELECT *, 'number' AS kind FROM {column_names_sql(PLAYER_STATISTICS)}
    UNION ALL SELECT *, 'text' FROM {column_names_sql(_STRING_COLUMNS)}
), filled AS (
    SELECT *, coalesce(avg(x) FILTER (trains) OVER (PARTITION BY column_name), 0) AS mean
    FROM numbers
), modes AS (
    SELECT column_name, number, text, count(*) AS n FROM cells
    WHERE trains AND (number IS NOT NULL OR text IS NOT NULL) GROUP BY column_name, number, text
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, number, text) = 1
)
"""

PLAYER_PROFILE = f"""{_UNPIVOTED_CTE}
SELECT column_name, kind, count(row_id) AS row_count,
       count(row_id) - count(number) - count(text) AS missing_count,
       count(DISTINCT number) + count(DISTINCT text) AS distinct_count,
       CASE kind WHEN 'number' THEN count(*) FILTER (number = 0) END AS zero_count,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean,
       stddev_samp(number) AS stddev
FROM kinds LEFT JOIN cells USING (column_name) GROUP BY column_name, kind
"""

PLAYER_QUANTILES = f"""{_UNPIVOTED_CTE}
SELECT column_name, count(x) AS value_count, quantile_cont(x, 0.05::DOUBLE) AS p5,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       quantile_cont(x, 0.95::DOUBLE) AS p95
FROM numbers WHERE x IS NOT NULL GROUP BY column_name
"""

PLAYER_FREQUENT_VALUES = f"""{_UNPIVOTED_CTE}
SELECT column_name, number, text, count(*) AS value_count,
       row_number() OVER (
           PARTITION BY column_name ORDER BY count(*) DESC, number, text)::INTEGER AS value_rank
FROM cells WHERE number IS NOT NULL OR text IS NOT NULL GROUP BY column_name, number, text
QUALIFY value_rank <= 10
"""

PLAYER_MEAN_IMPUTATION = f"""{_UNPIVOTED_CTE}
SELECT row_id, column_name AS statistic, coalesce(x, mean) AS filled_value, x IS NULL AS was_missing
FROM filled
"""

PLAYER_MODE_IMPUTATION = f"""{_UNPIVOTED_CTE}
SELECT column_name, text AS mode_text, number AS mode_number, coalesce(n, 0) AS mode_count,
       CASE WHEN n IS NULL THEN 0 ELSE gaps END AS filled_count
FROM (SELECT column_name, count(row_id) - count(number) - count(text) AS gaps
      FROM kinds LEFT JOIN cells USING (column_name) GROUP BY ALL)
LEFT JOIN modes USING (column_name)
WHERE column_name <> 'player_position'
"""


def _impute_mode_sql(name: str, value_expr: str, mode_column: str) -> str:
    return f"coalesce({value_expr}, (SELECT {mode_column} FROM modes WHERE column_name = '{name}')) AS {name}"


PLAYER_MODE_FILLED_ROWS = f"""{_UNPIVOTED_CTE}
SELECT row_id, player_position, {_impute_mode_sql("player", "player", "text")},
       {_impute_mode_sql("team", "team", "text")},
       {", ".join(_impute_mode_sql(name, parse_decimal_sql(name), "number") for name in PLAYER_STATISTICS)}
FROM player_stats
"""

PLAYER_FEATURE_MATRIX = f"""{_UNPIVOTED_CTE}, spreads AS (
    SELECT column_name,
           CASE WHEN min(x) < max(x) THEN stddev_pop(coalesce(x, mean)) ELSE 1 END AS deviation
    FROM filled WHERE trains GROUP BY column_name
), shares AS (
    SELECT column_name, x, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS p
    FROM texts WHERE trains AND column_name <> 'player_position' GROUP BY column_name, x
)
SELECT row_id, column_name AS feature,
       (coalesce(x, mean) - mean) / coalesce(deviation, 1) AS scaled_value
FROM filled LEFT JOIN spreads USING (column_name)
UNION ALL
SELECT row_id, texts.column_name, CASE WHEN p < 1 THEN (1 - p) / sqrt(p * (1 - p)) ELSE 0 END
FROM texts
JOIN shares ON texts.column_name = shares.column_name AND texts.x IS NOT DISTINCT FROM shares.x
"""

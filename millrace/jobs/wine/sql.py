"""DuckDB reference queries for the wine jobs that do not train a model."""

from millrace.jobs.inputs import WINE_MEASURES
from millrace.jobs.sql_parts import finite, unpivot_sql

WINE_MISSING_CHECK = f"""
SELECT column_name, x > 0 AS has_missing, x AS missing_count FROM (
    {unpivot_sql("wine_samples", ["sample_id", "colour", "quality"], "count(*) - count({})")}
    UNION ALL
    {unpivot_sql("wine_samples", WINE_MEASURES, "count(*) FILTER (isnan({}) IS NOT FALSE)")}
)
"""

WINE_HISTOGRAMS = f"""
WITH cells AS (
    SELECT * FROM ({unpivot_sql("wine_samples", ["quality", *WINE_MEASURES], finite("{}"))})
    WHERE x IS NOT NULL
), bins AS (
    SELECT *, unnest(range(12))::INTEGER AS bin
    FROM (SELECT column_name, min(x) AS lo, max(x) AS hi FROM cells GROUP BY ALL)
)
SELECT column_name, bin, lo + bin * (hi - lo) / 12 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 12 AS bin_end,
       count(*) FILTER (
           bin = CASE WHEN hi = lo THEN 0 ELSE least(floor((12 * (x - lo)) / (hi - lo)), 11) END
       ) AS value_count
FROM bins JOIN cells USING (column_name) GROUP BY column_name, bin, lo, hi
"""

_HIGH_QUALITY_LABEL = "(quality >= 7)::INTEGER AS high_quality"

WINE_BOX_STATS = f"""
WITH cells AS (
    SELECT * FROM ({unpivot_sql("wine_samples", WINE_MEASURES, finite("{}"), _HIGH_QUALITY_LABEL)})
    WHERE x IS NOT NULL AND high_quality IS NOT NULL
), quartiles AS (
    SELECT column_name, high_quality, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM cells GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells JOIN quartiles USING (column_name, high_quality)
)
SELECT column_name AS measure, high_quality, count(*) AS value_count, q1, median, q3,
       min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outlier_count
FROM fenced GROUP BY ALL
"""

_SCORECARD_TERMS = """
SELECT sample_id, [0.9 * (alcohol - 11.5), -3 * (volatile_acidity - 0.3), 2 * (sulphates - 0.5),
                   -60 * (density - 0.995)] AS terms
FROM wine_samples
WHERE isfinite(alcohol) AND isfinite(volatile_acidity) AND isfinite(sulphates) AND isfinite(density)
"""
_MIXED_LOG_ODDS = " + ".join(
    f"CASE WHEN chosen & {1 << bit} > 0 THEN own.terms[{bit + 1}] ELSE other[{bit + 1}] END"
    for bit in range(4)
)

WINE_SCORECARD_SCORES = f"""
SELECT sample_id, 1 / (1 + exp(-list_sum(terms))) AS prediction FROM ({_SCORECARD_TERMS})
"""

WINE_SHAPLEY_VALUES = f"""
WITH used AS ({_SCORECARD_TERMS}),
background AS (SELECT terms FROM used ORDER BY md5(sample_id::VARCHAR) LIMIT 100),
means AS (
    SELECT sample_id, chosen,
           least(greatest(avg(1 / (1 + exp(-({_MIXED_LOG_ODDS})))), 1e-9), 1 - 1e-9) AS p
    FROM (SELECT *, unnest((SELECT list(terms) FROM background)) AS other
          FROM (SELECT *, unnest(range(16)) AS chosen FROM used)) AS own
    GROUP BY sample_id, chosen
), worths AS (SELECT sample_id, chosen, ln(p / (1 - p)) AS worth FROM means)
SELECT small.sample_id, ['alcohol', 'volatile_acidity', 'sulphates', 'density'][i + 1] AS feature,
       sum([1 / 4, 1 / 12, 1 / 12, 1 / 4][bit_count(small.chosen) + 1]
           * (large.worth - small.worth)) AS shapley_value,
       max(small.worth) FILTER (small.chosen = 0) AS base_value
FROM (SELECT *, unnest(range(4)) AS i FROM worths) AS small
JOIN worths AS large
  ON large.sample_id = small.sample_id AND large.chosen = small.chosen + (1 << i)
WHERE small.chosen & (1 << i) = 0
GROUP BY small.sample_id, i
"""

WINE_SHAPLEY_SUMMARY = f"""
SELECT feature, avg(abs(shapley_value)) AS mean_abs_value, min(shapley_value) AS min_value,
       max(shapley_value) AS max_value
FROM ({WINE_SHAPLEY_VALUES}) GROUP BY feature
"""

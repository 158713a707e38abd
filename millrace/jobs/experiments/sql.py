"""DuckDB reference queries for the run, registry and prediction jobs."""

from millrace.jobs.sql_parts import parse_decimal_sql


def _runs_with_metric_cte(metric: str) -> str:
    return f"""
    runs AS (
        SELECT * FROM tracking_runs LEFT JOIN (
            SELECT run_id, m.metric_value AS score
            FROM (SELECT run_id, unnest(metrics) AS m FROM tracking_runs)
            WHERE m.metric_name = '{metric}' AND isfinite(m.metric_value)
            QUALIFY 1 = row_number() OVER (PARTITION BY run_id ORDER BY m.step DESC NULLS LAST,
                                           m.logged_at DESC NULLS LAST, m.metric_value DESC)
        ) USING (run_id)
    )"""


def _param_sql(name: str) -> str:
    return f"[p.param_value FOR p IN params IF p.param_name = '{name}'][1] AS {name}"


_BEST_RUN_ORDER = "score DESC, start_time DESC, run_id"
_VERSION = "CASE WHEN regexp_full_match(model_version, '[0-9]{1,9}') THEN model_version::INT END"
_VERSIONS_CTE = f"""
versions AS (
    SELECT * FROM (SELECT *, {_VERSION} AS version FROM registry_events) WHERE version IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY model_name, version ORDER BY changed_at DESC, event_id DESC)
), serving AS (
    SELECT * FROM versions WHERE lower(stage) = 'production'
    QUALIFY version = max(version) OVER (PARTITION BY model_name)
)"""

RUNS_LATEST_BY_NAME = f"""
WITH {_runs_with_metric_cte("auc")}
SELECT experiment_id, run_id, start_time, status,
       count(*) OVER (PARTITION BY experiment_id) AS matching_runs, score AS auc
FROM runs WHERE run_name = 'untuned_random_forest'
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id) = 1
"""

RUNS_TOP_BY_AUC = f"""
WITH {_runs_with_metric_cte("test_auc")}
SELECT experiment_id,
       row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_RUN_ORDER})::INTEGER AS run_rank,
       run_id, start_time, score AS test_auc,
       {_param_sql("n_estimators")}, {_param_sql("max_depth")}, {_param_sql("learning_rate")}
FROM runs WHERE score IS NOT NULL QUALIFY run_rank <= 10
"""

RUNS_SWEEP_COMPARISON = f"""
WITH {_runs_with_metric_cte("auc")}, settings AS (
    SELECT *, p.param_name AS param_name, {parse_decimal_sql("p.param_value")} AS x
    FROM (SELECT *, unnest(params) AS p, generate_subscripts(params, 1) AS i FROM runs)
    WHERE parent_run_id IS NOT NULL AND score IS NOT NULL AND p.param_name IS NOT NULL
    QUALIFY i = min(i) OVER (PARTITION BY run_id, p.param_name)
)
SELECT parent_run_id, param_name, count(*) AS trial_count, max(score) AS best_auc,
       first(x ORDER BY {_BEST_RUN_ORDER}) AS best_value,
       CASE WHEN count(*) >= 3 AND min(x) < max(x) AND min(score) < max(score)
            THEN round(corr(x, score), 9) END AS correlation
FROM settings WHERE x IS NOT NULL GROUP BY parent_run_id, param_name
"""

RUNS_LEARNING_CURVES = """
SELECT run_id, step, metric_value AS loss
FROM (SELECT run_id, unnest(metrics, recursive := true) FROM tracking_runs)
WHERE metric_name = 'loss' AND isfinite(metric_value) AND step IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY run_id, step ORDER BY logged_at DESC NULLS LAST, metric_value DESC) = 1
"""

REGISTRY_LATEST_VERSION = f"""
SELECT model_name, greatest(max({_VERSION}), 1) AS latest_version,
       count(DISTINCT {_VERSION}) AS version_count
FROM registry_events GROUP BY model_name
"""

REGISTRY_VERSION_STAGES = f"""
WITH {_VERSIONS_CTE}
SELECT model_name, version AS model_version, stage, run_id, changed_at FROM versions
"""

REGISTRY_PRODUCTION_MODELS = f"""
WITH {_VERSIONS_CTE}
SELECT counts.*, version AS production_version, run_id, changed_at AS promoted_at, experiment_id,
       status AS run_status
FROM (SELECT model_name, count(*) FILTER (lower(stage) = 'production') AS production_count,
             count(*) FILTER (lower(stage) = 'staging') AS staging_count,
             count(*) FILTER (lower(stage) = 'archived') AS archived_count
      FROM versions GROUP BY model_name) AS counts
LEFT JOIN serving USING (model_name) LEFT JOIN tracking_runs USING (run_id)
"""

REGISTRY_PROMOTE_BEST = f"""
WITH {_VERSIONS_CTE}, {_runs_with_metric_cte("auc")}, challengers AS (
    SELECT * FROM runs WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY {_BEST_RUN_ORDER}) = 1
), beaten AS (
    SELECT model_name, version, runs.run_id, runs.score, challengers.run_id AS new_run,
           challengers.score AS new_score
    FROM serving JOIN runs USING (run_id) JOIN challengers USING (experiment_id)
    WHERE runs.score IS NULL OR runs.score < challengers.score
)
SELECT model_name, 'Archived' AS stage, version AS model_version, run_id, score AS auc FROM beaten
UNION ALL
SELECT model_name, 'Production',
       (SELECT max(version) + 1 FROM versions WHERE model_name = beaten.model_name),
       new_run, new_score
FROM beaten
"""

_EVALUATION_KEYS = "model_name, model_version, split_name"
_BINARY_PREDICTIONS = (
    "prediction_log WHERE task = 'binary' AND actual IN (0, 1) AND isfinite(prediction)"
)
_CLASSIFIED_CTE = f"""
classified AS (
    SELECT {_EVALUATION_KEYS}, try_cast(actual AS INTEGER) AS actual_class,
           list_position(class_probs, list_max(class_probs)) - 1 AS predicted_class, class_probs
    FROM prediction_log
    WHERE task IN ('binary', 'multiclass') AND actual = floor(actual)
      AND actual >= 0 AND actual < len(class_probs)
      AND len([p FOR p IN class_probs IF isfinite(p)]) = len(class_probs)
)"""

PREDICTION_ROC_AUC = f"""
SELECT * EXCLUDE (rank_sum),
       (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT {_EVALUATION_KEYS}, count(*) FILTER (actual = 1) AS positives,
           count(*) FILTER (actual = 0) AS negatives, sum(mid_rank * actual) AS rank_sum
    FROM (SELECT *, rank() OVER (PARTITION BY {_EVALUATION_KEYS} ORDER BY prediction)
                    + (count(*) OVER (PARTITION BY {_EVALUATION_KEYS}, prediction) - 1) / 2 AS mid_rank
          FROM {_BINARY_PREDICTIONS})
    GROUP BY ALL
)
"""

PREDICTION_ROC_CURVE = f"""
SELECT *, true_positives / nullif(max(true_positives) OVER whole, 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER whole, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS "precision"
FROM (SELECT DISTINCT {_EVALUATION_KEYS}, prediction AS threshold,
             count(*) FILTER (actual = 1) OVER above AS true_positives,
             count(*) FILTER (actual = 0) OVER above AS false_positives
      FROM {_BINARY_PREDICTIONS}
      WINDOW above AS (PARTITION BY {_EVALUATION_KEYS} ORDER BY prediction DESC))
WINDOW whole AS (PARTITION BY {_EVALUATION_KEYS})
"""

PREDICTION_CONFUSION_MATRIX = f"""
WITH {_CLASSIFIED_CTE}
SELECT {_EVALUATION_KEYS}, actual_class, predicted_class, count(*) AS example_count
FROM classified GROUP BY ALL
"""

PREDICTION_CLASS_METRICS = f"""
WITH {_CLASSIFIED_CTE}, classes AS (
    SELECT *, coalesce(hits / guesses, 0) AS p, hits / n AS r
    FROM (SELECT {_EVALUATION_KEYS}, actual_class AS class, count(*) AS n,
                 count(*) FILTER (actual_class = predicted_class) AS hits,
                 sum(-ln(greatest(class_probs[actual_class + 1], 1e-15))) AS loss
          FROM classified GROUP BY ALL)
    LEFT JOIN (SELECT {_EVALUATION_KEYS}, predicted_class AS class, count(*) AS guesses
               FROM classified GROUP BY ALL) USING ({_EVALUATION_KEYS}, class)
)
SELECT {_EVALUATION_KEYS}, sum(n)::BIGINT AS example_count, sum(hits) / sum(n) AS accuracy,
       sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall,
       sum(CASE WHEN hits > 0 THEN n * 2 * p * r / (p + r) ELSE 0 END) / sum(n) AS weighted_f1,
       sum(loss) / sum(n) AS log_loss
FROM classes GROUP BY ALL
"""

PREDICTION_REGRESSION_ERROR = f"""
SELECT {_EVALUATION_KEYS}, count(miss) AS example_count, count(*) - count(miss) AS skipped_count,
       avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse
FROM (SELECT *, CASE WHEN isfinite(actual) AND isfinite(prediction) THEN actual - prediction END
                AS miss
      FROM prediction_log WHERE task = 'regression')
GROUP BY ALL
"""

PREDICTION_VERSION_COMPARISON = """
WITH answers AS (
    SELECT model_name, model_version, example_id,
           first(prediction ORDER BY scored_at DESC, prediction DESC) AS answer
    FROM prediction_log WHERE isfinite(prediction) GROUP BY ALL
), pairs AS (
    SELECT model_name, model_version AS new_version,
           lag(model_version) OVER (PARTITION BY model_name ORDER BY model_version) AS old_version
    FROM (SELECT DISTINCT model_name, model_version FROM answers) QUALIFY old_version IS NOT NULL
), sides AS (
    SELECT model_name, new_version, old_version, example_id,
           max(answer) FILTER (model_version = old_version) AS earlier,
           max(answer) FILTER (model_version = new_version) AS later
    FROM pairs JOIN answers USING (model_name)
    WHERE model_version IN (new_version, old_version)
    GROUP BY model_name, new_version, old_version, example_id
)
SELECT model_name, new_version, old_version, count(later - earlier) AS shared_examples,
       count(*) FILTER (later IS NULL) AS only_old, count(*) FILTER (earlier IS NULL) AS only_new,
       count(*) FILTER (later <> earlier) AS differing_examples,
       max(abs(later - earlier)) AS max_abs_difference
FROM sides GROUP BY ALL
"""

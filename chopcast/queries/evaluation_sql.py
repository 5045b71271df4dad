"""DuckDB reference SQL for the queries on tuning runs and archived models."""

from chopcast.queries.shared_sql import (
    PAYLOAD_JSON,
    IS_NUMERIC_TYPE,
    finite_or_null,
    round_half_even,
)
from chopcast.schemas import MEAN_METRICS, METRICS, PARAMETERS


def metrics_sql(scores: str, keys: str) -> str:
    """Build SQL for all evaluation metrics per group. ROC AUC uses pairwise comparison."""
    return f"""(
        WITH usable AS MATERIALIZED (
            SELECT * FROM {scores} WHERE target IN (0, 1) AND isfinite(probability)
        ), counts AS (
            SELECT {keys},
                   count(*) FILTER (probability > 0.5 AND target = 1) AS tp,
                   count(*) FILTER (probability > 0.5 AND target = 0) AS fp,
                   count(*) FILTER (probability <= 0.5 AND target = 1) AS fn,
                   count(*) FILTER (probability <= 0.5 AND target = 0) AS tn
            FROM usable GROUP BY {keys}
        ), areas AS (
            SELECT {keys}, avg((sign(a.probability - b.probability) + 1) / 2) AS roc_auc
            FROM usable a JOIN usable b USING ({keys})
            WHERE a.target = 1 AND b.target = 0 GROUP BY {keys}
        )
        SELECT {keys}, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
               coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
               coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               tp + fn AS positives, fp + tn AS negatives, roc_auc
        FROM counts LEFT JOIN areas USING ({keys})
    )"""


_FOLD_METRICS = metrics_sql("fold_scores", "trial_id, fold")
_MEAN_METRIC_COLUMNS = ", ".join(
    f'avg("{metric}") AS mean_{metric}' for metric in METRICS
)

CONFUSION_METRICS = (
    f"SELECT * EXCLUDE (positives, negatives, roc_auc) FROM {_FOLD_METRICS}"
)
FOLD_AREAS = (
    f"SELECT trial_id, fold, positives, negatives, roc_auc FROM {_FOLD_METRICS}"
)
TRIAL_MEANS = f"SELECT trial_id, count(*) AS n_folds, {_MEAN_METRIC_COLUMNS} FROM {_FOLD_METRICS} GROUP BY 1"

BEST_TRIALS = f"""
    SELECT run_id, trial_id, count(*) OVER (PARTITION BY run_id) AS n_trials, mean_f1,
           {", ".join(PARAMETERS)}
    FROM tuning_trials JOIN ({TRIAL_MEANS}) USING (trial_id)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(mean_f1, 10) DESC, trial_id) = 1
"""

MEAN_IMPORTANCES = f"""
    SELECT run_id, feature, mean AS importance, row_number() OVER (
        PARTITION BY run_id ORDER BY round(mean, 12) DESC, place, feature
    ) AS rank
    FROM (
        SELECT run_id, feature, min(feature_index) AS place,
               coalesce(sum({finite_or_null("importance")}), 0) / n_folds AS mean
        FROM (SELECT DISTINCT * FROM fold_importances)
        JOIN (
            SELECT run_id, count(DISTINCT fold) AS n_folds FROM fold_importances GROUP BY 1
        ) USING (run_id)
        GROUP BY run_id, feature, n_folds
    )
"""

SELECTED_FEATURES = f"""
    WITH judged AS (
        SELECT *, importance > avg(importance) OVER (PARTITION BY run_id) + 1e-12 AS above
        FROM ({MEAN_IMPORTANCES})
    )
    SELECT * EXCLUDE (above), NOT bool_or(above) OVER (PARTITION BY run_id) AS fallback
    FROM judged QUALIFY if(fallback, rank <= 5, above)
"""

_ARTIFACT_ENTRIES = f"""(
    SELECT model_id, file_name, entry.key AS name, entry.id AS place,
           CASE WHEN entry.type {IS_NUMERIC_TYPE} THEN {finite_or_null("try_cast(entry.value AS DOUBLE)")} END
           AS number
    FROM (SELECT *, {PAYLOAD_JSON} AS document FROM model_files), json_each(document) AS entry
    WHERE json_type(document) = 'OBJECT'
)"""

_IMPORTANCE_PCT = (
    "100 * importance / nullif(sum(importance) OVER (PARTITION BY model_id), 0)"
)
IMPORTANCE_SHARES = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (model ORDER BY number DESC, place) AS standing
        FROM {_ARTIFACT_ENTRIES} WHERE file_name = 'feature_importance.json'
        WINDOW model AS (PARTITION BY model_id)
        QUALIFY count(*) OVER model = count(number) OVER model
            AND count(*) OVER model = count(DISTINCT name) OVER model
    ), slices AS (
        SELECT model_id, least(standing, 8)::INT AS rank,
               if(standing < 8, name, 'Other Features') AS label, sum(number) AS importance
        FROM ordered GROUP BY 1, 2, 3
    )
    SELECT * EXCLUDE (share), {round_half_even("share", 1)} AS share_pct
    FROM (SELECT *, {_IMPORTANCE_PCT} AS share FROM slices)
"""

_MODEL_VALUE_COLUMNS = ", ".join(
    f"last(number ORDER BY place) FILTER (file_name = '{file_name}' AND name = '{name}') AS {name}"
    for file_name, names in (
        ("tuned_metrics.json", MEAN_METRICS),
        ("best_params.json", PARAMETERS),
    )
    for name in names
)
MODEL_COMPARISON = f"""
    SELECT *, CASE WHEN mean_f1 IS NOT NULL THEN rank() OVER (ORDER BY mean_f1 DESC NULLS LAST) END
              AS f1_rank
    FROM (
        SELECT model_id, {_MODEL_VALUE_COLUMNS}
        FROM (SELECT DISTINCT model_id FROM model_files) LEFT JOIN {_ARTIFACT_ENTRIES} USING (model_id)
        GROUP BY 1
    )
"""


def _artifact_rows(artifact_type: str, columns: tuple[str, ...]) -> str:
    return f"""
        SELECT run_id, '{artifact_type}' AS artifact, unnest({list(columns)}) AS name,
               unnest([{", ".join(columns)}]::DOUBLE[]) AS value
        FROM best
    """


TRAINING_ARTIFACTS = f"""
    WITH best AS MATERIALIZED (
        SELECT * FROM (SELECT * EXCLUDE (mean_f1) FROM ({BEST_TRIALS}))
        JOIN ({TRIAL_MEANS}) USING (trial_id)
    )
    SELECT run_id, artifact, name, {finite_or_null("value")} AS value FROM (
        {_artifact_rows("params", PARAMETERS)}
        UNION ALL {_artifact_rows("metrics", MEAN_METRICS)}
        UNION ALL SELECT run_id, 'importances', feature, importance
        FROM ({MEAN_IMPORTANCES}) SEMI JOIN best USING (run_id)
    )
"""

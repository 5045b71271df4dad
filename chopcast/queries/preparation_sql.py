"""DuckDB reference SQL for the feature preparation queries."""

from chopcast.queries.shared_sql import (
    UNPIVOTED_FEATURES,
    HOLDOUT_START,
    round_half_even,
)

# The "training" CTE has one row per training row and non-sparse feature.
_SCREENING_CTES = f"""
    WITH cells AS MATERIALIZED {UNPIVOTED_FEATURES},
    dense AS (SELECT feature FROM cells GROUP BY 1 HAVING 2 * count(value) >= count(*)),
    training AS MATERIALIZED (
        SELECT * FROM cells JOIN dense USING (feature) WHERE target IN (0, 1)
        QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY coin, date)
    ),
    examples AS (SELECT DISTINCT coin, date, target FROM training)
"""


def _scaler(condition: str = "true") -> str:
    return f"""(
        SELECT feature, (row_number() OVER (ORDER BY min(place)) - 1)::INT AS feature_index,
               avg(value) AS mean, stddev_pop(value) AS scale, count(*) AS n_rows
        FROM training WHERE {condition} GROUP BY 1 HAVING count(DISTINCT value + 0) > 1
    )"""


def _folds(order_by: str) -> str:
    return f"""(
        WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY {order_by}) - 1 AS step FROM examples),
        layout AS (
            SELECT max(step) + 1 AS n, if(n < 50, 3, 5) AS k,
                   if(n < 50, greatest(1, least(10, n // 4)), greatest(14, least(30, n // 6))) AS t
            FROM numbered
        ), blocks AS (
            SELECT fold::INT AS fold, if(k * t >= n, n // (k + 1), t) AS size,
                   n - (k - fold) * size AS start
            FROM (SELECT *, unnest(range(k)) AS fold FROM layout)
        )
        SELECT fold, coin, date, step AS position, if(step < start, 'train', 'test') AS role
        FROM numbered JOIN blocks ON step < start + size
    )"""


FEATURE_VERDICTS = f"""{_SCREENING_CTES}
    SELECT feature, count(*) - count(value) AS n_missing, n_missing / count(*) AS missing_share,
           CASE WHEN count(value) = 0 THEN 'empty'
                WHEN 2 * count(value) < count(*) THEN 'sparse'
                WHEN feature IN (SELECT feature FROM {_scaler()}) THEN 'kept'
                ELSE 'constant' END AS status
    FROM cells GROUP BY 1
"""

TRAINING_ROWS = f"""{_SCREENING_CTES}
    SELECT coin, date, list(value ORDER BY place) AS features, target
    FROM training JOIN {_scaler()} USING (feature) GROUP BY coin, date, target
"""

CLASS_DISTRIBUTION = (
    f"{_SCREENING_CTES} SELECT target, count(*) AS n_rows FROM examples GROUP BY 1"
)

CLASS_WEIGHTS = f"""{_SCREENING_CTES}
    SELECT *, list_sort(list_distinct(
        [1, {round_half_even("0.75 * ratio", 2)}, {round_half_even("ratio", 2)}]
    )) AS candidate_weights
    FROM (
        SELECT count(*) FILTER (target = 0) AS negatives, count(*) FILTER (target = 1) AS positives,
               if(positives = 0, 1, least(negatives / positives, 4)) AS ratio
        FROM examples
    )
"""

SCALER = f"{_SCREENING_CTES} SELECT * FROM {_scaler()}"

SCALED_ROWS = f"""{_SCREENING_CTES}
    SELECT coin, date, date < {HOLDOUT_START} AS fitted,
           list((value - mean) / scale ORDER BY place) AS scaled
    FROM training JOIN {_scaler(f"date < {HOLDOUT_START}")} USING (feature) GROUP BY 1, 2
"""

SCORING_MATRIX = f"""{_SCREENING_CTES}
    SELECT coin, feature, date, coalesce(cells.value, 0) AS value,
           (coalesce(cells.value, 0) - mean) / scale AS scaled
    FROM cells JOIN {_scaler()} USING (feature)
    QUALIFY date = max(date) OVER (PARTITION BY coin)
"""

DATE_FOLDS = f"{_SCREENING_CTES} SELECT * EXCLUDE (position) FROM {_folds('date')}"
POSITION_FOLDS = f"{_SCREENING_CTES} SELECT * FROM {_folds('coin, date')}"

FILLED_SCORING_INPUTS = f"""{_SCREENING_CTES},
    ranges AS (
        SELECT feature, 0 NOT BETWEEN min(value) AND max(value) AS never_zero
        FROM training JOIN {_scaler()} USING (feature) GROUP BY 1
    ),
    newest AS (SELECT * FROM cells QUALIFY date = max(date) OVER (PARTITION BY coin))
    SELECT coin, date, (count(*) - count(value))::INT AS n_filled,
           coalesce(list(feature ORDER BY place) FILTER (value IS NULL), []) AS filled_features,
           coalesce(list(feature ORDER BY place) FILTER (value IS NULL AND never_zero), [])
               AS unseen_features
    FROM newest JOIN ranges USING (feature) GROUP BY 1, 2
"""

FEATURE_DRIFT = f"""{_SCREENING_CTES},
    sides AS (
        SELECT fold, feature, value, if(role = 'train', value, NULL) AS train,
               if(role = 'test', value, NULL) AS test
        FROM training JOIN {_scaler()} USING (feature) JOIN {_folds("date")} USING (coin, date)
    ),
    shares AS (
        SELECT *, test < min(train) OVER whole OR test > max(train) OVER whole AS outside,
               count(train) OVER below / count(train) OVER whole
               - count(test) OVER below / count(test) OVER whole AS gap
        FROM sides
        WINDOW whole AS (PARTITION BY fold, feature),
               below AS (PARTITION BY fold, feature ORDER BY value)
    )
    SELECT fold, feature, count(train) AS n_train, count(test) AS n_test,
           max(abs(gap)) AS ks_distance,
           if(min(train) < max(train), (avg(test) - avg(train)) / stddev_pop(train), NULL)
               AS mean_shift,
           count(*) FILTER (outside) AS n_outside
    FROM shares GROUP BY 1, 2
"""

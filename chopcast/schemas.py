"""Column names and declared schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from chopcast.errors import InvalidInputError

PRICES = ("open", "high", "low", "close")

# The model's inputs, in the column order of the feature table.
FEATURES = (
    "return_pct",
    "ret_std_3d",
    "ma_5d",
    "ma_10d",
    "rsi_14d",
    "volatility_1d",
    "volatility_3d",
    "volatility_7d",
    "bb_width",
    "bb_pos",
    "mom_5d",
    "mom_10d",
    "macd",
    "macd_signal",
    "macd_diff",
    "realized_vol_5d",
    "realized_vol_10d",
    "realized_vol_30d",
    "ewm_vol_5d",
    "ewm_vol_10d",
    "ewm_vol_30d",
    "vol_of_vol_10d",
    "parkinson_vol",
)
LABEL = "target"
SCORE = "prob_volatility_next_day"

# The tuned parameters of the boosted trees, and the measures of a model's quality.
PARAMETERS = (
    "n_estimators",
    "max_depth",
    "learning_rate",
    "min_child_weight",
    "gamma",
    "subsample",
    "colsample_bytree",
    "scale_pos_weight",
)
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
MEAN_METRICS = tuple(f"mean_{metric}" for metric in METRICS)

FEATURE_TABLE_TYPES = {
    "coin": "string",
    "date": "date",
    **dict.fromkeys(FEATURES, "double"),
    LABEL: "bigint",
}

PRICE_FIELDS = ", ".join(f"{price} double" for price in PRICES)
CANDLE_SCHEMA = (
    f"coin string, timestamp_ms bigint, seq bigint, {PRICE_FIELDS}, load_date date"
)
FEATURE_SCHEMA = ", ".join(
    f"{name} {kind}" for name, kind in FEATURE_TABLE_TYPES.items()
)
SCORE_SCHEMA = f"coin string, scored_at timestamp_ntz, date date, {SCORE} double"
FILE_SCHEMA = "file_name string, payload string"


def require_columns(df: DataFrame, columns: Iterable[str], what: str) -> None:
    """Fail, naming them, if ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    absent = [column for column in columns if column not in present]
    if absent:
        raise InvalidInputError(
            f"Required columns are absent from {what}: {', '.join(absent)}"
        )


def quoted(column: str) -> str:
    """The column's name as it must be written in SQL."""
    return "`" + column.replace("`", "``") + "`"

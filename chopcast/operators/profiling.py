"""Single-pass profiling of a conformed feature table using fixed-size sketches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.operators.features import drop_warmup, numeric_features
from chopcast.operators.quantiles import SKETCH_ACCURACY

# With 2^14 registers, HyperLogLog has a standard error of about 0.8%.
_REGISTER_BITS = 14


def aggregate_per_feature(
    df: DataFrame, build_aggregates: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Compute the named aggregates for all features in one pass, returning one row per feature."""

    def build_profile(name: str) -> Column:
        fields = [
            value.alias(field) for field, value in build_aggregates(F.col(name)).items()
        ]
        return F.struct(F.lit(name).alias("feature"), *fields)

    profiles = F.array(*map(build_profile, numeric_features(df)))
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def median_profile(df: DataFrame) -> DataFrame:
    """Compute each feature's approximate median, excluding warm-up rows."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "n_values": F.count(value),
            "n_missing": F.count("*") - F.count(value),
            "median": F.percentile_approx(value, 0.5, SKETCH_ACCURACY),
        }

    return aggregate_per_feature(drop_warmup(df), build_aggregates)


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Compute each feature's approximate distinct count and an exact ``is_constant`` flag."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        # HLL sketches do not accept doubles, so hash them. Adding zero normalizes -0.0 to 0.0.
        value_hash = F.when(value.isNotNull(), F.xxhash64(value + 0.0))
        return {
            "n_values": F.count(value),
            "is_constant": F.min(value).eqNullSafe(F.max(value)),
            "n_distinct": F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, _REGISTER_BITS)
            ),
        }

    return aggregate_per_feature(df, build_aggregates)

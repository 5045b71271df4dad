"""Helpers for reading, streaming, staging and overwriting Parquet tables."""

import gc
import logging
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chopcast.session import new_scratch_dir
from chopcast.sources import files

log = logging.getLogger(__name__)

# By default, a file stream ignores files more than a week older than the newest it has seen.
STREAM_OPTIONS = {"maxFileAge": "365000d"}

_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "table")
    return spark.read.parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with an explicit schema."""
    files.require_path(spark, path, "table")
    if files.is_file(spark, path):
        # The file stream source only accepts a single file if its path is a glob pattern.
        parent, separator, name = path.rpartition("/")
        path = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(schema)
        .options(**STREAM_OPTIONS | options)
        .parquet(path)
    )


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def stage_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared scratch storage, so later scans can prune columns."""
    return overwrite_table(df, new_scratch_dir(df.sparkSession))


def stage_and_release(df: DataFrame) -> DataFrame:
    """Run ``stage_table`` with zstd compression, then release its shuffle files."""
    conf = df.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _LOW_DISK_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        staged_df = stage_table(df)
    # Spark retains upstream shuffle files until their query plans are garbage collected.
    gc.collect()
    df.sparkSession._jvm.System.gc()
    return staged_df


def stage_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Stage the DataFrames one at a time to limit peak shuffle disk usage, and union them."""
    return reduce(DataFrame.unionByName, map(stage_and_release, dfs))


def quarantine_inputs(df: DataFrame, path: str, description: str) -> DataFrame:
    """Write the list of skipped inputs to ``path`` and log their count, if there are any."""
    quarantined_df = overwrite_table(df, path)
    if count := quarantined_df.count():
        log.warning("%s: %d, listed in %s", description, count, path)
    return quarantined_df

"""Spark session setup and the shared directory for checkpoints and intermediate results."""

import uuid
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chopcast.errors import ConfigurationError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# This path has no URI scheme, so it resolves against Spark's default file system.
DEFAULT_CHECKPOINT_DIR = "/tmp/checkpoints"

_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Without this, streaming jobs would accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature plan alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "chopcast",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_SPARK_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Where the setting is absent, the folder lies on Spark's default file system. That is an error
    if executors run on other machines and this file system is the local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or _default_checkpoint_root(spark)
        )
    return sc.getCheckpointDir()


def _default_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    default_fs = sc._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:") and not sc.master.startswith("local"):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder on shared storage"
        )
    return DEFAULT_CHECKPOINT_DIR


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_dir(spark)}/work-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores for expensive processing, if it has few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )

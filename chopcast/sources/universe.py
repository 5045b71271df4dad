"""Reader for the coin universe, the list of coins to track."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.sources import files
from chopcast.sources.tables import read_table


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Read ``list_position`` and ``coin`` from a table or ``.txt`` file (one coin per line)."""
    if not path.endswith(".txt"):
        return read_table(spark, path)
    files.require_path(spark, path, "list of coins")
    lines = F.posexplode(F.split("value", r"\r?\n")).alias("list_position", "coin")
    coins_df = (
        spark.read.text(path, wholetext=True).select(lines).where(F.col("coin") != "")
    )
    return coins_df.withColumn("list_position", F.col("list_position").cast("bigint"))

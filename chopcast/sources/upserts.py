"""Atomic, restartable upserts into a partitioned, file-based table."""

import json
import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chopcast.operators.joins import lookup_join
from chopcast.operators.ordering import first_per_key
from chopcast.session import materialize, create_small_df
from chopcast.sources import files

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

BUCKET_ROWS_KEY = "spark.chopcast.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Manifest(NamedTuple):
    """The bucket count, plus the active slot and row count lower bound for each partition path."""

    buckets: int
    slots: Mapping[str, int]
    sizes: Mapping[str, int]


@dataclass(frozen=True)
class UpsertTable:
    """A table whose upserts rewrite only the affected partitions, each exactly once.

    Each partition has two slots under ``<path>/data``, and a manifest records the active one. An
    upsert writes to the inactive slots and commits by replacing the manifest. Upserts are therefore
    atomic, and a failure before the commit leaves the table unchanged. Concurrent writers are not
    supported.

    Rows are partitioned by ``partition`` (a low-cardinality column such as a date), by a hash
    bucket of the ``bucket_by`` column, or by both. The bucket count at least doubles whenever
    partitions outgrow ``spark.chopcast.bucketRows``, so small batches stay cheap as the table
    grows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None
    bucket_by: str | None = None
    format: str = "parquet"

    def exists(self) -> bool:
        return files.exists(self.spark, self._manifest_path)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if nothing has been written yet."""
        return self._load(self._manifest().slots)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of ``df`` belong to, pruning all others.

        If ``df`` has only one of the two partitioning columns, pruning uses that column alone.
        """
        buckets, slots, _ = self._manifest()
        partition_cols = self._levels(df, buckets)
        targets = self._count_by_folder(df, buckets)

        def is_target(folder: str) -> bool:
            parts = [
                part
                for part in folder.split("/")
                if part.partition("=")[0] in partition_cols
            ]
            return "/".join(parts) in targets

        return self._load(
            {folder: slot for folder, slot in slots.items() if is_target(folder)}
        )

    def upsert(self, updates: DataFrame, merge_fn: MergeFunction) -> None:
        """Write ``merge_fn(existing, updates)`` to the partitions affected by the updates.

        ``merge_fn`` receives only the existing rows whose ``bucket_by`` value appears in the
        updates, and must not leave any affected partition empty. ``updates`` must be valid to write
        without merging. If the merge is idempotent, the upsert is safe to retry after any failure.
        """
        fields = StructType.fromDDL(self.schema)
        typed_cols = [F.col(field.name).cast(field.dataType) for field in fields]
        updates = materialize(updates.select(*typed_cols))
        buckets, slots, sizes = self._manifest()
        row_counts = self._count_by_folder(updates, buckets)
        replaced = {folder: slots[folder] for folder in row_counts if folder in slots}
        existing = self._load(replaced)
        if self.bucket_by and replaced:
            row_counts |= self._count_by_folder(existing, buckets)

        new_buckets = self._buckets_for({**sizes, **row_counts}, buckets)
        if new_buckets > buckets:
            buckets, replaced, existing, sizes = (
                new_buckets,
                slots,
                self._load(slots),
                {},
            )
            row_counts = self._count_by_folder(
                existing, new_buckets
            ) | self._count_by_folder(updates, new_buckets)

        new_slots = {folder: 1 - slots.get(folder, 1) for folder in row_counts}
        affected, unchanged = (
            self._divide(existing, updates) if replaced else (None, existing)
        )
        self._write(
            merge_fn(affected, updates) if replaced else updates,
            unchanged,
            buckets,
            new_slots,
        )
        retained_slots = {
            folder: slot for folder, slot in slots.items() if folder not in replaced
        }
        manifest = _Manifest(
            buckets, retained_slots | new_slots, {**sizes, **row_counts}
        )
        files.write_text(
            self.spark, self._manifest_path, json.dumps(manifest._asdict())
        )

    def replace_keys(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates``, replacing all existing rows with matching keys."""

        def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
            unmatched = lookup_join(
                existing, new.select(*keys).distinct(), keys, "left_anti"
            )
            return unmatched.unionByName(new)

        self.upsert(updates, merge)

    def keep_first(
        self, updates: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
    ) -> None:
        """Upsert, keeping the first row per key according to ``order_by``. Updates win ties."""

        def merge(existing: DataFrame, new: DataFrame) -> DataFrame:
            combined = new.withColumn("_age", F.lit(0)).unionByName(
                existing.withColumn("_age", F.lit(1))
            )
            return first_per_key(combined, keys, [*order_by, "_age"])

        self.upsert(updates, merge)

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _manifest_path(self) -> str:
        return f"{self.path}/manifest.json"

    def _manifest(self) -> _Manifest:
        if not self.exists():
            return _Manifest(1, {}, {})
        return _Manifest(**json.loads(files.read_text(self.spark, self._manifest_path)))

    def _levels(self, df: DataFrame, buckets: int) -> dict[str, Column]:
        """Return the partition column expressions that can be derived from ``df``, by name."""
        partition_cols = {}
        if self.partition in df.columns:
            partition_cols[self.partition] = F.col(self.partition)
        if self.bucket_by in df.columns:
            partition_cols["bucket"] = F.pmod(F.xxhash64(self.bucket_by), buckets)
        return partition_cols

    def _folder(self, df: DataFrame, buckets: int) -> Column:
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.coalesce(value.cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name, value in self._levels(df, buckets).items()
        ]
        return F.concat_ws("/", *segments)

    def _count_by_folder(self, df: DataFrame, buckets: int) -> Counter[str]:
        return Counter(dict(df.groupBy(self._folder(df, buckets)).count().collect()))

    def _load(self, slots: Mapping[str, int]) -> DataFrame:
        if not slots:
            return create_small_df(self.spark, [], self.schema)
        paths = [f"{self._data}/{folder}/slot={slot}" for folder, slot in slots.items()]
        df = self.spark.read.load(paths, self.format, self.schema, basePath=self._data)
        return df.select(*self._columns)

    def _buckets_for(self, sizes: Mapping[str, int], buckets: int) -> int:
        """Return the smallest multiple of ``buckets`` keeping mean partition size within limit."""
        if not (self.bucket_by and sizes):
            return buckets
        max_rows = int(self.spark.conf.get(BUCKET_ROWS_KEY, str(DEFAULT_BUCKET_ROWS)))
        partition_values = {folder.rpartition("/")[0] for folder in sizes}
        return buckets * math.ceil(
            sum(sizes.values()) / (max_rows * len(partition_values) * buckets)
        )

    def _divide(
        self, existing: DataFrame, updates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split existing rows into those the updates may affect and the rest of their buckets."""
        if not self.bucket_by:
            return existing, existing.limit(0)
        join_key = F.struct(self.bucket_by).alias("_key")
        updated_keys = (
            updates.select(join_key).distinct().withColumn("_updated", F.lit(True))
        )
        flagged = lookup_join(
            existing.select("*", join_key), updated_keys, ["_key"], "left"
        )
        return flagged.where("_updated").select(*self._columns), flagged.where(
            "_updated IS NULL"
        )

    def _write(
        self,
        merged: DataFrame,
        unchanged: DataFrame,
        buckets: int,
        slots: Mapping[str, int],
    ) -> None:
        """Write rows to the given slots, rebalancing the merged rows to avoid small files.

        Unchanged rows are already clustered by partition, so they are not rebalanced.
        """
        partition_cols = self._levels(merged, buckets)
        second_slot_folders = [folder for folder, slot in slots.items() if slot]
        slot = self._folder(merged, buckets).isin(second_slot_folders).cast("int")

        def with_partition_cols(df: DataFrame) -> DataFrame:
            return df.select(*self._columns).withColumns(
                {**partition_cols, "slot": slot}
            )

        df = (
            with_partition_cols(merged)
            .hint("rebalance", *partition_cols)
            .unionByName(with_partition_cols(unchanged))
        )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.save(self._data, self.format, "overwrite", [*partition_cols, "slot"])

"""Shared helpers for document tables: text sanitization, keys, fold assignment and labels."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chopcast.operators.joins import lookup_join
from chopcast.session import materialize

# Documents with a null ID sort last.
NULL_ID_SENTINEL = 2**63 - 1


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def document_key() -> Column:
    """Build a join and sort key that distinguishes documents with duplicate or null ``doc_id``."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("variant"))


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = temp_column_name()
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def in_fold(fold: int, folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as text, modulo ``folds``, is ``fold``; false if null."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int | None = None
) -> DataFrame:
    """Return the ``text`` and ``label`` of documents whose ``label_col`` in ``labels`` is 0 or 1.

    Rows with a null label or ID are ignored, labels are deduplicated, and documents with
    conflicting labels are dropped. ``max_labels`` caps the label count by deterministic sampling.
    """
    label = F.col(label_col).cast("int")
    consistent_labels = (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .where("label = highest")
        .drop("highest")
    )
    if max_labels is not None:
        consistent_labels = _sample_labels(materialize(consistent_labels), max_labels)
    joined = lookup_join(docs.select("doc_id", "text"), consistent_labels, ["doc_id"])
    return joined.select(sanitized_text().alias("text"), "label")


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    count = labels.count()
    if count <= size:
        return labels
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that the final top-k, which runs in a single task, scales with the sample size.
    return (
        labels.where(sample_key < (2 * size + 100) / count)
        .orderBy(sample_key, "doc_id")
        .limit(size)
    )

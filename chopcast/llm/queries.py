"""Queries that run each operator on the full tables of a data directory with production parameters.

The directory contains ``documents``, ``labels`` and ``pages`` as Parquet. Vocabulary files are read
from the directory in the ``TOKENIZER_DIR`` environment variable. Each classifier excludes one fold
of the documents from training and marks it ``held_out`` for unbiased evaluation.
"""

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.llm import packing, sentence_pieces, warc
from chopcast.llm.documents import in_fold
from chopcast.llm.language import fit_language_model
from chopcast.llm.passages import remove_repeated_passages
from chopcast.llm.quality import QualityModel, fit_quality_model
from chopcast.llm.repetition import apply_repetition_rules
from chopcast.llm.simhash import group_near_duplicates
from chopcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from chopcast.session import new_scratch_dir, ensure_parallelism
from chopcast.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

QUALITY_HOLDOUT = {"fold": 2, "folds": 4}
LANGUAGE_HOLDOUT = {"fold": 1, "folds": 3}
TOXICITY_HOLDOUT = {"fold": 0, "folds": 5}


def vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, f"{data_dir}/documents.parquet"))


def _read_training_labels(
    spark: SparkSession, data_dir: str, holdout: dict[str, int]
) -> DataFrame:
    return read_table(spark, f"{data_dir}/labels.parquet").where(~in_fold(**holdout))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = _read_training_labels(spark, data_dir, QUALITY_HOLDOUT)
    return fit_quality_model(read_documents(spark, data_dir), labels)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = _read_training_labels(spark, data_dir, TOXICITY_HOLDOUT)
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without passages duplicated from earlier documents, and what was removed."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_words", "removed_spans")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the filter."""
    return apply_repetition_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
        "n_maximal_repeats",
        "repeat_spans",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the verified records."""
    archive_dir = new_scratch_dir(spark)
    pages = ensure_parallelism(read_table(spark, f"{data_dir}/pages.parquet"))
    warc.write_archives(pages, archive_dir, datetime.now(UTC))
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
        "error",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_documents(spark, data_dir), vocabulary_path(WORD_VOCABULARY)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its group."""
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    scored = train_quality_model(spark, data_dir).score(read_documents(spark, data_dir))
    held_out = in_fold(**QUALITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and their decoded text."""
    model_path = vocabulary_path(PIECE_VOCABULARY)
    round_tripped = sentence_pieces.round_trip(
        read_documents(spark, data_dir), model_path
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return round_tripped.select("doc_id", "ids", n_tokens, "decoded", "lossless")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and the proportions of all its languages."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(**LANGUAGE_HOLDOUT)
    predictions = fit_language_model(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its per-token log-likelihood under each class."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(**TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )

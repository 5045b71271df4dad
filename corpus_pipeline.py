"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes a SparkSession, the previous stage's output, and the data directory, whose labelled
documents are used to train the classifiers. Each output is written to Parquet and read back to
truncate lineage, so a failure never triggers recomputation of earlier stages.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chopcast.llm import packing, queries
from chopcast.llm.passages import deduplicate_passages
from chopcast.llm.simhash import SimHashConfig, drop_near_duplicates
from chopcast.session import build_session, new_scratch_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    return queries.train_quality_model(spark, sf_dir).keep_good(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are treated as non-toxic."""
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each in its first document, and recompute ``n_chars``.

    A document is dropped if deduplication removes all its words. Null text stays null, with
    ``n_chars`` set to 0.
    """
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("bigint")
    return deduplicate_passages(docs).withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their checksum and packed position."""
    chunks = packing.tokenize_and_chunk(
        docs, queries.vocabulary_path(queries.WORD_VOCABULARY)
    )
    return packing.pack_chunks(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage writes to ``<out_dir>/<stage name>``, which must not already exist. ``out_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or new_scratch_dir(spark)
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.out_dir)


if __name__ == "__main__":
    main()

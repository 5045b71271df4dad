"""Test that each pipeline stage affects its target documents and leaves clean ones unchanged."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chopcast.session import create_small_df
from tests.llm import support
from tests.llm.support import generate_text
from tests.support import assert_rows_equal

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN = range(0, 160)
JUNK = range(200, 230)
TOXIC = range(300, 330)
EMPTY = {400, 401}
COPIES = {500, 501, None}
QUOTING = 600


@pytest.fixture(scope="module")
def texts():
    # The low-quality text and the toxic word are synthetic.
    rng = random.Random(28)
    texts = {n: generate_text(rng, rng.randint(60, 300)) for n in CLEAN}
    texts |= {n: generate_text(rng, 100).replace(" ", "%%% ") for n in JUNK}
    texts |= {n: "grumf ".join(generate_text(rng, 40) for _ in range(4)) for n in TOXIC}
    texts |= {
        400: None,
        401: "",
        500: texts[1],
        501: f"{texts[2].lower()}\n",
        None: texts[3],
    }
    return texts | {
        QUOTING: generate_text(rng, 150) + " ".join(texts[4].split(" ")[:55])
    }


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(n, text, None, "hot", len(text or "")) for n, text in texts.items()]
    docs = support.with_conflicting_columns(
        create_small_df(spark, [*rows, rows[0]], DOCUMENT_SCHEMA)
    )
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in (*CLEAN, *JUNK, *TOXIC)]
    labels_df = create_small_df(spark, labels, "doc_id bigint, quality int, toxic int")
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_output(spark, texts, data_dir, tmp_path):
    chunks_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    remaining_ids = set(texts)
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [{*JUNK, *EMPTY}, TOXIC, COPIES, ()]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/{name}")
        rows = stage_df.collect()
        remaining_ids -= set(dropped_ids)
        assert stage_df.dtypes == input_dtypes
        assert {row.doc_id for row in rows} == remaining_ids

    support.assert_other_columns_preserved(rows)
    assert len(rows) == len(remaining_ids) and all(
        row.n_chars == len(row.text) for row in rows
    )
    (trimmed_row,) = [row for row in rows if row.text != texts[row.doc_id]]
    assert (trimmed_row.doc_id, len(support.split_words(trimmed_row.text))) == (
        QUOTING,
        150,
    )

    completeness_df = chunks_df.groupBy("doc_id").agg(
        F.sum(F.length("ids")) == 4 * F.max("doc_tokens")
    )
    assert_rows_equal(completeness_df, [(doc_id, True) for doc_id in remaining_ids])


def test_each_stage_handles_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(
                spark, create_small_df(spark, [], DOCUMENT_SCHEMA), data_dir
            ).collect()
            == []
        )

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chopcast.errors import InvalidInputError
from chopcast.llm import golay
from chopcast.llm.components import EDGE_SCHEMA, connected_components
from chopcast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    cluster_fingerprints,
)
from chopcast.session import create_small_df
from tests.llm import support
from tests.llm.support import make_docs, split_words
from tests.support import assert_rows_equal

BIT_FLIP_MASKS = np.array(
    [
        sum(1 << bit for bit in bits)
        for n in (1, 2, 3)
        for bits in combinations(range(64), n)
    ],
    np.uint64,
)


def to_signed_int64(value):
    return value - 2**64 * (value >> 63)


def reference_simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - 2, min(len(words), 1)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 3]), 42) for start in starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def group_fingerprints_brute_force(fingerprints):
    groups = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left, right in combinations(groups, 2):
        if ((left ^ right) % 2**64).bit_count() <= 3 and groups[left] is not groups[
            right
        ]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def group_keys_by_fingerprint(keys):
    grouped = {}
    for key, fingerprint in zip(keys.key.tolist(), keys.fingerprint.tolist()):
        grouped.setdefault(fingerprint, set()).add(key)
    return grouped


def test_each_segment_has_one_or_six_nearby_codewords():
    segment_indices, codeword_indices = golay.find_nearby_codewords(
        np.arange(2048, dtype=np.uint64)
    )
    assert np.bincount(np.bincount(segment_indices)).tolist() == [
        0,
        1 + 23 + 253,
        0,
        0,
        0,
        0,
        1771,
    ]
    assert codeword_indices.max() < 4096


@pytest.mark.parametrize(("refinements", "step"), [(0, 1), (2, 97)])
def test_fingerprints_within_hamming_distance_three_share_a_key(refinements, step):
    masks = BIT_FLIP_MASKS[::step]
    originals = np.random.default_rng(11).integers(
        2**64, size=len(masks), dtype=np.uint64
    )
    keys = golay.generate_fuzzy_keys(np.concatenate([originals, originals ^ masks]))
    for _ in range(refinements):
        keys = golay.refine_keys(keys)
    keys_by_fingerprint = group_keys_by_fingerprint(keys)
    pairs = zip(originals.tolist(), (originals ^ masks).tolist())
    assert all(
        keys_by_fingerprint[left] & keys_by_fingerprint[right] for left, right in pairs
    )


def test_clusters_match_brute_force_with_skewed_keys(spark):
    rng = random.Random(12)
    base_fingerprint = rng.getrandbits(64)
    bit_flips = [rng.sample(range(0, 64, 2), rng.randint(1, 6)) for _ in range(400)]
    fingerprints = {
        to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
        for bits in bit_flips
    }
    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    cluster_ids = {
        fingerprint: min(group)
        for fingerprint, group in group_fingerprints_brute_force(fingerprints).items()
    }
    assert len(set(cluster_ids.values())) > 10
    assert_rows_equal(
        cluster_fingerprints(fingerprints_df, SimHashConfig(bucket_rows=30)),
        [
            (fingerprint, cluster_id)
            for fingerprint, cluster_id in cluster_ids.items()
            if fingerprint != cluster_id
        ],
    )


@pytest.mark.usefixtures("scattered")
def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(13).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *[(leaf, 150) for leaf in range(100, 200)],
        (300, 300),
    ]
    components = connected_components(create_small_df(spark, edges, EDGE_SCHEMA))
    assert_rows_equal(
        components, [(n, n // 100 * 100) for n in (*range(1, 60), *range(101, 200))]
    )


@pytest.fixture(scope="module")
def rows():
    """Return near-duplicate chains, case and whitespace variants, and edge-case rows."""
    rng, texts = random.Random(14), []
    for _ in range(3):
        words = support.generate_words(rng, 600, "south")
        for _ in range(12):
            words[rng.randrange(600)] = "edit"
            texts.append(" ".join(words))
    texts += ["two words", "two\nwords ", "ONE", "É", "é"]
    ids = rng.sample(range(-20, 80), len(texts))
    return [
        *zip(ids, texts),
        *support.make_edge_case_rows(-100),
        (None, "two words"),
        (None, "No id at all"),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    groups = group_fingerprints_brute_force(
        {fingerprint for _, fingerprint in doc_fingerprints}
    )
    assert any(len(group) > 3 for group in groups.values())

    def get_min_doc_id(group):
        return min(
            (
                n
                for n, fingerprint in doc_fingerprints
                if fingerprint in group and n is not None
            ),
            default=None,
        )

    return [
        (doc_id, fingerprint, get_min_doc_id(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_near_duplicate_groups_match_brute_force(spark, rows, expected):
    docs = support.with_conflicting_columns(make_docs(spark, rows))
    assert_rows_equal(group_near_duplicates(docs), expected)


def test_deduplication_keeps_one_row_per_group(spark, rows, expected):
    docs = support.with_conflicting_columns(make_docs(spark, rows))
    result = drop_near_duplicates(docs)
    deduplicated_rows = result.collect()
    assert result.columns == docs.columns
    support.assert_other_columns_preserved(deduplicated_rows)
    canonical_docs = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in expected
        if doc_id == canonical_id
    }
    assert_rows_equal(
        [(row.doc_id, reference_simhash(row.text)) for row in deduplicated_rows],
        canonical_docs,
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_docs(spark, [])).collect() == []
    assert drop_near_duplicates(make_docs(spark, [])).collect() == []


def test_rejects_unsupported_max_distance():
    with pytest.raises(InvalidInputError):
        SimHashConfig(max_distance=4)

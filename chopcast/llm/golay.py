"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 3 share a key.

The binary Golay code is perfect: every 23-bit segment is within three bits of exactly one of its
4,096 codewords. Decoding a segment's one-bit neighbours yields either one or six nearby codewords.
Segments that differ in up to two bits share a neighbour, and therefore a codeword.

The fingerprint is split into five blocks, arranged in a ring. Each of ten layouts ignores one
block, builds its segment from the two equidistant blocks on either side, and matches the other two
exactly. With three bit errors, some layout has no errors in its exact-match blocks and at most two
in its segment. A key has 37 or 38 bits, so random collisions stay rare up to about 10**10
fingerprints.
"""

from functools import cache
from itertools import combinations, pairwise, product
from typing import NamedTuple

import numpy as np

from chopcast.llm.arrays import splitmix64

MAX_DISTANCE = 3

SEGMENT_BITS = 23
_CHECK_BITS = 11
_CORRECTED_BITS = 3
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101

_BLOCK_BIT_RANGES = list(pairwise([0, 13, 26, 39, 52, 64]))
_ALL_BITS = 2**64 - 1


class FuzzyKeys(NamedTuple):
    """Keys and their fingerprints. Fingerprints sharing a key differ only in its ``free`` bits."""

    key: np.ndarray
    fingerprint: np.ndarray
    free: np.ndarray


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return the remainder of each segment modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, SEGMENT_BITS)):
        segments = segments ^ (segments >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return segments


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to six XOR masks, possibly identical, that yield nearby codewords."""
    error_patterns = np.array(
        [
            sum(1 << bit for bit in bits)
            for weight in range(_CORRECTED_BITS + 1)
            for bits in combinations(range(SEGMENT_BITS), weight)
        ],
        np.uint64,
    )
    coset_leaders = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    bit_flips = 1 << np.arange(SEGMENT_BITS, dtype=np.uint64)
    corrections = (
        coset_leaders[_compute_syndromes(coset_leaders[:, None] ^ bit_flips)]
        ^ bit_flips
    )
    return np.array([np.resize(np.unique(row), 6) for row in corrections])


def find_nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of segment indices and the 12-bit indices of nearby codewords."""
    indices = (
        segments[:, None] ^ _build_correction_table()[_compute_syndromes(segments)]
    ) >> _CHECK_BITS
    is_distinct = indices != indices[:, :1]
    is_distinct[:, 0] = True
    return np.nonzero(is_distinct)[0], indices[is_distinct]


def generate_fuzzy_keys(fingerprints: np.ndarray) -> FuzzyKeys:
    """Generate keys for unsigned fingerprints in all layouts, averaging 53 per fingerprint."""
    parts = []
    for layout_id, (ignored_block, step) in enumerate(
        product(range(len(_BLOCK_BIT_RANGES)), (1, 2))
    ):
        fuzzy_blocks = [
            _BLOCK_BIT_RANGES[ignored_block - step],
            _BLOCK_BIT_RANGES[(ignored_block + step) % len(_BLOCK_BIT_RANGES)],
        ]
        free_mask = sum(
            2**end - 2**start
            for start, end in [_BLOCK_BIT_RANGES[ignored_block], *fuzzy_blocks]
        )
        segments = np.zeros_like(fingerprints)
        for start, end in fuzzy_blocks:
            segments = (
                segments << end - start | fingerprints >> start & 2 ** (end - start) - 1
            )
        row_indices, codeword_indices = find_nearby_codewords(
            segments & 2**SEGMENT_BITS - 1
        )
        key_fingerprints = fingerprints[row_indices]
        keys = splitmix64(key_fingerprints & _ALL_BITS - free_mask) + (
            codeword_indices << 4 | layout_id
        )
        parts.append(
            (keys, key_fingerprints, np.full_like(key_fingerprints, free_mask))
        )
    return FuzzyKeys(*map(np.concatenate, zip(*parts)))


def refine_keys(keys: FuzzyKeys) -> FuzzyKeys:
    """Replace each key with four more selective keys, preserving all near-duplicate matches.

    The free bits are split round-robin into four bands. By the pigeonhole principle, at least one
    band contains none of the three bit errors.
    """
    parts = []
    for free_mask in np.unique(keys.free).tolist():
        parent_keys, fingerprints, _ = (
            values[keys.free == free_mask] for values in keys
        )
        free_bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
        for band in range(MAX_DISTANCE + 1):
            band_mask = sum(free_bits[band :: MAX_DISTANCE + 1])
            refined_keys = splitmix64(splitmix64(parent_keys) + band) + (
                fingerprints & band_mask
            )
            parts.append(
                (
                    refined_keys,
                    fingerprints,
                    np.full_like(fingerprints, free_mask - band_mask),
                )
            )
    return FuzzyKeys(*map(np.concatenate, zip(*parts)))

"""Fuzzy hashing of 64-bit fingerprints using the binary Golay code.

The Golay code is a perfect code: every 23-bit word is within Hamming distance 3 of exactly one of
its 4,096 codewords. A word at distance 3 is also at distance 4 from five other codewords, and after
a single bit flip it can only decode to one of those six.

Each fingerprint is split into three segments. If two fingerprints differ in at most 2 bits, they
share a segment by the pigeonhole principle, and some midpoint fingerprint is at most one bit flip
from each. A key therefore combines one exact segment with the codewords that the other two decode
to after at most one flip. Both fingerprints get the midpoint's key, so there are no false negatives.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 2

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_NUM_NEARBY_CODEWORDS = 6

# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, in order of Hamming weight.

    If a syndrome has only one pattern, it is repeated to fill the row.
    """
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    errors = [
        sum(flipped_bits)
        for weight in range(5)
        for flipped_bits in combinations(bit_masks, weight)
    ]
    rows = [[] for _ in range(1 << _CHECK_BITS)]
    for error, syndrome in zip(
        errors, _compute_syndromes(np.array(errors)), strict=True
    ):
        rows[syndrome].append(error)
    return np.array([row * (_NUM_NEARBY_CODEWORDS // len(row)) for row in rows])


_ERROR_TABLE = _build_error_table()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the indices of the six codewords within 4 bits of each 23-bit word, nearest first.

    If only one codeword is within that distance, it is repeated six times.
    """
    return (words[:, None] ^ _ERROR_TABLE[_compute_syndromes(words)]) >> _CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return 3 to 33 keys per signed fingerprint, as parallel arrays of keys and fingerprints."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [nearby_codewords(segment) for segment in segments]
    key_arrays = []
    for idx, exact_segment in enumerate(segments):
        prefix = (exact_segment[:, None] * len(segments) + idx) << 2 * _INDEX_BITS
        left = codewords[idx - 1] << _INDEX_BITS
        right = codewords[idx - 2]
        key_arrays += [
            prefix | left | right[:, :1],
            prefix | left[:, :1] | right[:, 1:],
        ]
    keys = np.sort(np.hstack(key_arrays), axis=1)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return keys[is_distinct], np.repeat(fingerprints, is_distinct.sum(axis=1))

"""Find long matches in a block of text with a run-length encoded Burrows-Wheeler transform (BWT).

See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
"""

from typing import NamedTuple

import numpy as np

from quayside.llm.arrays import find_run_starts

# Bytes are encoded as value + 2. Symbol 1 ends each segment, and symbol 0 ends the block.
_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_WORD = 7

Spans = list[tuple[int, int, int]]


class RunIndex(NamedTuple):
    """The symbol, length, and first and last suffix array samples of each BWT run."""

    symbols: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray


def encode(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``segments`` as one symbol array and return it with each segment's end offset."""
    ends = np.cumsum([len(segment) + 1 for segment in segments]) - 1
    text = (
        np.frombuffer(b"\0".join([*segments, b"\0"]), np.uint8).astype(np.uint16)
        + _FIRST_BYTE
    )
    text[ends], text[-1] = _SEPARATOR, _TERMINATOR
    return text, ends


def build_run_index(text: np.ndarray) -> RunIndex:
    """Index ``text``, keeping only the suffix array samples at run boundaries."""
    suffixes = _build_suffix_array(text)
    bwt = text[suffixes - 1]
    run_starts = find_run_starts(bwt)
    lengths = np.diff(run_starts, append=len(text))
    return RunIndex(
        bwt[run_starts],
        lengths,
        suffixes[run_starts],
        suffixes[run_starts + lengths - 1],
    )


def matching_statistics(index: RunIndex, text: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the larger of the suffix's longest common prefix (LCP) lengths with its two suffix array
    neighbours. Within a run, neighbours are preceded by the same symbol, so the previous position's
    match continues and new matches can only start at the samples. The text is therefore compared
    once per run boundary, and a running maximum propagates the furthest match end.
    """
    return np.maximum(*_neighbour_lcp_lengths(index, text))


def find_long_matches(segments: list[bytes], length: int) -> Spans:
    """Return (segment index, start, end) spans covering all repeated ``length``-byte substrings.

    Matches never cross a segment boundary. The spans may overlap.
    """
    text, ends = encode(segments)
    return _positions_to_spans(
        matching_statistics(build_run_index(text), text) >= length, ends, length
    )


def find_matches_and_representatives(
    segments: list[bytes], length: int
) -> tuple[Spans, Spans]:
    """Return the ``find_long_matches`` spans, plus spans containing each distinct window once.

    Equal ``length``-byte windows are adjacent in the suffix array; the first is the representative.
    """
    text, ends = encode(segments)
    matches_prev, matches_next = (
        _neighbour_lcp_lengths(build_run_index(text), text) >= length
    )
    return _positions_to_spans(
        matches_prev | matches_next, ends, length
    ), _positions_to_spans(~matches_prev, ends, length)


def _neighbour_lcp_lengths(index: RunIndex, text: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor and successor in the suffix array."""
    successors = index.first_suffixes[1:]
    predecessors = index.last_suffixes[:-1]
    lcp = _common_prefix_lengths(_words(text), successors, predecessors)
    match_ends = np.zeros((2, len(text)), np.int64)
    match_ends[0, successors], match_ends[1, predecessors] = (
        successors + lcp,
        predecessors + lcp,
    )
    return np.maximum.accumulate(match_ends, axis=1) - np.arange(len(text))


def _positions_to_spans(mask: np.ndarray, ends: np.ndarray, length: int) -> Spans:
    """Return spans of the ``length``-byte windows that start in ``mask`` and fit their segment."""
    sizes = np.diff(ends, prepend=-1)
    remaining_bytes = np.repeat(ends, sizes) - np.arange(len(mask) - 1)
    boundaries = np.flatnonzero(
        np.diff(mask[:-1] & (remaining_bytes >= length), prepend=False, append=False)
    )
    starts = boundaries[0::2]
    stops = boundaries[1::2] + length - 1
    segment_ids = np.searchsorted(ends, starts)
    offsets = (ends + 1 - sizes)[segment_ids]
    spans = (
        segment_ids.tolist(),
        (starts - offsets).tolist(),
        (stops - offsets).tolist(),
    )
    return list(zip(*spans, strict=True))


def _words(text: np.ndarray) -> np.ndarray:
    """Pack the symbols starting at each position into an integer that preserves their sort order."""
    words = np.zeros(len(text), np.int64)
    for offset in range(_SYMBOLS_PER_WORD):
        words <<= _SYMBOL_BITS
        words[: len(text[offset:])] |= text[offset:]
    return words


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, sorting only still-tied suffixes in each pass."""
    keys = _words(text)
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    suffixes = suffix_array
    positions = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    prefix_length = _SYMBOLS_PER_WORD
    while len(positions):
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(positions * is_boundary[:-1])
        ranks[suffixes] = groups
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = groups[tied] << 32 | ranks[suffixes + prefix_length]
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        prefix_length = 2 * prefix_length
        suffix_array[positions] = suffixes
    return suffix_array


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, doubling the comparison stride on each pass."""
    lcp = np.zeros(len(left), np.int64)
    pairs = np.flatnonzero(words[left] == words[right])
    stride = 2
    while len(pairs):
        offsets = lcp[pairs, None] + _SYMBOLS_PER_WORD * np.arange(stride)
        left_words = words.take(left[pairs, None] + offsets, mode="clip")
        equal = left_words == words.take(right[pairs, None] + offsets, mode="clip")
        all_equal = equal.all(axis=1)
        lcp[pairs] += _SYMBOLS_PER_WORD * np.where(
            all_equal, stride, equal.argmin(axis=1)
        )
        pairs, stride = pairs[all_equal], 2 * stride
    difference = words[left + lcp] ^ words[right + lcp]
    symbol_values = 1 << _SYMBOL_BITS * np.arange(_SYMBOLS_PER_WORD)
    return lcp + _SYMBOLS_PER_WORD - np.searchsorted(symbol_values, difference, "right")

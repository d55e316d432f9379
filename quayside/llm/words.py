"""Vectorized tokenization of texts into case-folded, hashed words."""

import unicodedata

import numpy as np

from quayside.llm.arrays import SpanHasher, combine


class TokenizedTexts:
    """The words of UTF-8 ``texts``, stored as parallel arrays.

    A word is a run of letters, digits and marks. Each wide East Asian character is a separate word,
    as those scripts have no spaces. ``owners`` holds each word's text index, and the words of
    text ``i`` occupy the slice ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        decoded = [text.decode("utf-8", "replace") for text in texts]
        self._text_starts = np.cumsum([1] + [len(text) + 1 for text in decoded])
        code_points = np.frombuffer(
            " ".join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
        )
        normalized, is_wide = _normalize_code_points(code_points.astype(np.intp))
        is_word_char = normalized != 0
        is_narrow_word_char = is_word_char & ~is_wide
        is_boundary = ~(is_narrow_word_char[:-1] & is_narrow_word_char[1:])
        self._starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self._ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self._hasher = SpanHasher(normalized)
        self.hashes = self._hasher(self._starts, self._ends)
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

    def grams(self, offsets: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of each text's n-grams with the given word offsets.

        ``(0, 1, 2)`` gives trigrams, and ``(0, 2)`` gives skip-grams that skip one word.
        """
        count = max(0, len(self.hashes) - offsets[-1])
        hashes = self.hashes[:count]
        for offset in offsets[1:]:
            hashes = combine(
                hashes, self.hashes[offset : offset + count] + np.uint64(offset)
            )
        start_indices = np.flatnonzero(
            self.owners[:count] == self.owners[offsets[-1] :]
        )
        return start_indices, hashes[start_indices]

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and ``length``-character prefix hashes, skipping shorter words."""
        word_indices = np.flatnonzero(self._ends - self._starts >= length)
        starts = self._starts[word_indices]
        return word_indices, ~self._hasher(starts, starts + length)

    def characters(self, first: int, last: int) -> tuple[int, int]:
        """Return the code point span of words ``first`` through ``last`` within their text."""
        text_start = self._text_starts[self.owners[first]]
        return int(self._starts[first] - text_start), int(self._ends[last] - text_start)


def _normalize_code_points(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return case-folded NFKC code points (0 for separators) and a mask of wide characters."""
    counts = np.bincount(code_points)
    normalized = np.zeros(len(counts), np.uint32)
    is_wide = np.zeros(len(counts), bool)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LNM":
            normalized[code_point] = ord(
                unicodedata.normalize("NFKC", chr(code_point)).casefold()[0]
            )
            is_wide[code_point] = unicodedata.east_asian_width(chr(code_point)) == "W"
    return normalized[code_points], is_wide[code_points]

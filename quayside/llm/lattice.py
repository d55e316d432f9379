"""Marginalize over all subword segmentations of words in log space, given a fixed vocabulary.

See Kudo, "Subword Regularization" (2018), for the unigram model and its lattice.
"""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import sentencepiece

from quayside.llm.arrays import HashIndex, mix64, concat_ranges, find_run_starts

# Each word is prefixed with a space. A line feed, which no word contains, is the end-of-text piece.
WORD_START, END = b" ", b"\n"


class Vocabulary:
    """A byte-level trie of subword pieces, with their probabilities in ``prior``.

    Missing single bytes are added with the rarest piece's probability, so any text can be encoded.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        self.pieces = sorted(weights)
        self.prior = np.array([weights[piece] for piece in self.pieces]) / sum(
            weights.values()
        )
        prefixes = {
            piece[:end] for piece in self.pieces for end in range(len(piece) + 1)
        }
        nodes = {prefix: node for node, prefix in enumerate(sorted(prefixes))}
        transitions = [
            nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix
        ]
        transitions = mix64(np.array(transitions, np.uint64))
        self._steps = HashIndex(np.sort(transitions))
        self._targets = np.argsort(transitions) + 1
        self._piece_at = np.full(len(nodes), -1)
        self._piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model.

        Unigram model scores are log probabilities. BPE model scores are integers that only rank
        the pieces, so the ranks are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == np.rint(scores)).all():
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        weights = defaultdict(float)
        for piece, score in zip(model.id_to_piece(ids), scores, strict=True):
            weights[piece.encode().replace("▁".encode(), WORD_START)] += np.exp(score)
        return cls(weights)

    def occurrences(self, text: np.ndarray, max_ends: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece in ``text`` with ``end <= max_ends[start]``."""
        starts = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        matches = []
        while len(starts):
            ends = starts + len(matches) + 1
            active, transitions = self._steps.find(
                mix64((nodes << 8 | text[ends - 1]).view(np.uint64))
            )
            starts = starts[active]
            ends = ends[active]
            nodes = self._targets[transitions]
            piece_ids = self._piece_at[nodes]
            is_terminal = piece_ids >= 0
            can_extend = ends < max_ends[starts]
            matches.append(
                (starts[is_terminal], ends[is_terminal], piece_ids[is_terminal])
            )
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(arrays) for arrays in zip(*matches, strict=True)]


class Lattice:
    """Segmentation lattices for a batch of tokens: one node per byte boundary, one edge per piece.

    Every path passes through any boundary that no piece crosses, so the sum factorizes there.
    Tokens are split into segments at those boundaries, which keeps the recursion shallow for long
    tokens, such as those in scripts without spaces.
    """

    def __init__(self, vocabulary: Vocabulary, tokens: list[bytes]):
        prefixed_tokens = [
            token if token == END else WORD_START + token for token in tokens
        ]
        lengths = np.array([len(token) for token in prefixed_tokens])
        token_ends = np.cumsum(lengths)
        token_indices = np.repeat(np.arange(len(prefixed_tokens)), lengths)
        text = np.frombuffer(b"".join(prefixed_tokens), np.uint8)
        starts, ends, self._pieces = vocabulary.occurrences(
            text, token_ends[token_indices]
        )
        crossing_counts = np.cumsum(np.bincount(starts + 1) - np.bincount(ends))
        boundaries = np.flatnonzero(crossing_counts == 0)
        sizes = np.diff(boundaries)
        segment_ids = np.arange(len(boundaries) - 1)
        self._owners = token_indices[boundaries[:-1]]
        self._parts = np.repeat(segment_ids, sizes)[starts]
        self._sources, self._targets = starts + self._parts, ends + self._parts
        self._firsts = boundaries[:-1] + segment_ids
        self._lasts = boundaries[1:] + segment_ids
        self._depths = concat_ranges(np.zeros_like(sizes), sizes + 1)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's probability, summed over all segmentations."""
        log_alpha = self._forward(log_probabilities[self._pieces])
        return np.bincount(self._owners, log_alpha[self._lasts])

    def expected_counts(
        self, log_probabilities: np.ndarray, token_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by ``token_counts``."""
        log_weights = log_probabilities[self._pieces]
        log_alpha = self._forward(log_weights)
        reverse_depths = self._depths.max() - self._depths
        log_beta = _forward_log_sums(
            self._lasts, self._targets, self._sources, log_weights, reverse_depths
        )
        log_joint = log_alpha[self._sources] + log_weights + log_beta[self._targets]
        posteriors = np.exp(log_joint - log_alpha[self._lasts][self._parts])
        edge_counts = posteriors * token_counts[self._owners][self._parts]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_weights: np.ndarray) -> np.ndarray:
        return _forward_log_sums(
            self._firsts, self._sources, self._targets, log_weights, self._depths
        )


def _forward_log_sums(
    start_nodes: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    log_weights: np.ndarray,
    depths: np.ndarray,
) -> np.ndarray:
    """Return the log of the total weight of all paths to each node, batching all tokens by depth."""
    log_sums = np.full(len(depths), -np.inf)
    log_sums[start_nodes] = 0.0
    source_depths = depths.astype(np.min_scalar_type(depths.max()))[sources]
    order = np.argsort(source_depths, kind="stable")
    for edges in np.split(order, find_run_starts(source_depths[order])[1:]):
        target_nodes = targets[edges]
        log_sums[target_nodes] = np.logaddexp(
            log_sums[target_nodes], log_sums[sources[edges]] + log_weights[edges]
        )
    return log_sums

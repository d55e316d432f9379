"""Tests that SimHash fingerprints and near-duplicate groups match an all-pairs reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from quayside.errors import ConfigError
from quayside.llm.components import connected_components
from quayside.llm.corpus import WORD_PATTERN, staging
from quayside.llm.golay import fuzzy_keys, nearby_codewords
from quayside.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, prose, words


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    tokens = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(1, len(tokens) - 2))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: list[int], distance: int) -> list[int]:
    groups = list(range(len(fingerprints)))
    for left, right in combinations(range(len(fingerprints)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= distance:
            groups = [
                groups[left] if group == groups[right] else group for group in groups
            ]
    return groups


def collect_components(session, edges) -> dict[int, int]:
    with staging(session) as stage:
        return dict(connected_components(edges, stage).collect())


def test_single_bit_flip_decodes_to_nearby_codeword():
    samples = np.random.default_rng(1).integers(0, 1 << 23, 500)
    nearby = nearby_codewords(samples)
    assert {len(set(row)) for row in nearby} == {1, 6} and nearby.max() < 4096
    for bit in range(23):
        assert (nearby_codewords(samples ^ 1 << bit)[:, :1] == nearby).any(axis=1).all()


def test_every_fingerprint_within_two_bits_shares_a_key():
    rng = random.Random(2)
    masks = {1 << a | 1 << b for a in range(64) for b in range(64)}
    for base in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]:
        base_keys, _ = fuzzy_keys(np.array([signed(base)]))
        keys, indices = fuzzy_keys(np.array([signed(base ^ mask) for mask in masks]))
        assert len(set(indices[np.isin(keys, base_keys)])) == len(masks)


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_components_of_chains_and_dense_clusters_match_reference(
    session, table, distance
):
    rng, fingerprints = random.Random(3), set()
    for _ in range(8):
        current = rng.getrandbits(64)
        for _ in range(25):
            current ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3]))
            )
            fingerprints.add(current)
    fingerprints = [*fingerprints, *{rng.getrandbits(13) << 15 for _ in range(300)}]
    groups = reference_groups(fingerprints, distance)
    nodes = list(map(signed, fingerprints))
    roots = {
        group: min(n for n, g in zip(nodes, groups) if g == group)
        for group in set(groups)
    }
    edges = find_near_duplicate_edges(
        table([(n,) for n in nodes], "fingerprint bigint"), distance
    )
    expected = {
        node: roots[group] for node, group in zip(nodes, groups) if node != roots[group]
    }
    assert collect_components(session, edges) == expected


def test_long_path_converges_to_single_root(session, table):
    path = random.Random(4).sample(range(40), 40)
    edges = table(
        [sorted(edge, reverse=True) for edge in zip(path, path[1:])],
        "node long, root long",
    )
    assert collect_components(session, edges) == dict.fromkeys(range(1, 40), 0)


def test_edited_documents_and_edge_case_rows_match_reference(table):
    original = words("original", 900)
    edited = [
        " ".join([*original[:i], "CHANGED", *original[i + 1 :]])
        for i in range(0, 90, 3)
    ]
    rows = EDGE_CASE_DOCS + [
        (100 + n, text, "en", "web") for n, text in enumerate(edited)
    ]
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    groups = reference_groups(fingerprints, 2)
    assert len(set(groups[len(EDGE_CASE_DOCS) :])) < len(
        set(fingerprints[len(EDGE_CASE_DOCS) :])
    )
    ids = [
        [row[0] for row, g in zip(rows, groups) if g == group and row[0]]
        for group in groups
    ]
    expected = [
        (r[0], signed(fp), min(i, default=None))
        for r, fp, i in zip(rows, fingerprints, ids)
    ]
    assert_rows(near_duplicate_groups(table(rows)), expected)


def test_keeps_exactly_one_row_per_group(table):
    rows = [
        (3, prose(1)),
        (2, prose(1).replace(" ", "\n")),
        (None, prose(1)),
        (7, prose(2)),
    ]
    rows += [(7, prose(2)), (7, prose(3)), (8, None), (9, ""), (None, prose(4))]
    deduplicated = drop_near_duplicates(table(rows, "doc_id bigint, text string"))
    assert_rows(deduplicated, [rows[i] for i in (1, 3, 5, 6, 8)])


def test_rejects_unsupported_hamming_distance(table):
    with pytest.raises(ConfigError):
        find_near_duplicate_edges(table([], "fingerprint bigint"), 3)

"""Tests that dependencies and key changes are resolved to any depth in few iterations."""

from pyspark.sql.functions import col

from quayside.operators import paths
from quayside.operators.changes import CHANGE_SCHEMA
from quayside.operators.joins import lookup_join
from quayside.operators.lineage import (
    compute_build_levels,
    find_downstream_nodes,
    resolve_final_keys,
)
from quayside.scratch import materialize
from tests.builders import change
from tests.compare import assert_rows

SCHEMA = "node_id string, depends_on array<string>"


def test_nodes_in_or_downstream_of_cycle_are_blocked(frame):
    nodes = {
        "root": None,
        "near": ["root", "root", "gone", "gone", None],
        "far": ["root", "near"],
        "self": ["self"],
        "a": ["b", "root"],
        "b": ["c"],
        "c": ["a"],
        "after": ["far", "c"],
    }
    buildable = [("root", 0, False, 0), ("near", 1, False, 1), ("far", 2, False, 0)]
    blocked = [(name, None, True, 0) for name in ("self", "a", "b", "c", "after")]
    assert_rows(compute_build_levels(frame(nodes.items(), SCHEMA)), buildable + blocked)


def test_selects_nearest_root_and_breaks_ties_by_lowest_id(frame):
    roots = {"R2": ["z"], "R1": []}
    nodes = {**roots, "x": ["R2", "R1"], "y": ["x", "R2", "z"], "z": ["y"], "o": ["o"]}
    assert_rows(
        find_downstream_nodes(
            frame(nodes.items(), SCHEMA), col("node_id").startswith("R")
        ),
        [
            ("R1", 0, "R1"),
            ("R2", 0, "R2"),
            ("x", 1, "R1"),
            ("y", 1, "R2"),
            ("z", 2, "R2"),
        ],
    )


def test_alternating_key_updates_resolve_in_logarithmic_iterations(frame, monkeypatch):
    calls = []
    monkeypatch.setattr(
        paths, "materialize", lambda *args: calls.append(1) or materialize(*args)
    )
    key_updates = [
        change(lsn, "U", lsn % 2, old_id=1 - lsn % 2) for lsn in range(1, 201)
    ]
    assert_rows(
        resolve_final_keys(frame(key_updates, CHANGE_SCHEMA)).select(
            "lsn", "final_id", "final_lsn", "hops"
        ),
        [(lsn, 0, 200, 201 - lsn) for lsn in range(1, 201)],
    )
    assert len(calls) <= 11


def test_build_levels_resolve_when_every_node_has_multiple_dependencies(frame):
    nodes_df = frame([(str(i), [str(i - 1), str(i - 2)]) for i in range(9)], SCHEMA)
    levels_df = compute_build_levels(nodes_df).select("node_id", "build_level")
    assert_rows(levels_df, [(str(i), i) for i in range(9)])


def test_later_iterations_skip_resolved_nodes(frame, monkeypatch):
    lookup_counts = []

    def counting_join(edges_df, targets_df, key):
        lookup_counts.append(targets_df.count())
        return lookup_join(edges_df, targets_df, key)

    monkeypatch.setattr(paths, "lookup_join", counting_join)
    chain = [(str(i), [str(i - 1)]) for i in range(20)]
    leaves = [(f"leaf {i}", ["0"]) for i in range(100)]
    assert_rows(
        find_downstream_nodes(frame(chain + leaves, SCHEMA), col("node_id") == "0"),
        [(name, int(name), "0") for name, _ in chain]
        + [(name, 1, "0") for name, _ in leaves],
    )
    assert max(lookup_counts[2:]) <= len(chain)

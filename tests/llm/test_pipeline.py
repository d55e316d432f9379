"""Tests that each pipeline stage removes only the test data that targets it."""

from itertools import product

import pytest

import corpus_pipeline
from quayside.scratch import materialize
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCS, lines, prose
from tests.llm.test_any_table import with_conflicting_columns

ITEM = prose("item", 30)
BLOCK = lines("block", 30)
ESSAY = prose("essay", 6000)

# "xyxx" is a synthetic toxic term.
TEXTS = {
    **{doc_id: prose(doc_id) for doc_id in range(100, 160)},
    **{doc_id: f"{prose(doc_id)} xyxx" for doc_id in range(200, 221)},
    300: "\n".join(BLOCK),
    301: "\n".join(BLOCK),
    302: "\n".join([*lines("own", 5), *BLOCK]),
    400: ESSAY,
    401: f"{ESSAY} more",
    500: f"{prose('leak')} {ITEM.title()}",
}
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in TEXTS if doc_id < 220]
    documents = table([(n, text, "en", f"source {n % 7}") for n, text in TEXTS.items()])
    tables = {
        "documents": documents.selectExpr("*", "bigint(length(text)) AS n_chars"),
        "labels": table(labels, "doc_id bigint, toxic int"),
        "benchmark": table([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_processes_output_of_previous_stage(session, folder):
    docs, texts, dropped_ids = (
        session.read.parquet(f"{folder}/documents.parquet"),
        TEXTS,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(session, docs, folder))
        assert output.dtypes == docs.dtypes
        docs, prev_texts, texts = (
            output,
            texts,
            {row.doc_id: row.text for row in output.collect()},
        )
        dropped_ids.append(prev_texts.keys() - texts.keys())
    assert dropped_ids == [set(range(200, 221)), {301}, {401}, {500}]
    assert [doc_id for doc_id, text in texts.items() if text != TEXTS[doc_id]] == [302]
    assert docs.filter("n_chars <> length(text)").isEmpty()
    placements = corpus_pipeline.pack(session, docs, folder)
    assert_rows(corpus_pipeline.run(session, folder), collect_sorted_rows(placements))


@pytest.fixture(scope="module")
def results(ahead, session, table, odd_docs, folder):
    """Run each stage on an empty table and on a table of edge cases."""
    stages = dict(corpus_pipeline.STAGES)
    inputs = {"empty": table([]), "odd": with_conflicting_columns(odd_docs)}
    return ahead(
        lambda key: stages[key[0]](session, inputs[key[1]], folder),
        product(stages, inputs),
    )


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_empty_table(results, name):
    assert results[name, "empty"].result().collect() == []


def test_every_edge_case_row_is_packed(results):
    first_pieces = results["best_fit_packing", "odd"].result().filter("piece = 0")
    assert_rows(first_pieces.select("doc_id"), [row[:1] for row in EDGE_CASE_DOCS])


@pytest.mark.parametrize("name", STAGE_NAMES[:-1])
def test_stage_preserves_edge_case_rows_and_extra_columns(results, odd_docs, name):
    docs = with_conflicting_columns(odd_docs)
    output = results[name, "odd"].result()
    duplicates = (1, 2, 5) if name == "simhash_near_dedup" else ()
    extras = ["other"] * (len(docs.columns) - len(odd_docs.columns))
    assert output.dtypes == docs.dtypes
    assert_rows(
        output,
        [
            (*row, *extras)
            for i, row in enumerate(EDGE_CASE_DOCS)
            if i not in duplicates
        ],
    )

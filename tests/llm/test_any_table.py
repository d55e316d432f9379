"""Test that every operator handles empty input and extra columns with arbitrary names."""

import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from quayside import llm
from quayside.llm.decontamination import flag_contaminated
from quayside.llm.extraction import extract_main_text
from quayside.llm.likelihood import score_likelihood
from quayside.llm.line_chunks import remove_repeated_chunks
from quayside.llm.packing import pack_documents
from quayside.llm.quality import judge_quality
from quayside.llm.repeats import remove_repeats
from quayside.llm.sharding import assign_shards
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.toxicity import ToxicityModel, score_toxicity
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCS

OPERATOR_NAMES = "leaks likelihood shards repeats simhash toxicity quality lines packing extraction".split()
SHORT_DOCS = [row for row in EDGE_CASE_DOCS if len(row[1] or "") < 1000]


def with_conflicting_columns(docs):
    """Add columns named after the operators' short string literals, plus some edge-case names."""
    code = "".join(
        path.read_text(encoding="utf-8")
        for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = set(re.findall(r'"([a-z_]{1,18})"', code)) - {
        *docs.columns,
        "url",
        "html",
        "slot",
    }
    return docs.withColumns(
        dict.fromkeys([*sorted(names), "SLOT", "a.b c"], lit("other"))
    )


@pytest.fixture(scope="module")
def operators(table, vocabulary, tokenizer):
    benchmark_df = table([(1, EDGE_CASE_DOCS[3][1])], "item_id bigint, text string")
    model = ToxicityModel(np.array([], np.uint64), np.array([]), -1.0)
    page_columns = {"url": lit("https://site.example/"), "html": col("text")}
    transforms = [
        lambda docs: flag_contaminated(docs, benchmark_df),
        lambda docs: score_likelihood(docs, vocabulary, fitting_steps=1),
        lambda docs: assign_shards(docs, 3),
        remove_repeats,
        near_duplicate_groups,
        lambda docs: score_toxicity(docs, model),
        judge_quality,
        remove_repeated_chunks,
        lambda docs: pack_documents(docs, tokenizer),
        lambda docs: extract_main_text(docs.withColumns(page_columns)),
    ]
    return dict(zip(OPERATOR_NAMES, transforms, strict=True))


@pytest.fixture(scope="module")
def on_empty(ahead, operators, table):
    return ahead(lambda name: operators[name](table([])).collect(), OPERATOR_NAMES)


@pytest.fixture(scope="module")
def comparisons(ahead, operators, table):
    def compare_outputs(name: str) -> None:
        baseline_df = operators[name](table(SHORT_DOCS))
        actual_df = operators[name](with_conflicting_columns(table(SHORT_DOCS)))
        assert len({column.lower() for column in actual_df.columns}) == len(
            actual_df.columns
        )
        assert_rows(
            actual_df.select(baseline_df.columns), collect_sorted_rows(baseline_df)
        )

    return ahead(compare_outputs, OPERATOR_NAMES)


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_empty_input_returns_empty_result(on_empty, name):
    assert on_empty[name].result() == []


@pytest.mark.parametrize("name", OPERATOR_NAMES)
def test_extra_columns_do_not_affect_result(comparisons, name):
    comparisons[name].result()

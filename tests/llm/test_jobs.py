"""Test that the built-in jobs process every sample row and return the documented schemas."""

import hashlib
import html
import re
import zlib

import pytest

from quayside.llm import jobs
from quayside.sources.datasets import read_table
from tests.compare import assert_rows

EXPECTED_SCHEMAS = {
    jobs.benchmark_leaks: "doc_id bigint, contaminated boolean",
    jobs.lattice_likelihood: "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
    " train_tokens bigint, base_score double, score double",
    jobs.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    jobs.adaptive_quality: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint,"
    " n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.line_chunk_dedup: "doc_id bigint, text string",
    jobs.conflict_packing: "doc_id bigint, source string",
}


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, bytes]:
    rows = read_table(spark, sample_dir, "documents").collect()
    return {row.doc_id: (row.text or "").encode() for row in rows}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS, ids=lambda job: job.__name__)
def test_job_output_matches_schema_and_covers_all_documents(
    spark, sample_dir, texts, job
):
    report_df = job(spark, sample_dir)
    assert ", ".join(map(" ".join, report_df.dtypes)).startswith(EXPECTED_SCHEMAS[job])
    assert {row.doc_id for row in report_df.collect()} == texts.keys()


def test_shard_manifest_has_correct_sizes_and_checksums(spark, sample_dir, texts):
    manifest_df = jobs.stratified_shards(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert_rows(
        manifest_df,
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()],
    )


def test_repeated_strings_report_is_consistent_with_input(spark, sample_dir, texts):
    rows = jobs.repeated_strings(spark, sample_dir).collect()
    assert {row.doc_id: row.n_bytes for row in rows} == {
        doc_id: len(text) for doc_id, text in texts.items()
    }
    for row in rows:
        is_unchanged = row.kept_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
        assert is_unchanged == (row.n_spans == 0) and row.n_removed >= 200 * row.n_spans


def test_extracted_text_matches_article_element(spark, sample_dir):
    def parse_article(markup: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    pages = read_table(spark, sample_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            parse_article(page.html),
            len(parse_article(page.html)),
        )
        for page in pages
    ]
    assert_rows(jobs.template_extraction(spark, sample_dir), expected)


def test_toxicity_precision_and_f1_on_held_out_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    n_toxic = sum(row.toxic for row in rows)
    n_predicted = sum(row.predicted for row in rows)
    assert (
        true_positives / n_predicted > 0.9
        and 2 * true_positives / (n_toxic + n_predicted) > 0.9
    )

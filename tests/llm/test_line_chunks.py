"""Tests that repeated line chunks are removed at any offset, keeping the first occurrence."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform

from quayside.llm import line_chunks as module
from quayside.llm.line_chunks import line_chunks, remove_repeated_chunks
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_DOCS, lines

BLOCK = lines("block", 40)
SHIFTED_TEXTS = ["\n".join([*lines(n, n), *BLOCK, *lines(-n, 3)]) for n in range(1, 8)]


def collect_chunk_spans(docs) -> list[list[tuple[int, int]]]:
    rows = (
        docs.orderBy("doc_id")
        .select(line_chunks(col("text")).alias("chunks"))
        .collect()
    )
    return [[tuple(chunk.span) for chunk in row.chunks] for row in rows]


def reference_chunk_removal(texts: list[str], spans: list[list]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, (text, doc_spans) in enumerate(zip(texts, spans)):
        all_lines, removed = text.split("\n"), []
        for start, end in doc_spans:
            removed += (
                [range(start, end)] if tuple(all_lines[start:end]) in seen else []
            )
            seen.add(tuple(all_lines[start:end]))
        kept = [
            line
            for i, line in enumerate(all_lines)
            if not any(i in span for span in removed)
        ]
        results.append((doc_id, "\n".join(kept), len(removed), sum(map(len, removed))))
    return results


def test_chunks_cover_text_and_have_at_least_two_lines(corpus):
    texts = ["\n".join(lines(count, count)) for count in range(30)]
    for count, spans in enumerate(collect_chunk_spans(corpus(texts))):
        assert all(end - start >= 2 for start, end in spans)
        covered = [i for span in spans for i in range(*span)]
        assert covered == (list(range(count)) if count > 1 else [])


def test_chunk_boundaries_are_shift_invariant(corpus):
    boundaries = [
        {start - shift for start, _ in spans if 3 <= start - shift < len(BLOCK)}
        for shift, spans in enumerate(collect_chunk_spans(corpus(SHIFTED_TEXTS)), 1)
    ]
    assert len(boundaries[0]) > 4 and all(
        offsets == boundaries[0] for offsets in boundaries
    )


def test_keeps_only_first_occurrence_of_each_chunk(corpus):
    texts = [
        *SHIFTED_TEXTS,
        SHIFTED_TEXTS[0],
        "\n\n".join(lines("own", 25) * 2),
        BLOCK[9],
        BLOCK[9],
    ]
    expected = reference_chunk_removal(texts, collect_chunk_spans(corpus(texts)))
    removed = [count for *_, count in expected]
    assert removed[0] == removed[9] == removed[10] == 0 and min(removed[1:9]) > 25
    assert expected[7][1] == ""
    assert_rows(remove_repeated_chunks(corpus(texts)).drop("lang", "source"), expected)


def test_text_with_many_lines_is_processed_in_linear_time(session):
    text = concat_ws(
        "\n", transform(sequence(lit(1), lit(300_000)), lambda n: F.hex(n))
    )
    cleaned = remove_repeated_chunks(
        session.range(2).toDF("doc_id").withColumn("text", text)
    )
    assert_rows(cleaned.select("doc_id", col("text") == ""), [(0, False), (1, True)])


def test_hash_collisions_are_resolved_by_comparing_bytes(corpus, monkeypatch):
    def colliding_chunks(*args):
        return transform(
            line_chunks(*args), lambda chunk: chunk.withField("hash", lit(0))
        )

    expected = reference_chunk_removal(
        SHIFTED_TEXTS, collect_chunk_spans(corpus(SHIFTED_TEXTS))
    )
    monkeypatch.setattr(module, "line_chunks", colliding_chunks)
    assert_rows(
        remove_repeated_chunks(corpus(SHIFTED_TEXTS)).drop("lang", "source"), expected
    )


def test_edge_case_rows_are_unchanged_and_null_id_sorts_last(table):
    cleaned = remove_repeated_chunks(
        table([(None, "one\nTWO", "en", "web"), *EDGE_CASE_DOCS])
    )
    assert_rows(
        cleaned,
        [(None, "", "en", "web", 1, 2), *((*row, 0, 0) for row in EDGE_CASE_DOCS)],
    )


def test_identical_lines_without_boundary_are_split_into_pairs(corpus):
    texts = [
        "\n".join([line] * count) for line, count in [("a", 6), ("b", 20_000), ("b", 9)]
    ]
    cleaned = remove_repeated_chunks(corpus(texts)).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(cleaned, [(0, texts[0], 0), (1, "b\nb", 19_998), (2, "b\nb\nb", 6)])

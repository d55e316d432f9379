"""Quality rules whose thresholds adapt to each language and source."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    max_by,
    percentile,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from quayside.frames import column, evaluate_once, alias_columns, with_expensive_column
from quayside.llm.corpus import (
    WORD_PATTERN,
    doc_id,
    pack_row,
    text_or_empty,
    unpack_row,
)
from quayside.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GROUP = ("lang", "source")

# Ratio between adjacent sketch buckets, which keeps quantiles within 1% relative error.
_BUCKET_RATIO = 1.02


@dataclass(frozen=True)
class QualityRule:
    """Rejects a document whose ratio of two metrics is an outlier within its group.

    The thresholds lie ``reach`` interquartile ranges (IQR) outside the quartiles. The IQR is
    floored at ``least_spread``, because many ratios are zero for most documents. Unlike a fixed
    percentile cutoff, this rejects nothing from a group that is entirely clean.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    reach: float = 3.0
    two_sided: bool = False

    def ratio(self) -> Column:
        return col(self.numerator) / greatest(self.denominator, lit(1))


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.12),
)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    group: Sequence[str] = GROUP,
    min_docs: int = 30,
) -> DataFrame:
    """Compute document metrics, fit per-group thresholds, and evaluate each document against them.

    Returns one row per input row with ``doc_id``, the metrics from ``compute_text_metrics``,
    ``base_failed`` (too short or mostly repetition, regardless of group), ``failed_rules`` and
    ``kept``. Texts are read once; only the metrics are materialized and joined.

    Null and empty texts have no words and fail the base check. A null language or source forms its
    own group. Duplicate rows are each counted, and a ratio equal to a threshold passes.
    """
    metrics = materialize(compute_doc_metrics(docs, group).drop("row"))
    thresholds = compute_thresholds(sketch(metrics, rules), rules, min_docs)
    return _judged(metrics, materialize(thresholds), rules).drop("group", "limits")


def filter_by_quality(
    docs: DataFrame,
    thresholds: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    group: Sequence[str] = GROUP,
) -> DataFrame:
    """Return the rows of ``docs`` that pass the base check and any ``thresholds`` for their group."""
    return unpack_row(
        _judged(compute_doc_metrics(docs, group), thresholds, rules).filter("kept")
    )


def compute_doc_metrics(docs: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Return each document's ``row``, ``doc_id``, ``group``, text metrics and ``base_failed``."""
    group_key = array(*[column(name).cast("string") for name in group]).alias("group")
    rows = docs.select(
        pack_row(docs), doc_id(), group_key, text_or_empty().alias("text")
    )
    rows = with_expensive_column(rows, "measures", compute_text_metrics(col("text")))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    metrics = rows.select("row", "doc_id", "group", "measures.*")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of counts over the full text. Words are delimited by ASCII whitespace.

    Lines without words are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a word trigram that occurs more than once.
    """

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *alias_columns(
                {name: count.cast("long") for name, count in metrics.items()}
            )
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        array(words, lines), lambda arrays: build_metrics(arrays[0], arrays[1])
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_trigram(start: Column) -> Column:
        joined = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            before = get(sorted_trigrams, index - 1)
            after = get(sorted_trigrams, index + 1)
            return (trigram.words == before.words) | (trigram.words == after.words)

        duplicates = F.filter(sorted_trigrams, is_duplicate)
        positions = transform(
            duplicates, lambda x: array(x.start, x.start + 1, x.start + 2)
        )
        return size(array_distinct(flatten(positions)))

    trigrams = transform(sequence(lit(0), size(words) - 3), build_trigram)
    return evaluate_once(sort_array(trigrams), count_covered_words)


def sketch(
    metrics: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Build a quantile sketch per group and rule from the documents that pass the base check.

    As in DDSketch, ratios are counted in buckets of equal relative width. Returns ``group``,
    ``rule``, the bucket's ``level`` and its ``count``. Sketches merge by adding counts, so sketches
    from several crawls can be unioned, and the merge order does not affect the thresholds.
    """

    def assign_bucket(rule: QualityRule) -> Column:
        exponent = F.round(log(rule.ratio()) / math.log(_BUCKET_RATIO))
        level = when(rule.ratio() > 0, F.pow(_BUCKET_RATIO, exponent)).otherwise(0.0)
        return struct(lit(rule.name).alias("rule"), level.alias("level"))

    buckets = inline(array(*map(assign_bucket, rules)))
    valid_docs = metrics.filter(~col("base_failed"))
    return valid_docs.select("group", buckets).groupBy("group", "rule", "level").count()


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_docs: int = 30,
) -> DataFrame:
    """Return each ``group`` with its ``limits``, a map from rule to ``low`` and ``high`` thresholds.

    A group with fewer than ``min_docs`` documents falls back to the merged sketch one level up:
    first its language, then the whole corpus.
    """
    depths = sequence(lit(0), size("group"))
    scope = explode(transform(depths, lambda depth: F.slice("group", 1, depth))).alias(
        "scope"
    )
    merged = sketches.select(scope, "rule", "level", "count").groupBy("scope", "rule")
    quartiles = merged.agg(
        percentile("level", [0.25, 0.75], col("count")).alias("quartiles"),
        F.sum("count").alias("docs"),
    ).filter((col("docs") >= min_docs) | (size("scope") == 0))
    bounds = coalesce(
        *[when(col("rule") == rule.name, _iqr_bounds(rule)) for rule in rules]
    )
    thresholds = map_from_entries(collect_list(struct("rule", bounds))).alias("limits")
    candidates = sketches.select("group").distinct().select("group", scope)
    candidates = candidates.join(quartiles.groupBy("scope").agg(thresholds), "scope")
    return candidates.groupBy("group").agg(
        max_by("limits", size("scope")).alias("limits")
    )


def _iqr_bounds(rule: QualityRule) -> Column:
    q1 = col("quartiles")[0]
    q3 = col("quartiles")[1]
    margin = rule.reach * greatest(q3 - q1, lit(rule.least_spread))
    low = q1 - margin if rule.two_sided else lit(0.0)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _judged(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    def name_if_failed(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(~rule.ratio().between(bounds.low, bounds.high), rule.name)

    failed_rules = array_compact(array(*map(name_if_failed, rules)))
    evaluated = metrics.join(thresholds, "group", "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )

"""Quality filtering: remove per-host boilerplate lines and reject documents with too little content left.

Lines are normalized and hashed, then distinct documents are counted per host and line hash.
This is a plain aggregation, so skewed hosts and very common lines are partially aggregated in each task first.

The module uses only built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import let, evaluate_once
from forkline.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    resolve_input_column,
    with_doc_key,
    restore_input_columns,
    text_or_empty,
    replace_text,
)
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level filtering.

    A line is boilerplate if it appears in more than `max_line_documents` documents from its `host`, or in
    more than `max_line_share` of them and more than `free_line_documents`. Documents with identical
    text count once, so duplicates are left to deduplication instead of being stripped as boilerplate.
    """

    host: str = "source"
    free_line_documents: int = 5
    max_line_share: float = 0.01
    max_line_documents: int = 1_000
    max_removed_share: float = 0.5
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `METRIC_COLUMNS`, `clean_text` (with boilerplate removed) and pass/fail flags to each document.

    `base_failed` flags text that is too short or too repetitive. `kept` also requires enough content
    to remain: after dropping `n_removed_lines` lines, `n_clean_words` must be at least `min_words`,
    with at most `max_removed_share` of the words removed.

    Null and empty texts have no words and fail. Documents with a null host are grouped as one host.
    """
    evaluated = _apply_quality_rules(docs, rules).withColumn(
        "clean_text", F.coalesce(_remove_boilerplate(), "text")
    )
    return restore_input_columns(
        evaluated,
        docs,
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_clean_words",
        "clean_text",
    )


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass `judge_quality`, with the input columns preserved and boilerplate removed."""
    return replace_text(
        _apply_quality_rules(docs, rules).filter("kept"), docs, _remove_boilerplate()
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    keyed_docs = with_doc_key(docs)
    boilerplate = _find_boilerplate(
        keyed_docs, resolve_input_column(keyed_docs, docs, rules.host), rules
    )
    with_metrics = (
        keyed_docs.withColumn("measures", evaluate_once(_compute_metrics(rules)))
        .select("*", "measures.*")
        .drop("measures")
    )
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    insufficient_content = (n_words - n_removed_words < rules.min_words) | (
        n_removed_words > rules.max_removed_share * n_words
    )
    output_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~insufficient_content,
        "n_removed_lines": F.coalesce(F.array_size("removed_lines"), F.lit(0)).cast(
            "long"
        ),
        "n_clean_words": n_words - n_removed_words,
    }
    return join_on_doc_key(with_metrics, boilerplate).withColumns(output_columns)


def _find_boilerplate(
    keyed_docs: DataFrame, host: Column, rules: QualityRules
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("number", "line")
    normalized_words = _extract_words(F.regexp_replace(F.lower("line"), "[0-9]+", "0"))
    lines = materialize(
        keyed_docs.select(*DOC_KEY, F.xxhash64(host).alias("host"), numbered_lines)
        .withColumn("words", evaluate_once(normalized_words))
        .select(
            *DOC_KEY,
            "host",
            "number",
            F.xxhash64("words").alias("line"),
            F.size("words").alias("n_words"),
        )
        .filter("n_words > 0")
    )
    frequent_lines = (
        lines.groupBy("host", "line")
        .agg(F.count_distinct("version").alias("documents"))
        .filter(
            F.col("documents")
            > min(rules.free_line_documents, rules.max_line_documents)
        )
    )
    threshold = F.least(
        rules.max_line_share * F.count_distinct("version"),
        F.lit(rules.max_line_documents),
    )
    host_thresholds = lines.groupBy("host").agg(threshold.alias("allowed"))
    boilerplate_keys = materialize(
        lookup(frequent_lines, host_thresholds, "host")
        .filter("documents > allowed")
        .select("host", "line")
    )
    boilerplate_lines = (
        lookup(lines, boilerplate_keys, ["host", "line"], "semi")
        .select(*DOC_KEY, "number", "n_words")
        .distinct()
    )
    aggregations = F.collect_list("number").alias("removed_lines"), F.sum(
        "n_words"
    ).alias("n_removed_words")
    return boilerplate_lines.groupBy(*DOC_KEY).agg(*aggregations)


def _remove_boilerplate() -> Column:
    """Return the text without its `removed_lines`, or null if there are no lines to remove."""

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.col("removed_lines").isNotNull(),
        let(F.split("text", "\n"), join_retained_lines),
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _compute_metrics(rules: QualityRules) -> Column:
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics_struct(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            let(non_blank_lines, _count_duplicates),
            _count_repeated_words(words, rules.repeat_window),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return let(_extract_words(text), build_metrics_struct)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. The sort only runs for texts with duplicate n-gram hashes."""
    starts = F.sequence(F.lit(1), F.size(words) - (ngram_size - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, ngram_size), " ").alias("text"),
            start.alias("start"),
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, index - 1).text) | (
                ngram.text == F.get(sorted_ngrams, index + 1).text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        new_word_counts = F.transform(
            repeated_starts,
            lambda start, index: F.least(
                start - F.get(repeated_starts, index - 1), F.lit(ngram_size)
            ),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    exact_count = let(
        let(F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts),
        count_covered_words,
    )
    return (
        F.when(F.size(words) <= ngram_size, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(exact_count)
    )

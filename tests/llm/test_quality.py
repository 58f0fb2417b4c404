import re
from collections import Counter, defaultdict

from forkline.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    filter_quality,
    judge_quality,
)
from forkline.llm.queries import quality_report
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import split_on_whitespace, windows


def non_blank_lines(text):
    return [line for line in (text or "").split("\n") if split_on_whitespace(line)]


def normalize_line(line):
    return tuple(split_on_whitespace(re.sub("[0-9]+", "0", line.lower())))


def reference_report(rows):
    texts_by_host_line = defaultdict(set)
    texts_by_host = defaultdict(set)
    for _, text, host in rows:
        for line in non_blank_lines(text):
            texts_by_host_line[host, normalize_line(line)].add(text)
            texts_by_host[host].add(text)
    for doc_id, text, host in rows:
        words, lines = split_on_whitespace(text), non_blank_lines(text)
        ngram_counts = Counter(ngrams := windows(words, 8))
        n_repeated_words = len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
        boilerplate_threshold = max(5, 0.01 * len(texts_by_host[host]))
        removed_lines = [
            line
            for line in lines
            if len(texts_by_host_line[host, normalize_line(line)])
            > boilerplate_threshold
        ]
        n_clean_words = len(words) - sum(
            len(split_on_whitespace(line)) for line in removed_lines
        )
        passes_filter = (
            not base_failed and n_clean_words >= 20 and 2 * n_clean_words >= len(words)
        )
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated_words,
        )
        yield doc_id, *metrics, base_failed, passes_filter, len(
            removed_lines
        ), n_clean_words


def test_report_matches_reference_implementation(spark, data_dir, stored):
    expected = list(reference_report(stored("documents", "doc_id", "text", "source")))
    assert any(row[-2] for row in expected) and any(row[5] for row in expected)
    assert_same_rows(collect_sorted_tuples(quality_report(spark, data_dir)), expected)


def test_handles_edge_case_rows(corpus, odd_texts, prose):
    phrase = prose(9)
    texts = [
        "a " * 8,
        "a " * 9,
        "a b\r\na b\na b\n \n \n<#>",
        f"{phrase} {prose(50)}\n{phrase}",
        "line of words\n" * 20_000,
    ]
    rows = [(*row, None) for row in [*odd_texts, *enumerate(texts)]]
    quality_df = judge_quality(corpus(rows))
    result_df = quality_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_clean_words",
    )
    assert_same_rows(collect_sorted_tuples(result_df), reference_report(rows))


def test_removes_boilerplate_per_host_and_drops_mostly_boilerplate_documents(
    corpus, prose
):
    footer = prose(30)
    duplicate_text = prose(40)
    bodies = [prose(40) for _ in range(8)]
    pages = [
        (n, f"{body}\n\n  Page {n * 7}  {footer}", None)
        for n, body in enumerate(bodies)
    ]
    low_content_pages = [
        (20, f"{prose(10)}\npage 1 {footer}", None),
        (21, f"{prose(25)}\nPAGE 2 {footer}", None),
    ]
    unchanged_pages = [
        (30, pages[0][1], "elsewhere"),
        *((40 + n, duplicate_text, None) for n in range(9)),
    ]
    expected = [(n, f"{body}\n", None) for n, body in enumerate(bodies)]
    filtered_df = filter_quality(
        corpus([*pages, pages[0], *low_content_pages, *unchanged_pages])
    )
    assert_same_rows(
        collect_sorted_tuples(filtered_df), [*expected, expected[0], *unchanged_pages]
    )


def test_boilerplate_threshold_scales_with_host_size_up_to_cap(corpus, prose):
    docs = corpus(
        [
            (n, prose(25) + "\ncommon" * (n < 12) + "\nrarer" * (n < 8))
            for n in range(20)
        ]
    )
    for max_line_documents, expected_removed in ((1_000, 12), (7, 20)):
        quality_df = judge_quality(
            docs,
            QualityRules(max_line_share=0.5, max_line_documents=max_line_documents),
        )
        assert (
            quality_df.selectExpr("sum(n_removed_lines)").first()[0] == expected_removed
        )

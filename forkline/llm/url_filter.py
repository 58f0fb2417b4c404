"""Allow or block pages by URL, using site rules first and falling back to a weighted term blocklist.

A single Aho-Corasick pass over each URL matches all terms. There is no shuffle, so skew from very
large hosts has no effect on performance.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkline.functions.columns import first_match
from forkline.llm.batches import make_row_udf
from forkline.llm.corpus import (
    restore_input_columns,
    alias_passthrough_columns,
    text_or_empty,
)

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Terms that on their own indicate adult, gambling, drug or piracy spam.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirls",
    "onlinecasino",
    "viagra",
    "cialis",
    "warez",
    "keygen",
)

# Terms that are harmless on their own but suspicious in combination.
SOFT_TERMS = (
    *("adult", "sex", "nude", "escort", "webcam", "dating"),
    *(
        "casino",
        "poker",
        "slots",
        "jackpot",
        "bet",
        "bets",
        "betting",
        "lottery",
        "bonus",
        "win",
    ),
    *(
        "pills",
        "pharmacy",
        "replica",
        "payday",
        "loans",
        "cheap",
        "free",
        "torrent",
        "crack",
        "spam",
    ),
)


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a lowercase host and its subdomains, limited to paths starting with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TermBlocklist:
    """Soft terms score 1 and strict terms `limit`. A URL is blocked if its distinct terms total at least `limit`."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Sequence[str] = SOFT_TERMS
    limit: int = 2


def judge_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add the `host` and `path` parsed from each row's `url`, and a `verdict` of `allow` or `block`.

    The longest matching rule sets the verdict and is recorded in `rule`; ties go to the first listed. If no
    rule matches, the verdict depends on the `score` of `strict_terms` and `soft_terms`. Terms are matched
    case-insensitively against the whole percent-decoded URL and must not be adjacent to a letter.

    A URL that is null or lacks `://` gets an empty host and path. Rows are evaluated independently, and
    other columns pass through unless an output column has the same name.
    """
    url = text_or_empty("url")
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    find_terms = make_row_udf(
        partial(_build_term_matcher, vocabulary),
        "strict_terms array<string>, soft_terms array<string>",
    )
    url_columns = {
        "host": host,
        "path": F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        "terms": find_terms(url.cast("binary")),
    }
    parsed = (
        alias_passthrough_columns(pages, "url")
        .withColumns(url_columns)
        .select("*", "terms.*", _best_matching_rule(rules).alias("best"))
    )

    score = vocabulary.limit * F.size("strict_terms") + F.size("soft_terms")
    term_verdict = F.when(score >= vocabulary.limit, "block").otherwise("allow")
    verdict_columns = {
        "rule": F.col("best.rule"),
        "verdict": F.coalesce("best.verdict", term_verdict),
        "score": score,
    }
    return restore_input_columns(
        parsed.withColumns(verdict_columns),
        pages,
        "host",
        "path",
        *verdict_columns,
        "strict_terms",
        "soft_terms",
    )


def _best_matching_rule(rules: Sequence[SiteRule]) -> Column:
    def matches_rule(rule: SiteRule) -> Column:
        return F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = first_match(
        (matches_rule(rule), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in longest_first
    )
    return best_match.cast("struct<rule: string, verdict: string>")


def _build_term_matcher(
    vocabulary: TermBlocklist,
) -> Callable[[bytes], tuple[list[str], list[str]]]:
    strict_terms = set(map(str.lower, vocabulary.strict))
    automaton = ahocorasick.Automaton()
    for term in strict_terms.union(map(str.lower, vocabulary.soft)):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_terms(url: bytes) -> tuple[list[str], list[str]]:
        text = f" {unquote(url).lower()} "
        matches = automaton.iter(text) if len(automaton) else ()
        terms = {
            term
            for end_index, term in matches
            if not (
                text[end_index - len(term)].isalpha() or text[end_index + 1].isalpha()
            )
        }
        return sorted(terms & strict_terms), sorted(terms - strict_terms)

    return find_terms

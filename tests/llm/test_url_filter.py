import re

from forkline.llm.queries import SITE_RULES, url_verdicts
from forkline.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    SiteRule,
    TermBlocklist,
    judge_urls,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_sorted_tuples
from tests.llm.helpers import ascii_lower


def reference_verdict(url):
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        rule
        for rule in SITE_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda candidate: len(candidate.name), default=None)
    terms = set(re.findall("[a-z]+", url.lower()))
    score = 2 * len(terms.intersection(STRICT_TERMS)) + len(
        terms.intersection(SOFT_TERMS)
    )
    return (
        host,
        path,
        rule and rule.name,
        rule.verdict if rule else "block" if score >= 2 else "allow",
        score,
    )


def collect_verdicts(frame, cases, *columns, **options):
    pages_df = frame("url string", [case[:1] for case in cases])
    return collect_sorted_tuples(
        judge_urls(pages_df, **options).select("url", *columns)
    )


def test_verdicts_match_reference_without_shuffle(spark, data_dir, stored):
    verdicts_df = url_verdicts(spark, data_dir)
    assert_same_rows(
        collect_sorted_tuples(verdicts_df),
        [
            (page_id, *reference_verdict(url))
            for page_id, url in stored("pages", "page_id", "url")
        ],
    )
    assert "Exchange" not in get_physical_plan(verdicts_df)


def test_longest_matching_rule_takes_precedence(frame):
    # Synthetic test URLs.
    cases = [
        (
            "https://A.Example.NET/en/xxx?q#f",
            "a.example.net",
            "/en/xxx",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("https://example.net?to=http://x.org/fr/", "example.net", "", None, "allow"),
        ("x://É.planet/\n", "É.planet", "/\n", None, "allow"),
        ("example.net/xxx", "", "", None, "block"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert_same_rows(
        collect_verdicts(
            frame, cases, "host", "path", "rule", "verdict", rules=SITE_RULES
        ),
        cases,
    )
    tied_rules = [SiteRule("block", "test", "/abc"), SiteRule("allow", "a.test", "/a")]
    assert collect_verdicts(
        frame, [("x://a.test/abc",)], "verdict", rules=tied_rules
    ) == [("x://a.test/abc", "block")]


def test_blocks_urls_with_one_strict_or_multiple_distinct_soft_terms(frame):
    # Synthetic test URLs.
    cases = [
        ("http://a.test/%58xX1", ["xxx"], [], "block"),
        ("http://free-bets.test/", [], ["bets", "free"], "block"),
        ("http://casino.test/casino/casino", [], ["casino"], "allow"),
        ("http://essex.test/specialist/winter/freeé", [], [], "allow"),
        ("http://a.test/" + "x/" * 200_000 + "warez", ["warez"], [], "block"),
    ]
    assert_same_rows(
        collect_verdicts(frame, cases, "strict_terms", "soft_terms", "verdict"), cases
    )
    assert {
        row[1]
        for row in collect_verdicts(
            frame, cases, "verdict", vocabulary=TermBlocklist((), ())
        )
    } == {"allow"}

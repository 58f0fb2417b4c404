import re

from forkline.llm.queries import secret_report
from forkline.llm.secret_scan import Ownership, redact_secrets, scan_secrets
from tests.comparison import assert_same_rows, collect_records, collect_sorted_tuples
from tests.llm.helpers import sha256

# All credentials in this module are fake test data.
HEX = "0f1e2d3c4b5a69788796a5b4c3d2"
ACCESS_KEY = "AKIA" + "TESTONLY01234567"
PREFIXED_TOKEN = "ghp_" + "madeUpForATest0123456789"

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def test_report_matches_reference_regex_scan(spark, data_dir, stored):
    expected = []
    for doc_id, text in stored("documents", "doc_id", "text"):
        spans = reference_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS),
                sha256(serialized_spans),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        [row[:6] for row in collect_sorted_tuples(secret_report(spark, data_dir))],
        expected,
    )


def test_spans_use_code_point_offsets_in_edge_case_rows(corpus, odd_texts):
    adversarial_text = f'\N{GRINNING FACE}é token=token: abcdefg Secret\' = "{HEX}" AKIA12 {ACCESS_KEY}{HEX} ſecret=abcdefg'
    rows = [
        *odd_texts,
        (1, adversarial_text),
        (1, adversarial_text),
        (1, HEX),
        (None, f"{HEX[:23]} {HEX}"),
        (2, f"é {HEX}" * 5_000),
    ]
    actual = [
        (
            row["doc_id"],
            [
                (secret["kind"], secret["start"], secret["end"])
                for secret in row["secrets"]
                if secret["certain"]
            ],
        )
        for row in collect_records(scan_secrets(corpus(rows)))
    ]
    assert_same_rows(actual, [(doc_id, reference_spans(text)) for doc_id, text in rows])


def test_ownership_distinguishes_examples_from_live_credentials(frame):
    multi_owner_rows = [
        (n, f"{HEX} {PREFIXED_TOKEN}A", f"repo{n}", f"owner{n % 6}") for n in range(12)
    ]
    single_owner_rows = [
        (
            100 + n,
            f"{ACCESS_KEY} {PREFIXED_TOKEN}B password=hunter",
            f"repo{n % 15}",
            None,
        )
        for n in range(30)
    ]
    docs = frame(
        "doc_id long, text string, repository string, owner string",
        multi_owner_rows + single_owner_rows,
    )
    fields = "kind", "verdict", "n_repositories", "n_owners"
    actual = {
        row["doc_id"]: (
            [tuple(map(secret.get, fields)) for secret in row["secrets"]],
            row["redacted_text"],
        )
        for row in collect_records(scan_secrets(docs, Ownership("repository", "owner")))
    }
    assert actual[0] == ([("hex", "example", 12, 6)], multi_owner_rows[0][1])
    assert actual[100] == (
        [
            ("access", "live", 15, 1),
            ("prefixed", "live", 15, 1),
            ("assign", "weak", 15, 1),
        ],
        "<SECRET> <SECRET> password=<SECRET>",
    )


def test_overlapping_secrets_are_redacted_once(frame):
    rows = [
        (1, f'é token = "x{HEX}y" ü {HEX}', 0),
        (2, "nothing here", 99),
        (3, None, None),
    ]
    expected_text = 'é token = "<SECRET>" ü <SECRET>'
    redacted_df = redact_secrets(
        frame("doc_id long, text string, n_chars long", rows), Ownership(owner="doc_id")
    )
    assert collect_sorted_tuples(redacted_df) == [
        (1, expected_text, len(expected_text)),
        *rows[1:],
    ]

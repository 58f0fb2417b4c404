"""Detect credentials and distinguish widely copied examples from owner-specific secrets.

Regex patterns extract candidates. The scan emits only each candidate's hash, never its value, and
counts distinct repositories and owners per hash across the corpus. A value published by many unrelated
owners is classified as a documentation example. A random-looking value with few owners is likely live.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forkline.functions.columns import let
from forkline.llm.corpus import (
    DOC_KEY,
    join_on_doc_key,
    resolve_input_column,
    with_doc_key,
    restore_input_columns,
    text_bytes,
    text_or_empty,
    replace_text,
)
from forkline.operators.skew import lookup
from forkline.sources.scratch import materialize


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one credential type. Capture group `group` holds the value and must end the match.

    Matches whose value is shorter than `min_length` are dropped. Matches of a `certain` pattern are
    always reported; others are reported only if the ownership and value heuristics classify them as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
    SecretPattern(
        "prefixed",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza)[\w-]{20,}",
        certain=False,
    ),
    SecretPattern(
        "opaque",
        r"(?<!\w)(?=\w{32})(?=\w*[a-z])(?=\w*[A-Z])[A-Za-z0-9]++(?!\w)",
        certain=False,
    ),
)

# Substrings commonly found in placeholder credentials.
PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|your|xxxx"
MIN_DISTINCT_CHARACTERS = 8
REDACTION_MASK = "<SECRET>"


@dataclass(frozen=True)
class Ownership:
    """Repository and owner column names, and the thresholds for classifying a value as an example.

    By default each document is treated as a repository owned by its source. Null counts as a distinct value.
    """

    repository: str = "doc_id"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def scan_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Add `redacted_text` and a `secrets` array, sorted by start offset and then by pattern order in `shapes`.

    Each secret has the `start` and `end` offsets of its match in code points, `kind`, `certain`,
    `n_repositories`, `n_owners`, and a `verdict` of `example`, `live` or `weak`. Matches of each kind are
    leftmost and non-overlapping. Null and empty texts have no matches; duplicate rows are counted once.
    """
    scanned_df = _with_secrets(docs, ownership, shapes)
    output_columns = {
        "secrets": F.coalesce("secrets", F.array()),
        "redacted_text": F.coalesce(_redact_text(), "text"),
    }
    return restore_input_columns(
        scanned_df.withColumns(output_columns), docs, *output_columns
    )


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Replace every non-example secret value with `REDACTION_MASK`, preserving all rows and columns."""
    return replace_text(_with_secrets(docs, ownership, shapes), docs, _redact_text())


def _with_secrets(
    docs: DataFrame, ownership: Ownership, shapes: Sequence[SecretPattern]
) -> DataFrame:
    keyed_df = with_doc_key(docs)
    repository, owner = (
        resolve_input_column(keyed_df, docs, name)
        for name in (ownership.repository, ownership.owner)
    )
    all_matches = F.concat(
        *(
            _extract_matches(secret_pattern, rank)
            for rank, secret_pattern in enumerate(shapes)
        )
    )
    indexed_match = F.posexplode(all_matches).alias("number", "match")
    exploded_df = keyed_df.select(
        *DOC_KEY, repository.alias("repository"), owner.alias("owner"), indexed_match
    )
    matches_df = materialize(exploded_df.select("*", "match.*").drop("match"))

    ownership_counts_df = (
        matches_df.filter("long_enough")
        .groupBy("digest", "owner")
        .agg(F.count_distinct(F.struct("repository")).alias("repositories"))
        .groupBy("digest")
        .agg(
            F.sum("repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
        )
    )
    has_many_owners = F.col("n_owners") >= ownership.example_owners
    is_example = has_many_owners & (
        F.col("n_repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("weak")
    )
    classified_df = lookup(
        _with_match_offsets(matches_df), ownership_counts_df, "digest"
    ).withColumn("verdict", verdict)
    return join_on_doc_key(
        keyed_df,
        _aggregate_by_document(classified_df.filter("certain OR verdict = 'live'")),
    )


def _extract_matches(secret_pattern: SecretPattern, rank: int) -> Column:
    """Return an array of a pattern's matches, each with its end offset relative to the previous match's end."""
    text = text_or_empty()
    pattern = F.lit(secret_pattern.pattern)

    def build_match_struct(segment: Column, match: Column, value: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(secret_pattern.kind).alias("kind"),
            F.lit(secret_pattern.certain).alias("certain"),
            F.length(segment).alias("advance"),
            F.octet_length(segment).alias("byte_advance"),
            F.length(match).alias("length"),
            F.octet_length(value).alias("value_bytes"),
            (F.length(value) >= secret_pattern.min_length).alias("long_enough"),
            _is_likely_live_secret(value).alias("looks_live"),
            F.unhex(F.sha2(value, 256)).alias("digest"),
        )

    parts = F.arrays_zip(
        F.split(text, secret_pattern.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, secret_pattern.group).alias("value"),
    )
    matched_parts = F.filter(parts, lambda part: part["match"].isNotNull())
    match_structs = F.transform(
        matched_parts,
        lambda part: build_match_struct(
            F.concat(part.gap, part.match), part.match, part.value
        ),
    )
    return F.when(text.rlike(secret_pattern.pattern), match_structs).otherwise(
        F.array()
    )


def _is_likely_live_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER_PATTERN)
        & has_enough_distinct_chars
    )


def _with_match_offsets(matches_df: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy(*DOC_KEY, "rank").orderBy("number")
    end_offsets = {
        "end": F.sum("advance").over(cumulative_window),
        "cut_end": F.sum("byte_advance").over(cumulative_window),
    }
    start_offsets = {
        "start": F.col("end") - F.col("length"),
        "cut_start": F.col("cut_end") - F.col("value_bytes"),
    }
    return (
        matches_df.drop("repository", "owner")
        .distinct()
        .withColumns(end_offsets)
        .withColumns(start_offsets)
        .filter("long_enough")
    )


def _aggregate_by_document(secrets_df: DataFrame) -> DataFrame:
    """Collect each document's secrets and the byte ranges retained before (`gaps`) and after (`tail`) its redactions."""
    should_redact = F.col("verdict") != "example"
    preceding_window = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("cut_start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_redaction_end = F.max(F.when(should_redact, F.col("cut_end")))
    starts_redaction = should_redact & F.coalesce(
        F.col("cut_start") > F.col("resume"), F.lit(True)
    )
    gap = F.struct(
        F.coalesce("resume", F.lit(0)).alias("start"), F.col("cut_start").alias("end")
    )
    secret = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "certain",
        "verdict",
        "n_repositories",
        "n_owners",
    )
    return (
        secrets_df.withColumn("resume", max_redaction_end.over(preceding_window))
        .groupBy(*DOC_KEY)
        .agg(
            F.transform(
                F.sort_array(F.collect_list(secret)), lambda x: x.dropFields("rank")
            ).alias("secrets"),
            F.sort_array(F.collect_list(F.when(starts_redaction, gap))).alias("gaps"),
            max_redaction_end.alias("tail"),
        )
    )


def _redact_text() -> Column:
    """Return the redacted text, or null if there is nothing to redact."""

    def apply_redactions(data: Column) -> Column:
        retained_segments = F.transform(
            "gaps",
            lambda gap: F.substr(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return F.concat_ws(
            REDACTION_MASK,
            retained_segments,
            F.substr(data, F.col("tail") + 1).cast("string"),
        )

    return F.when(F.col("tail").isNotNull(), let(text_bytes(), apply_redactions))

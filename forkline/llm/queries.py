"""Run each operator with its production settings on a folder of corpus tables and summarize the output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forkline.llm.chat import format_chats, extract_loss_text, parse_chat
from forkline.llm.corpus import read_table, text_or_empty
from forkline.llm.decontamination import find_contamination
from forkline.llm.exact_repeats import remove_exact_repeats
from forkline.llm.near_passages import remove_near_passages
from forkline.llm.packing import pack_documents
from forkline.llm.quality import METRIC_COLUMNS, judge_quality
from forkline.llm.secret_scan import scan_secrets
from forkline.llm.simhash import simhash_groups
from forkline.llm.token_files import read_token_files, write_token_files
from forkline.llm.url_filter import SiteRule, judge_urls
from forkline.sources.scratch import scratch_folder

SITE_RULES = (
    SiteRule("block", "net", "/"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("block", "example.com", "/de/"),
    SiteRule("allow", "org", "/fr/"),
)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count total words, words overlapping the benchmark and matched benchmark items per document."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""

    def filter_secrets(field: str, value: str | bool) -> Column:
        return F.filter("secrets", lambda secret: secret[field] == value)

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_secrets("kind", kind)).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(format_spans(filter_secrets("certain", True)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        *(
            _array_size(filter_secrets("verdict", verdict)).alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )


def near_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report near-duplicate word and span counts, source IDs and a hash of the retained text per document."""
    return remove_near_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_repeated_words",
        _array_size("repeated_spans").alias("n_spans"),
        F.col("source_ids").alias("source_doc_ids"),
        F.sha2(text_or_empty("clean_text"), 256).alias("kept_sha256"),
    )


def exact_repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of duplicate bytes removed and a hash of the retained bytes per document."""
    n_removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_exact_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed_bytes.alias("n_removed"),
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the URL filter result for each page."""
    evaluated = judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "score")


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash the recovered turns and the text used for training loss."""
    chats = format_chats(turns)
    parsed = chats.withColumns(
        {
            "turns": parse_chat(F.col("formatted")),
            "loss": extract_loss_text(F.col("segments")),
        }
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    return parsed.select(
        "conv_id",
        _array_size("turns").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(read_table(spark, folder, "documents")).drop("ids")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags."""
    evaluated = judge_quality(read_table(spark, folder, "documents"))
    return evaluated.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_clean_words",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in scratch storage, then read them back and return their index."""
    output_uri = scratch_folder(spark, "tokens").uri
    write_token_files(read_table(spark, folder, "documents"), output_uri, end_id=2)
    return read_token_files(spark, output_uri).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _array_size(values: Column | str) -> Column:
    return F.size(values).cast("long")

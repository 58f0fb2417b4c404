"""Tests that every operator handles empty input and columns that collide with its internal column names."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import forkline.llm
from forkline.llm.chat import format_chats
from forkline.llm.decontamination import decontaminate, find_contamination
from forkline.llm.exact_repeats import remove_exact_repeats
from forkline.llm.near_passages import remove_near_passages
from forkline.llm.packing import pack_documents
from forkline.llm.quality import filter_quality, judge_quality
from forkline.llm.secret_scan import redact_secrets, scan_secrets
from forkline.llm.simhash import drop_near_duplicates, simhash_groups
from forkline.llm.token_files import read_token_files, write_token_files
from forkline.llm.url_filter import judge_urls
from forkline.sources.scratch import scratch_folder
from tests.comparison import get_physical_plan, collect_sorted_tuples

COLUMNS = "doc_id long, text string, source string, url string, conv_id long, turn long, role string"


def against_one_item(operator):
    return lambda docs: operator(
        docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'test item' AS text")
    )


def through_token_files(docs):
    output_dir = scratch_folder(docs.sparkSession, "tokens").uri
    write_token_files(docs, output_dir, end_id=2)
    return read_token_files(docs.sparkSession, output_dir)


NATIVE_OPERATORS = [
    scan_secrets,
    redact_secrets,
    judge_quality,
    filter_quality,
    format_chats,
]
OPERATORS = [
    *NATIVE_OPERATORS,
    *map(against_one_item, [find_contamination, decontaminate]),
    *(simhash_groups, drop_near_duplicates, remove_near_passages, remove_exact_repeats),
    *(judge_urls, pack_documents, through_token_files),
]


@pytest.fixture(scope="module")
def working_names():
    """Return potential internal column names, extracted from string literals in the operators' source."""
    source_code = "".join(
        path.read_text() for path in Path(forkline.llm.__file__).parent.glob("*.py")
    )
    reserved_names = {*re.findall(r"(\w+) \w+", COLUMNS), "n_chars"}
    return sorted(
        {*re.findall(r'"([a-z_]+)"', source_code), "_input_1", "a.b `c`"}
        - reserved_names
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(
    frame, prose, working_names, operator
):
    # The password is fake test data.
    text = f"{prose(60)} test item password=abc123xyz"
    input_df = frame(
        COLUMNS,
        [
            (1, text, "a", "x://a/", 1, 0, "user"),
            (2, text, "b", None, 1, 1, "assistant"),
            [None] * 7,
        ],
    )
    baseline_df = operator(input_df)
    empty_df = operator(frame(COLUMNS, []))
    assert (
        empty_df.dtypes == baseline_df.dtypes and collect_sorted_tuples(empty_df) == []
    )

    wide_df = operator(
        input_df.select("*", *(F.lit("mine").alias(name) for name in working_names))
    )
    actual = wide_df.toArrow()
    assert sorted(map(str, actual.select(baseline_df.columns).to_pylist())) == sorted(
        map(str, baseline_df.toArrow().to_pylist())
    )
    passthrough_columns = actual.drop_columns(baseline_df.columns).to_pydict()
    assert all(set(values) == {"mine"} for values in passthrough_columns.values())
    assert set(passthrough_columns) == (
        set(working_names) - set(baseline_df.columns)
        if "url" in baseline_df.columns
        else set()
    )


@pytest.mark.parametrize("operator", NATIVE_OPERATORS)
def test_native_operators_need_no_python_worker(frame, operator):
    assert not re.search(
        "Python|Pandas|Arrow",
        get_physical_plan(operator(frame(COLUMNS, [(1, "a", "b", "c", 1, 0, "user")]))),
    )

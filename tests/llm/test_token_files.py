import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from forkline.llm.queries import token_file_index
from forkline.llm.simple8b import ESCAPE, decode, encode
from forkline.llm.token_files import MAGIC, read_token_files, write_token_files
from tests.comparison import assert_same_rows, collect_sorted_tuples
from tests.llm.helpers import document_order, token_bytes

TOKEN_IDS = st.integers(0, 32).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
) | st.integers(ESCAPE - 1, ESCAPE + 1)


def reference_listing(rows):
    start = 0
    for doc_id, text in sorted(rows, key=document_order):
        token_ids = token_bytes(text, 2)
        yield doc_id, start, len(token_ids) // 4, token_ids
        start += len(token_ids) // 4


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(TOKEN_IDS, st.sampled_from([1, 1, 2, 7, 130, 1024])), max_size=20
    ),
    st.data(),
)
def test_decodes_arbitrary_ranges_losslessly(runs, data):
    token_ids = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint32
    )
    start = data.draw(st.integers(0, len(token_ids)))
    stop = data.draw(st.integers(start, len(token_ids)))
    encoded = encode(token_ids)
    assert decode(encoded, 0, len(token_ids)).tolist() == token_ids.tolist()
    assert decode(encoded, start, stop).tolist() == token_ids[start:stop].tolist()


def test_simple8b_packs_maximum_ids_per_word():
    encoded = encode(np.array([0] * 240 + [1] * 60 + [5, 50_000, 6, 7], np.uint32))
    mixed_word = 12 << 60 | 7 << 45 | 6 << 30 | ESCAPE << 15 | 5
    assert encoded.words.view(np.uint64).tolist() == [0, 3 * 2**60 - 1, mixed_word]
    assert encoded.escape_words.view(np.uint64).tolist() == [15 << 60 | 50_000 - ESCAPE]


def test_corpus_round_trips(spark, data_dir, stored):
    expected = [
        (*entry, zlib.crc32(token_ids))
        for *entry, token_ids in reference_listing(
            stored("documents", "doc_id", "text")
        )
    ]
    assert_same_rows(collect_sorted_tuples(token_file_index(spark, data_dir)), expected)


def test_edge_case_rows_round_trip_across_multiple_files(
    spark, corpus, odd_texts, prose, configured, tmp_path
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rows = [*odd_texts, *((n - 50, prose(n)) for n in range(100))]
    output_dir = tmp_path / "token files"
    write_token_files(corpus(rows), str(output_dir), end_id=2, file_bytes=1_500)
    assert len(list(output_dir.glob("shards/*.s8b"))) > 8
    # Simulate a partial file left by a task that failed mid-write.
    (output_dir / "shards" / "0000000000-000000-lost.s8b").write_bytes(
        b"S8BIDS01 cut off"
    )

    expected = list(reference_listing(rows))
    assert_same_rows(
        collect_sorted_tuples(read_token_files(spark, str(output_dir))), expected
    )
    assert_same_rows(
        collect_sorted_tuples(read_token_files(spark, str(output_dir), -3, 10)),
        expected[47:61],
    )
    with pytest.raises(FileExistsError):
        write_token_files(corpus(rows), str(output_dir), end_id=2)


def test_rejects_file_truncated_at_frame_boundary(spark, corpus, prose, tmp_path):
    write_token_files(corpus([(1, prose(20))]), str(tmp_path), end_id=2)
    # Deliberately truncate the file to its magic header.
    (shard_path,) = tmp_path.glob("shards/*.s8b")
    shard_path.write_bytes(MAGIC)
    with pytest.raises(PythonException, match="holds 0 ids"):
        read_token_files(spark, str(tmp_path)).collect()

"""Read and write tokenised documents as Simple-8b encoded binary files, sorted by document id.

A dataset is a folder containing `shards/*.s8b` files and a Parquet `manifest` table, which records each
file's document id range and global token offset. Each file is a `MAGIC` header followed by frames of a
few megabytes. A frame contains the length-prefixed arrays of `_FrameDocuments` and `simple8b.EncodedIds`,
with all lengths and elements stored as little-endian 64-bit integers.

Each task attempt writes uniquely named files, and only successful attempts are recorded in the manifest,
so orphaned files from a lost executor are never read. Executors access the folder through `pyarrow.fs`.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forkline.llm.batches import build_binary_array, split_batches_by_bytes
from forkline.llm.corpus import DOC_KEY, NULL_DOC_ID, with_doc_key, text_bytes
from forkline.llm.simple8b import EncodedIds, decode, encode
from forkline.llm.tokenizing import TEXT_BYTES_PER_BATCH, Encoder, broadcast_tokenizer
from forkline.sources.storage import Folder

MAGIC = b"S8BIDS01"
FILE_BYTES = 256 * 2**20
_MANIFEST_SCHEMA = (
    "file string, first_doc long, last_doc long, n_docs long, n_tokens long"
)


class _FrameDocuments(NamedTuple):
    """Document metadata for one frame. `offsets` delimit each document's token ids."""

    doc: np.ndarray
    has_id: np.ndarray
    offsets: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Tokenise all rows into a new dataset, appending `end_id` to each. Null and empty texts produce only `end_id`.

    Rows are sorted by ascending `doc_id` with nulls last, then by text hash. Duplicate rows are
    preserved. Other columns are ignored. Raises `FileExistsError` if the folder already contains a dataset.
    """
    spark = docs.sparkSession
    root = Folder.at(spark, folder)
    if root.has("manifest") and (root / "manifest").count("*.parquet"):
        raise FileExistsError(f"{root.uri} already holds token files")
    shards_dir = root / "shards" if root.has("shards") else (root / "shards").create()

    texts_df = with_doc_key(docs).select(
        *DOC_KEY,
        F.col("doc_id").isNotNull().alias("has_id"),
        text_bytes().alias("text"),
    )
    write_partition = partial(
        _write_files,
        broadcast_tokenizer(spark, tokenizer_file),
        end_id,
        shards_dir.uri,
        file_bytes,
    )
    files_df = texts_df.orderBy(*DOC_KEY).mapInArrow(write_partition, _MANIFEST_SCHEMA)
    # File names sort in document order, and with one row per file the unpartitioned window stays small.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files_df.withColumn("start", start_offset).write.mode("append").parquet(
        (root / "manifest").uri
    )


def read_token_files(
    spark: SparkSession,
    folder: str,
    min_doc_id: int = -NULL_DOC_ID - 1,
    max_doc_id: int = NULL_DOC_ID,
) -> DataFrame:
    """Return each document's `doc_id`, global token offset `start`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Given a document id range, only the overlapping
    files are opened and only the matching blocks are decoded. Reading a file with missing ids raises an error.
    """
    root = Folder.at(spark, folder)
    manifest_df = spark.read.parquet((root / "manifest").uri)
    files_df = manifest_df.filter(
        (F.col("last_doc") >= min_doc_id) & (F.col("first_doc") <= max_doc_id)
    )
    partitioned_df = files_df.select("file", "start", "n_tokens").repartitionByRange(
        max(1, files_df.count()), "file"
    )
    read_partition = partial(_read_files, (root / "shards").uri, min_doc_id, max_doc_id)
    return partitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_files(
    tokenizer: Broadcast,
    end_id: int,
    folder: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    frames = _encode_frames(batches, Encoder(tokenizer.value), end_id)
    for file_index, first_frame in enumerate(frames):
        file_name = f"{TaskContext.get().partitionId():010}-{file_index:06}-{uuid.uuid4().hex}.s8b"
        n_docs = n_tokens = 0
        with filesystem.open_output_stream(f"{path}/{file_name}") as file:
            file.write(MAGIC)
            for documents, encoded in chain([first_frame], frames):
                for values in (*documents, *encoded):
                    file.write(
                        np.concatenate([[len(values)], values]).astype("<i8").tobytes()
                    )
                n_docs, n_tokens = (
                    n_docs + len(documents.doc),
                    n_tokens + documents.offsets[-1],
                )
                if file.tell() >= file_bytes:
                    break
        entry = file_name, first_frame[0].doc[0], documents.doc[-1], n_docs, n_tokens
        yield pa.record_batch(
            [[value] for value in entry],
            ["file", "first_doc", "last_doc", "n_docs", "n_tokens"],
        )


def _encode_frames(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[_FrameDocuments, EncodedIds]]:
    for batch in split_batches_by_bytes(batches, "text", TEXT_BYTES_PER_BATCH):
        ids, offsets = encoder.encode(batch["text"], end_id)
        yield _FrameDocuments(
            np.asarray(batch["doc"]), np.asarray(batch["has_id"]), offsets
        ), encode(ids)


def _read_files(
    folder: str, lowest: int, highest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        token_offset = entry["start"]
        for documents, encoded in _read_frames(filesystem, f"{path}/{entry['file']}"):
            begin = np.searchsorted(documents.doc, lowest)
            end = np.searchsorted(documents.doc, highest, "right")
            if begin < end:
                offsets = documents.offsets[begin : end + 1]
                ids = decode(encoded, offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents.doc[begin:end],
                            mask=documents.has_id[begin:end] == 0,
                        ),
                        "start": token_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": build_binary_array(ids, 4 * (offsets - offsets[0])),
                    }
                )
            token_offset += documents.offsets[-1]
        if (n_tokens := token_offset - entry["start"]) != entry["n_tokens"]:
            raise ValueError(
                f"{entry['file']} holds {n_tokens} ids, but the manifest lists {entry['n_tokens']}"
            )


def _read_frames(
    filesystem: fs.FileSystem, path: str
) -> Iterator[tuple[_FrameDocuments, EncodedIds]]:
    with filesystem.open_input_file(path) as file:

        def read_int64_array(length: int) -> np.ndarray:
            return np.frombuffer(file.read(8 * length), "<i8", count=length)

        def read_record[Record](record_type: type[Record]) -> Record:
            return record_type(
                *(
                    read_int64_array(int(read_int64_array(1)[0]))
                    for _ in record_type._fields
                )
            )

        if file.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        while file.tell() < file.size():
            yield read_record(_FrameDocuments), read_record(EncodedIds)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

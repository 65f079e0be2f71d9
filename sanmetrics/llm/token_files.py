"""Read and write token ids as Arrow stream files of fixed-length sequences.

A token directory contains the token files and ``manifest``, a Parquet table with one row per
file. Each row of a token file is one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids for a larger vocabulary.
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file.
- ``documents``: ``doc_id``, ``offset`` and ``n_tokens`` of the documents that start in the row.

Batches are uncompressed, so a memory-mapped file gives zero-copy access to any sequence.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8

from sanmetrics.llm.batches import (
    Columns,
    build_binary_array,
    resolve_file_system,
    build_list_array,
    map_partitions,
)
from sanmetrics.llm.corpus import sort_by_doc_id, partition_offset
from sanmetrics.llm.texts import sizes_to_bounds
from sanmetrics.llm.tokenization import Encoder
from sanmetrics.sources.folders import Folder

MANIFEST = "manifest"


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, sequence_length: int = 4096
) -> DataFrame:
    """Tokenize all texts into a new token directory, in id order, and return its manifest.

    Every row is a document, even with a duplicate or null id; null ids sort last. A null or empty
    text produces only the EOS token. Empty input gives an empty manifest. Each task attempt
    writes to a unique file name, and the manifest lists only files from successful attempts.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    target.make()
    texts = sort_by_doc_id(docs).withColumn("text", make_valid_utf8("text"))
    manifest = map_partitions(
        texts,
        partial(_write_file, encoder, target.uri, sequence_length),
        "part int, file string, n_tokens long, n_sequences long",
    )
    manifest = manifest.withColumn("first_token", partition_offset("n_tokens"))
    manifest = manifest.withColumn("first_sequence", partition_offset("n_sequences"))
    manifest.write.parquet(f"{target.uri}/{MANIFEST}")
    return spark.read.parquet(f"{target.uri}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's global token offset, excluding padding. ``ids`` holds unsigned
    32-bit little-endian integers.
    """
    uri = Folder(spark, folder).uri
    manifest = spark.read.parquet(f"{uri}/{MANIFEST}")
    partitioned_by_file = manifest.repartitionByRange(max(manifest.count(), 1), "part")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(partitioned_by_file, partial(_read_files, uri), schema)


class TokenFile:
    """Random access to the sequences of one local token file, for a training process."""

    def __init__(self, path: str):
        self._batches = list(pa.ipc.open_stream(pa.memory_map(str(path))))
        self._bounds = sizes_to_bounds([batch.num_rows for batch in self._batches])

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        index = range(len(self))[index]
        batch_idx = np.searchsorted(self._bounds, index, "right") - 1
        batch = self._batches[batch_idx]
        row = int(index - self._bounds[batch_idx])
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _iter_sequence_batches(
    encoder: Encoder, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's tokens into sequences, buffering the remainder between batches."""
    ids = np.empty(0, encoder.dtype)
    doc_ids = pa.array([], pa.int64())
    starts = sizes = np.empty(0, np.int64)

    def pack_sequences(n_ids: int, n_docs: int) -> pa.RecordBatch:
        padding = (0, -n_ids % length)
        row, offset = np.divmod(starts[:n_docs], length)
        fields = {
            "doc_id": doc_ids[:n_docs],
            "offset": offset,
            "n_tokens": sizes[:n_docs],
        }
        to_fixed_size_list = partial(
            pa.FixedSizeListArray.from_arrays, list_size=length
        )
        return pa.record_batch(
            {
                "input_ids": to_fixed_size_list(np.pad(ids[:n_ids], padding)),
                "attention_mask": to_fixed_size_list(
                    np.pad(np.ones(n_ids, bool), padding)
                ),
                "documents": build_list_array(row, -(-n_ids // length), **fields),
            }
        )

    for batch in batches:
        new_ids, bounds = encoder.encode(batch["text"])
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        starts, sizes = np.append(starts, bounds[:-1] + len(ids)), np.append(
            sizes, np.diff(bounds)
        )
        ids = np.append(ids, new_ids)
        if n_packed := len(ids) - len(ids) % length:
            n_started_docs = int(np.searchsorted(starts, n_packed))
            yield pack_sequences(n_packed, n_started_docs)
            ids, doc_ids = ids[n_packed:], doc_ids[n_started_docs:]
            starts, sizes = starts[n_started_docs:] - n_packed, sizes[n_started_docs:]
    if len(ids):
        yield pack_sequences(len(ids), len(starts))


def _write_file(
    encoder: Encoder, folder: str, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sequences = _iter_sequence_batches(encoder, length, batches)
    first_batch = next(sequences, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.arrows"
    fs, path = resolve_file_system(f"{folder}/{name}")
    n_tokens = n_sequences = 0
    with fs.open_output_stream(path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], sequences):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
            n_sequences += batch.num_rows
    yield {
        "part": [partition_id],
        "file": [name],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }


def _read_files(folder: str, manifests: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifests):
        fs, path = resolve_file_system(f"{folder}/{entry['file']}")
        with fs.open_input_stream(path) as source:
            yield from _iter_documents(pa.ipc.open_stream(source), entry)


def _iter_documents(
    batches: Iterator[pa.RecordBatch], entry: dict
) -> Iterator[Columns]:
    """Yield a file's documents, each as soon as its last token has been read."""
    ids = np.empty(0, "<u4")
    doc_ids = pa.array([], pa.int64())
    sizes = np.empty(0, np.int64)
    start = entry["first_token"]
    for batch in batches:
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        new_docs = batch["documents"].flatten()
        ids = np.append(ids, unpadded_ids.to_numpy())
        doc_ids = pa.concat_arrays([doc_ids, new_docs.field("doc_id")])
        sizes = np.append(sizes, new_docs.field("n_tokens").to_numpy())
        bounds = sizes_to_bounds(sizes)
        n_complete = int(np.searchsorted(bounds, len(ids), "right")) - 1
        yield {
            "doc_id": doc_ids[:n_complete],
            "start": start + bounds[:n_complete],
            "n_tokens": sizes[:n_complete],
            "ids": build_binary_array(ids, bounds[: n_complete + 1]),
        }
        ids = ids[bounds[n_complete] :]
        doc_ids = doc_ids[n_complete:]
        sizes = sizes[n_complete:]
        start += bounds[n_complete]
    if start != entry["first_token"] + entry["n_tokens"]:
        raise OSError(f"{entry['file']} does not hold the ids that the manifest lists")

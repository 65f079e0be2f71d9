"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass encodes each partition and counts its tokens. Prefix sums of those counts give each
document a global offset, and the second pass splits at sequence boundaries without shuffling ids.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import make_valid_utf8

from sanmetrics.llm.batches import (
    Columns,
    build_binary_array,
    build_list_array,
    map_batches,
    map_groups,
    map_partitions,
    columns_to_numpy,
)
from sanmetrics.llm.corpus import sort_by_doc_id, partition_offset
from sanmetrics.llm.texts import (
    sizes_to_bounds,
    flatten_to_bytes,
    run_start_mask,
    spread,
)
from sanmetrics.llm.tokenization import Encoder
from sanmetrics.session import broadcast_if_small, checkpoint

SEQUENCE_LENGTH = 4096

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " ids binary"
)


def pack_documents(
    docs: DataFrame, encoder: Encoder, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode documents, split them at sequence boundaries and return one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens from ``start``, and begins at
    ``offset`` in sequence ``sequence_id``. ``ids`` stores its token ids as little-endian uint32.
    Every sequence but the last is full, and the result does not depend on partitioning.

    Documents are ordered by id, nulls last. Duplicate rows are packed as separate documents. A
    null or empty text encodes to just the end-of-text token. Empty input produces no pieces.
    """
    texts = sort_by_doc_id(docs).withColumn("text", make_valid_utf8("text"))
    schema = "part int, before long, doc_id long, doc_tokens long, ids binary"
    encoded = checkpoint(
        map_partitions(texts, partial(_encode_partition, encoder), schema)
    )
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    base_offsets = checkpoint(
        partition_totals.select("part", partition_offset("total").alias("base"))
    )
    with_offsets = encoded.join(broadcast_if_small(base_offsets), "part")
    return map_batches(
        with_offsets,
        partial(_split_at_sequence_bounds, encoder.dtype, sequence_length),
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``input_ids`` and document ``boundaries``."""
    schema = (
        "sequence_id long, input_ids array<int>,"
        " boundaries array<struct<doc_id long, start long, offset long, length long>>"
    )
    return map_groups(
        pieces, "sequence_id", partial(_assemble_batch, sequence_length, pad_id), schema
    )


def _encode_partition(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batches:
        ids, bounds = encoder.encode(batch["text"])
        yield {
            "part": np.full(batch.num_rows, partition_id),
            "before": token_offset + bounds[:-1],
            "doc_id": batch["doc_id"],
            "doc_tokens": np.diff(bounds),
            "ids": build_binary_array(ids, bounds),
        }
        token_offset += len(ids)


def _split_at_sequence_bounds(
    dtype: np.dtype, length: int, batch: pa.RecordBatch
) -> Columns:
    base_offset, local_offset, doc_tokens = columns_to_numpy(
        batch, "base", "before", "doc_tokens"
    )
    doc_start = base_offset + local_offset
    doc_idx, piece_idx = spread(
        (doc_start + doc_tokens - 1) // length - doc_start // length + 1
    )
    doc_start = doc_start[doc_idx]
    doc_tokens = doc_tokens[doc_idx]
    sequence_id = doc_start // length + piece_idx
    piece_start = np.maximum(doc_start, sequence_id * length)
    piece_end = np.minimum(doc_start + doc_tokens, (sequence_id + 1) * length)
    ids = flatten_to_bytes(batch["ids"])[0].view(dtype).astype("<u4")
    return {
        "doc_id": batch["doc_id"].take(doc_idx),
        "start": piece_start - doc_start,
        "length": piece_end - piece_start,
        "doc_tokens": doc_tokens,
        "sequence_id": sequence_id,
        "offset": piece_start - sequence_id * length,
        "ids": build_binary_array(ids, sizes_to_bounds(piece_end - piece_start)),
    }


def _assemble_batch(length: int, pad_id: int, batch: pa.RecordBatch) -> Columns:
    batch = batch.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    sequence_id, offset, piece_lengths = columns_to_numpy(
        batch, "sequence_id", "offset", "length"
    )
    is_sequence_start = run_start_mask(sequence_id)
    row_idx = np.cumsum(is_sequence_start) - 1
    n_rows = int(is_sequence_start.sum())
    piece_idx, token_idx = spread(piece_lengths)
    ids = np.full(n_rows * length, pad_id, np.int32)
    ids[(row_idx * length + offset)[piece_idx] + token_idx] = flatten_to_bytes(
        batch["ids"]
    )[0].view("<u4")
    fields = {name: batch[name] for name in ("doc_id", "start", "offset", "length")}
    return {
        "sequence_id": sequence_id[is_sequence_start],
        "input_ids": pa.FixedSizeListArray.from_arrays(ids, length),
        "boundaries": build_list_array(row_idx, n_rows, **fields),
    }

"""Nearest neighbour search by inner product, implemented as a block matrix join.

Vectors are packed into blocks and quantised to int8. Multiplying two blocks' codes estimates a
tile of scores, and the quantisation errors give an error bound for each estimate. Only pairs
whose upper bound reaches the k-th best score are rescored in floating point and pushed to the
query's top-k heap. No true neighbour is pruned, so recall is 1.
"""

import heapq
import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from sanmetrics.llm.batches import Columns, map_groups, map_partitions
from sanmetrics.llm.corpus import is_unique
from sanmetrics.session import shuffle_partitions

VALUES_PER_BLOCK = 1 << 18
MAX_BLOCKS_PER_STRIPE = 64
_STRIPE_KEYS = ["dimensions", "stripe"]
_CELLS_PER_TILE = 1 << 19
_ROUNDING_TOLERANCE = 1e-12
_EXACT_FLOAT32_DIMENSIONS = 2**24 // 127**2

Heap = list[tuple[float, int]]


class QuantisedBlock(NamedTuple):
    """Same-dimension vectors, approximated as ``scale * code`` with L2 error at most ``error``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the double-precision inner product,
    and ties go to the smaller id. Each query is compared with all vectors of the same dimension,
    excluding its own id. Rows are skipped if the id is null, or if the vector is null, zero, or
    contains a null or non-finite value. Rows are deduplicated by id, keeping the minimum vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, _ = _build_blocks(queries, values_per_block)
    vector_blocks, n_blocks = _build_blocks(vectors, values_per_block)
    # Each task buffers one stripe of blocks and streams all queries, so vectors are not replicated.
    parallelism = min(n_blocks, shuffle_partitions(vectors.sparkSession))
    n_stripes = max(parallelism, math.ceil(n_blocks / MAX_BLOCKS_PER_STRIPE))
    stripes = vector_blocks.select(
        "dimensions",
        (col("block") % n_stripes).alias("stripe"),
        col("data").alias("vectors"),
    )
    query_replicas = query_blocks.withColumn(
        "stripe", expr(f"explode(sequence(0, {n_stripes - 1}))")
    )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    query_replicas, stripes = (
        df.repartition(n_stripes, *_STRIPE_KEYS) for df in (query_replicas, stripes)
    )
    tiles = query_replicas.join(stripes.hint("merge"), _STRIPE_KEYS)
    partial_schema = "query_id long, scores array<double>, ids array<long>"
    partial_top_k = map_partitions(tiles, partial(_search_stripes, k), partial_schema)
    output_schema = "query_id long, rank int, vec_id long, score double"
    return map_groups(
        partial_top_k, "query_id", partial(_merge_top_k, k), output_schema
    )


def quantise(ids: np.ndarray, vectors: np.ndarray) -> QuantisedBlock:
    """Quantise each non-zero vector to int8 and compute its quantisation error."""
    max_abs = np.abs(vectors).max(1).astype(float)
    scaled = vectors / max_abs[:, None] * 127
    codes, scales = np.rint(scaled), max_abs / 127
    norms = np.linalg.norm(scaled, axis=1) * scales
    errors = (
        np.linalg.norm(scaled - codes, axis=1) * scales + _ROUNDING_TOLERANCE * norms
    )
    return QuantisedBlock(ids, vectors, codes.astype(np.int8), scales, norms, errors)


def compute_score_bounds(
    queries: QuantisedBlock, block: QuantisedBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's inner product from the quantised vectors."""
    # NumPy multiplies floats far faster than integers, and these integer sums remain exact.
    dtype = (
        np.float32 if block.codes.shape[1] <= _EXACT_FLOAT32_DIMENSIONS else np.float64
    )
    products = queries.codes.astype(dtype) @ block.codes.astype(dtype).T
    estimate = products * np.outer(queries.scales, block.scales)
    error_coeffs = np.stack([queries.norms + queries.errors, queries.errors], 1)
    error_bound = error_coeffs @ np.stack([block.errors, block.norms])
    return estimate - error_bound, estimate + error_bound


def _build_blocks(rows: DataFrame, values_per_block: int) -> tuple[DataFrame, int]:
    # This also rejects null elements: with no match, array_contains returns null for such arrays.
    has_no_missing = ~array_contains("embedding", lit(math.nan).cast("float"))
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    rows = rows.select(col("vec_id").cast("long"), "embedding")
    valid_rows = rows.where(
        col("vec_id").isNotNull()
        & has_no_missing
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    if not is_unique(rows, "vec_id"):
        valid_rows = valid_rows.groupBy("vec_id").agg(
            F.min("embedding").alias("embedding")
        )
    with_dimensions = valid_rows.withColumn("dimensions", size("embedding"))
    n_blocks = math.ceil(
        (with_dimensions.agg(F.sum("dimensions")).first()[0] or 1) / values_per_block
    )
    with_block_id = with_dimensions.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
    )
    schema = "dimensions int, block int, data binary"
    return (
        with_block_id.groupBy("dimensions", "block").applyInArrow(
            _serialize_block, schema
        ),
        n_blocks,
    )


def _serialize_block(rows: pa.Table) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    values = rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = (values if values.dtype == np.float32 else values.astype(float)).reshape(
        len(ids), -1
    )
    buffer = io.BytesIO()
    np.savez(buffer, **quantise(ids, vectors)._asdict())
    group_key = rows.select(["dimensions", "block"]).slice(0, 1)
    return group_key.append_column("data", [[buffer.getvalue()]])


def _deserialize_block(data: bytes) -> QuantisedBlock:
    return QuantisedBlock(**np.load(io.BytesIO(data)))


def _search_stripes(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each query's top k in a stripe, reusing its heap across tiles to tighten pruning."""
    tiles = chain.from_iterable(batch.to_pylist() for batch in batches)
    for query_data, query_tiles in groupby(tiles, itemgetter("data")):
        queries = _deserialize_block(query_data)
        heaps: list[Heap] = [[] for _ in queries.ids]
        for tile in query_tiles:
            block = _deserialize_block(tile["vectors"])
            chunk_size = max(1, _CELLS_PER_TILE // len(block.ids))
            for start in range(0, len(heaps), chunk_size):
                query_chunk = QuantisedBlock(
                    *(field[start : start + chunk_size] for field in queries)
                )
                _update_heaps(query_chunk, block, heaps[start : start + chunk_size], k)
        ranked = [sorted(heap, reverse=True) for heap in heaps]
        yield {
            "query_id": queries.ids,
            "scores": [[score for score, _ in top_k] for top_k in ranked],
            "ids": [[-negated_id for _, negated_id in top_k] for top_k in ranked],
        }


def _update_heaps(
    queries: QuantisedBlock, block: QuantisedBlock, heaps: list[Heap], k: int
) -> None:
    lower, upper = compute_score_bounds(queries, block)
    not_self = queries.ids[:, None] != block.ids
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if len(block.ids) > k and np.isinf(thresholds).any():
        thresholds = np.maximum(
            thresholds, np.partition(np.where(not_self, lower, -np.inf), -k)[:, -k]
        )
    query_idx, vector_idx = np.nonzero(not_self & (upper >= thresholds[:, None]))
    scores = np.zeros(len(query_idx))
    # Sum in a fixed order so identical vectors get identical scores in every tile.
    for query_values, vector_values in zip(queries.vectors.T, block.vectors.T):
        scores += query_values[query_idx].astype(float) * vector_values[vector_idx]
    order = np.lexsort([block.ids[vector_idx], -scores, query_idx])
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    candidates = zip(
        query_idx[top_k].tolist(),
        scores[top_k].tolist(),
        block.ids[vector_idx[top_k]].tolist(),
    )
    for row, score, vec_id in candidates:
        push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
        push(heaps[row], (score, -vec_id))


def _merge_top_k(k: int, batch: pa.RecordBatch) -> Columns:
    results = []
    for query_id, stripes in groupby(batch.to_pylist(), itemgetter("query_id")):
        sorted_runs = [zip(stripe["ids"], stripe["scores"]) for stripe in stripes]
        top_k = islice(
            heapq.merge(*sorted_runs, key=lambda pair: (-pair[1], pair[0])), k
        )
        results += [(query_id, rank, *pair) for rank, pair in enumerate(top_k, 1)]
    column_names = ("query_id", "rank", "vec_id", "score")
    return {name: [row[i] for row in results] for i, name in enumerate(column_names)}

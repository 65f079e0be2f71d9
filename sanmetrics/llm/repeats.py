"""Exact substring deduplication: remove long byte strings that occur earlier in the corpus.

Column-wise suffix sorting takes one pass per byte of the longest string, so it works best on
short strings. The corpus is therefore split into collections of short segments:

1. Every window of ``min_length`` bytes selects an anchor, its minimum-hash n-gram. Windows with
   the same anchor position form a segment shorter than twice ``min_length``. Identical windows
   have identical anchors.
2. Segments whose anchor occurs more than once are shuffled by anchor and deduplicated. Leading
   and trailing windows that cannot match another segment are trimmed.
3. Each task builds the suffix array and LCP array of its segments (``collection_bwt``). Suffixes
   that share ``min_length`` bytes are the same window, and the earliest is its first occurrence.
4. All other windows of those segments are repeats, and their bytes are removed from the texts.

Identical texts are deduplicated beforehand. After that, hashes are only used to route segments,
and repeats are confirmed by comparing bytes.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    struct,
    when,
)

from sanmetrics.llm.batches import (
    Columns,
    build_binary_array,
    build_list_array,
    map_batches,
    map_groups,
    map_partitions,
    columns_to_numpy,
)
from sanmetrics.llm.collection_bwt import build_suffix_array
from sanmetrics.llm.corpus import (
    add_row_key,
    find_exact_duplicates,
    restore_columns,
    exclude_keys,
)
from sanmetrics.llm.texts import (
    sizes_to_bounds,
    sliding_uint64,
    flatten_to_bytes,
    gather,
    mix64,
    run_start_mask,
    hash_spans,
    spread,
    winnow,
)
from sanmetrics.operators.skew import lookup_join
from sanmetrics.session import checkpoint, new_scratch_path, shuffle_partitions

MIN_LENGTH = 100
MAX_SEGMENTS_PER_ANCHOR = 50_000
TEXT_BYTES_PER_BUCKET = 8 << 20
SEGMENTS_PER_CHUNK = 1 << 15
WINDOWS_PER_CORE = 8

# A segment's location in its text, packed into one integer: ``count`` windows starting at byte
# ``first``, with the anchor at offset ``skip``. All bits are inverted if the anchor is a hot key.
_LOCATION_DTYPE = np.dtype([("first", "<i4"), ("count", "<i2"), ("skip", "<i2")])
# ``uses`` holds an anchor's per-batch segment count on its first segment, and 0 on the others.
_SEGMENT_DTYPE = np.dtype(
    [("anchor", "<i8"), ("key", "<i8"), ("place", "<i8"), ("uses", "<u4")]
)
_REMOVAL_SCHEMA = "kept binary, spans array<struct<start long, end long>>"


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    segments_per_anchor: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is in a window of ``min_length`` bytes that also
    occurs earlier, either in a document with a smaller id or in the same document. Matches are
    computed on the original input, may overlap, and never cross documents. Spans are maximal,
    zero-based and end-exclusive.

    Null text is treated as empty. Every row is a document: null ids sort last, and one of two
    identical rows is a repeat of the other. To limit skew, anchors with more than
    ``segments_per_anchor`` segments are partitioned by window, which does not change the result.
    """
    keyed_docs = add_row_key(docs.select("doc_id", "text"))
    deduped = _with_repeats_removed(
        keyed_docs, min_length, segments_per_anchor, whole_characters=False
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return deduped.select("row.doc_id", n_bytes, "cut.spans", "cut.kept")


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from each text, preserving other columns.

    Characters only partly covered by a span are kept, so texts remain valid UTF-8. Rows whose
    text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    deduped = _with_repeats_removed(
        add_row_key(docs), min_length, MAX_SEGMENTS_PER_ANCHOR, whole_characters=True
    )
    retained = deduped.where("length(cut.kept) > 0 OR size(cut.spans) = 0")
    text = when(col("text").isNotNull(), col("cut.kept").cast("string"))
    return restore_columns(retained.withColumn("text", text), docs)


def _with_repeats_removed(
    docs: DataFrame, length: int, segments_per_anchor: int, whole_characters: bool
) -> DataFrame:
    if not 8 <= length < 2**15:
        raise ValueError("min_length must be from 8 to 32767")
    texts = find_exact_duplicates(docs)
    duplicates = texts.where("key != original")
    n_bytes = texts.agg(F.sum("n_bytes")).first()[0] or 0
    shared = _find_shared_segments(
        exclude_keys(docs, duplicates), n_bytes, length, segments_per_anchor
    )
    segments = map_partitions(
        docs.join(shared, "key"),
        partial(_materialize_segments, length),
        "anchor long, key long, first int, skip int, bytes binary",
    )
    find_first = partial(
        _find_first_occurrences, length, new_scratch_path(docs.sparkSession)
    )
    first_occurrences = map_groups(
        segments, "anchor", find_first, "key long, first int, count int"
    )

    # A window is a repeat if exactly one run covers it: either a shared segment not cancelled by
    # a first occurrence, or the full text of a duplicate document.
    duplicate_runs = duplicates.selectExpr(
        "key", "0 AS first", f"n_bytes - {length - 1} AS count"
    )
    runs = (
        first_occurrences.unionByName(duplicate_runs.where("count > 0"))
        .repartition("key")
        .groupBy("key")
    )
    runs = runs.agg(collect_list(struct("first", "count")).alias("runs"))

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(text: pa.Array, shared: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_spans(text, shared, runs, length, whole_characters)

    annotated = docs.join(shared, "key", "left").join(runs, "key", "left")
    # Mark the UDF nondeterministic so a downstream filter does not make Spark evaluate it twice.
    return annotated.withColumn(
        "cut", remove_spans_udf.asNondeterministic()("text", "shared", "runs")
    )


def _find_shared_segments(
    docs: DataFrame, n_bytes: int, length: int, segments_per_anchor: int
) -> DataFrame:
    """Collect each document's segments with a non-unique anchor into the ``shared`` column."""
    n_buckets = max(
        4 * shuffle_partitions(docs.sparkSession),
        math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET),
    )
    find_segments = partial(_find_segments, length, n_buckets)
    # A segment's bucket depends on its batch, so sort to give retried tasks the same batches.
    texts = docs.select("key", "text").sortWithinPartitions("key")
    bucketed = map_batches(texts, find_segments, "bucket long, segments binary")
    schema = "anchor long, key long, place long, uses long"
    shared = checkpoint(map_groups(bucketed, "bucket", _filter_shared_segments, schema))
    hot_anchors = (
        shared.where(col("uses") > segments_per_anchor).select("anchor").distinct()
    )
    hot_anchors = checkpoint(hot_anchors.withColumn("crowded", lit(True)))
    flagged = lookup_join(shared, hot_anchors, ["anchor"], "left")
    locations = flagged.selectExpr("key", "if(crowded, ~place, place) AS place")
    return (
        locations.repartition("key")
        .groupBy("key")
        .agg(collect_list("place").alias("shared"))
    )


def _anchor_bytes(length: int) -> int:
    return max(8, length // 3 // 8 * 8)


def _find_segments(length: int, n_buckets: int, batch: pa.RecordBatch) -> Columns:
    """Find a batch's segments and pack their metadata, without text, into one row per bucket."""
    data, bounds = flatten_to_bytes(batch["text"])
    anchor_size = _anchor_bytes(length)
    minimizers = winnow(sliding_uint64(data), bounds, length, anchor_size)
    anchors = hash_spans(data, minimizers.at, np.full(len(minimizers.at), anchor_size))
    first = minimizers.first - bounds[minimizers.text]
    locations = np.rec.fromarrays(
        [first, minimizers.count, minimizers.at - minimizers.first],
        dtype=_LOCATION_DTYPE,
    )
    segments = np.zeros(len(anchors), _SEGMENT_DTYPE)
    segments["anchor"], segments["place"] = anchors.view(np.int64), locations.view(
        np.int64
    )
    segments["key"] = batch["key"].to_numpy()[minimizers.text]
    _, first_indices, anchor_counts = np.unique(
        anchors, return_index=True, return_counts=True
    )
    segments["uses"][first_indices] = anchor_counts
    # Only the segment carrying the count is bucketed by anchor. The rest are known to be shared,
    # so any bucket works.
    salt = mix64((segments["key"] + first // SEGMENTS_PER_CHUNK).view(np.uint64))
    partition_key = np.where(segments["uses"] > 0, anchors, salt)
    buckets = (partition_key % np.uint64(n_buckets)).view(np.int64)
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    payloads = build_binary_array(segments[order], np.append(bucket_starts, len(order)))
    return {"bucket": buckets[order[bucket_starts]], "segments": payloads}


def _filter_shared_segments(batch: pa.RecordBatch) -> Columns:
    segments = flatten_to_bytes(batch["segments"])[0].view(_SEGMENT_DTYPE)
    _, anchor_idx = np.unique(segments["anchor"], return_inverse=True)
    counts = np.bincount(anchor_idx, segments["uses"]).astype(np.int64)[anchor_idx]
    is_shared = (counts > 1) | (segments["uses"] == 0)
    return {
        **{name: segments[name][is_shared] for name in _SEGMENT_DTYPE.names},
        "uses": counts[is_shared],
    }


def _decode_locations(
    shared: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, location and hot-anchor flag of each segment."""
    packed = shared.flatten().to_numpy()
    locations = np.where(packed < 0, ~packed, packed).view(_LOCATION_DTYPE)
    return shared.value_parent_indices().to_numpy(), locations, packed < 0


def _materialize_segments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the shared segments with their bytes, in chunks because they overlap heavily."""
    for batch in batches:
        data, bounds = flatten_to_bytes(batch["text"])
        text_idx, locations, is_hot = _decode_locations(batch["shared"])
        for chunk_start in range(0, len(text_idx), SEGMENTS_PER_CHUNK):
            chunk = slice(chunk_start, chunk_start + SEGMENTS_PER_CHUNK)
            key = batch["key"].to_numpy()[text_idx[chunk]]
            text_start = bounds[text_idx[chunk]]
            yield _materialize_chunk(
                length, data, key, text_start, locations[chunk], is_hot[chunk]
            )


def _materialize_chunk(
    length: int,
    data: np.ndarray,
    key: np.ndarray,
    text_start: np.ndarray,
    locations: np.ndarray,
    is_hot: np.ndarray,
) -> Columns:
    """Deduplicate segments and split those with hot anchors into single windows keyed by hash."""
    first, count, anchor_offset = (
        locations[name].astype(np.int64) for name in _LOCATION_DTYPE.names
    )

    def extract_bytes(starts: np.ndarray, counts: np.ndarray) -> pa.Array:
        sizes = counts + length - 1
        return build_binary_array(gather(data, starts, sizes), sizes_to_bounds(sizes))

    distinct = _deduplicate_strings(
        extract_bytes(text_start + first, count), key, first
    )
    segment_idx, window_offset = spread(np.where(is_hot, count, 1)[distinct])
    segment_idx = distinct[segment_idx]
    start = (text_start + first)[segment_idx] + window_offset
    is_split = is_hot[segment_idx]
    anchor_offset = np.where(is_split, 0, anchor_offset[segment_idx])
    anchor = hash_spans(
        data, start + anchor_offset, np.where(is_split, length, _anchor_bytes(length))
    )
    return {
        "anchor": anchor.view(np.int64),
        "key": key[segment_idx],
        "first": first[segment_idx] + window_offset,
        "skip": anchor_offset,
        "bytes": extract_bytes(start, np.where(is_split, 1, count[segment_idx])),
    }


def _deduplicate_strings(
    strings: pa.Array, key: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Return the row index of each distinct string's first occurrence, in corpus order."""
    order = np.lexsort([first, key])
    _, first_indices = np.unique(
        strings.dictionary_encode().indices.to_numpy()[order], return_index=True
    )
    return order[np.sort(first_indices)]


def _find_first_occurrences(length: int, folder: str, batch: pa.RecordBatch) -> Columns:
    """Return the runs of windows that are the first occurrence of their bytes."""
    batch = batch.take(
        _deduplicate_strings(batch["bytes"], *columns_to_numpy(batch, "key", "first"))
    )
    key, first, anchor_offset = columns_to_numpy(batch, "key", "first", "skip")
    data, bounds = flatten_to_bytes(batch["bytes"])
    low, high = _find_candidate_windows(data, bounds, anchor_offset, length)
    candidate_rows = np.flatnonzero(low < high)
    sizes = (high - low)[candidate_rows] + length - 1
    strings = gather(data, bounds[candidate_rows] + low[candidate_rows], sizes)
    string_idx, starts, ends = _find_earliest_windows(
        strings, sizes_to_bounds(sizes), length, folder
    )

    # Windows outside a segment's candidate range are always first occurrences.
    all_rows = np.arange(len(key))
    row = candidate_rows[string_idx]
    starts = np.concatenate([low[row] + starts, np.zeros_like(low), high])
    ends = np.concatenate([low[row] + ends, low, np.diff(bounds) - length + 1])
    row, starts, ends = np.stack([np.r_[row, all_rows, all_rows], starts, ends])[
        :, starts < ends
    ]
    return {"key": key[row], "first": first[row] + starts, "count": ends - starts}


def _find_candidate_windows(
    data: np.ndarray, bounds: np.ndarray, anchor_offset: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of windows in each segment that may also occur in another segment.

    Windows at a similar distance from the anchor overlap in most of their bytes, called their
    core. If no other segment has that core, those windows can skip suffix sorting.
    """
    n_windows = np.diff(bounds) - length + 1
    first_core = (anchor_offset - n_windows + 1) // WINDOWS_PER_CORE
    row, core_idx = spread(anchor_offset // WINDOWS_PER_CORE - first_core + 1)
    last_window = anchor_offset[row] - (first_core[row] + core_idx) * WINDOWS_PER_CORE
    core_hashes = hash_spans(
        data,
        bounds[row] + last_window,
        np.full(len(row), length - WINDOWS_PER_CORE + 1),
    )
    is_shared = pd.Series(core_hashes).duplicated(keep=False).to_numpy()
    low = n_windows.copy()
    high = np.zeros_like(n_windows)
    np.minimum.at(low, row[is_shared], last_window[is_shared] - WINDOWS_PER_CORE + 1)
    np.maximum.at(high, row[is_shared], last_window[is_shared] + 1)
    return low.clip(0), high.clip(low, n_windows)


def _find_earliest_windows(
    data: np.ndarray, bounds: np.ndarray, length: int, folder: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of first-occurrence windows."""
    suffix_array, lcp = build_suffix_array(data, bounds, length, folder)
    earliest = np.minimum.reduceat(suffix_array, np.flatnonzero(lcp < length))
    is_first = np.zeros(len(data), bool)
    is_first[earliest] = True
    is_first &= np.arange(len(data)) + length <= np.repeat(bounds[1:], np.diff(bounds))
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    string_idx = np.searchsorted(bounds, starts, "right") - 1
    return string_idx, starts - bounds[string_idx], ends - bounds[string_idx]


def _remove_spans(
    texts: pa.Array,
    shared: pa.ListArray,
    runs: pa.ListArray,
    length: int,
    whole_characters: bool,
) -> pa.StructArray:
    """Remove the bytes of windows covered by either a shared segment or a run, but not both."""
    data, bounds = flatten_to_bytes(texts)
    text_idx, locations, _ = _decode_locations(shared)
    first, count = columns_to_numpy(
        pa.RecordBatch.from_struct_array(runs.flatten()), "first", "count"
    )
    run_starts = bounds[np.append(text_idx, runs.value_parent_indices())] + np.append(
        locations["first"], first
    )
    endpoints = [run_starts, run_starts + np.append(locations["count"], count)]
    endpoints, endpoint_counts = np.unique(
        np.concatenate(endpoints), return_counts=True
    )
    start, end = endpoints[endpoint_counts % 2 == 1].reshape(-1, 2).T
    end = end + length - 1
    text_idx = np.searchsorted(bounds, start, "right") - 1
    is_new_span = run_start_mask(text_idx) | (start > np.roll(end, 1))
    start = start[is_new_span]
    end = end[np.roll(is_new_span, -1)]
    text_idx = text_idx[is_new_span]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, [False] * 3)
        for _ in range(3):
            start = start + is_continuation_byte[start]
            end = end - is_continuation_byte[end]

    run_lengths = np.diff(
        np.stack([start, end], 1).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    n_removed = np.bincount(text_idx, end - start, len(texts)).astype(np.int64)
    spans = build_list_array(
        text_idx, len(texts), start=start - bounds[text_idx], end=end - bounds[text_idx]
    )
    kept_bytes = build_binary_array(
        kept_bytes, bounds - sizes_to_bounds(n_removed)
    ).cast(pa.binary())
    return pa.StructArray.from_arrays([kept_bytes, spans], ["kept", "spans"])

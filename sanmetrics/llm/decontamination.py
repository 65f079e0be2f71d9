"""Detect benchmark contamination in a corpus by winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). Each window of words is fingerprinted by its minimum k-gram hash, so identical windows
always share a fingerprint. Matching fingerprints are expanded to the windows that selected them
and compared word for word, so hash collisions cannot cause false positives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    sort_array,
    split,
    struct,
)

from sanmetrics.llm.batches import (
    Columns,
    build_binary_array,
    build_list_array,
    map_batches,
)
from sanmetrics.llm.corpus import add_row_key, restore_columns, exclude_keys
from sanmetrics.llm.texts import (
    split_ascii_words,
    sizes_to_bounds,
    gather,
    hash_ngrams,
    winnow,
)
from sanmetrics.operators.skew import lookup_join
from sanmetrics.session import checkpoint

WINDOW_WORDS = 10
GRAMS_PER_WINDOW = 4
PREFILTER_BITS = 1 << 26

_WINDOW_KEYS = ["fingerprint", "words"]
_SPANS_SCHEMA = "array<struct<start long, end long>>"
_FINGERPRINTS_SCHEMA = (
    "prints array<struct<fingerprint long, first long, size int, passage string>>"
)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` per row of ``docs``.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    A benchmark window is ``window`` consecutive words of an item (``item_id``, ``text``), or the
    whole item if it is shorter. ``spans`` are the maximal word ranges covered by matching windows
    (zero-based, end-exclusive), and ``n_hit`` counts those words. ``item_ids`` holds the distinct
    IDs of matching items as sorted strings; items with a null ID still match but are not listed.

    Null and empty texts have no words. Duplicate rows and null IDs are preserved. An empty
    benchmark produces no matches.
    """
    item_fingerprints = _fingerprint_items(benchmark, window)
    word_counts, matches = _find_matches(
        add_row_key(docs.select("doc_id", "text")), item_fingerprints, window
    )
    # Many items can share a window, such as a prompt, so look up each window once per document.
    item_windows = checkpoint(
        _expand_to_windows(item_fingerprints)
        .select(*_WINDOW_KEYS, "item_id")
        .distinct()
    )
    matched_items = lookup_join(
        matches.select("key", *_WINDOW_KEYS).distinct(), item_windows, _WINDOW_KEYS
    )
    item_ids = matched_items.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    joined = word_counts.join(_merge_spans(matches), "key", "left").join(
        item_ids, "key", "left"
    )
    return joined.select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array().cast(_SPANS_SCHEMA)).alias("spans"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which ``detect_contamination`` finds a match, preserving all columns."""
    keyed_docs = add_row_key(docs)
    _, matches = _find_matches(
        keyed_docs, _fingerprint_items(benchmark, window), window
    )
    return restore_columns(
        exclude_keys(keyed_docs, matches.select("key").distinct()), docs
    )


def _fingerprint_items(items: DataFrame, window: int) -> DataFrame:
    """Return the benchmark's fingerprints, each with its ``item_id`` and surrounding passage."""
    items = items.select(
        col("item_id").cast("string"), make_valid_utf8("text").alias("text")
    )
    schema = f"item_id string, n_words long, {_FINGERPRINTS_SCHEMA}"
    fingerprints = map_batches(
        items, partial(_fingerprint_batch, window, None, None), schema
    )
    return checkpoint(fingerprints.select("item_id", inline("prints")))


def _find_matches(
    docs: DataFrame, item_fingerprints: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and every occurrence of a benchmark window in ``docs``."""
    sizes = [row.size for row in item_fingerprints.select("size").distinct().collect()]
    texts = docs.select("key", "row.doc_id", make_valid_utf8("text").alias("text"))
    schema = f"key long, doc_id long, n_words long, {_FINGERPRINTS_SCHEMA}"
    doc_fingerprints = map_batches(
        texts,
        partial(_fingerprint_batch, window, sizes, _build_prefilter(item_fingerprints)),
        schema,
    )
    doc_fingerprints = checkpoint(doc_fingerprints)
    lookup_df = checkpoint(item_fingerprints.select("fingerprint").distinct())
    candidates = lookup_join(
        doc_fingerprints.select("key", inline("prints")), lookup_df, ["fingerprint"]
    )
    item_windows = checkpoint(
        _expand_to_windows(item_fingerprints).select(*_WINDOW_KEYS).distinct()
    )
    return doc_fingerprints.drop("prints"), lookup_join(
        _expand_to_windows(candidates), item_windows, _WINDOW_KEYS
    )


def _build_prefilter(item_fingerprints: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap that filters out most non-matching fingerprints before the join."""
    bits = item_fingerprints.select(
        pmod("fingerprint", lit(PREFILTER_BITS)).cast("int").alias("bit")
    )
    cells = bits.groupBy(shiftright("bit", 6).alias("cell"))
    cell_masks = cells.agg(
        expr("bit_or(shiftleft(1L, bit & 63))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(PREFILTER_BITS // 64, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _fingerprint_batch(
    window: int,
    sizes: list[int] | None,
    sieve: np.ndarray | None,
    batch: pa.RecordBatch,
) -> Columns:
    """Compute winnowing fingerprints for a batch of documents or benchmark items.

    Documents use every window size in ``sizes`` and are prefiltered by the ``sieve`` bitmap.
    For items, both are None, and the window size is the item's word count, capped at ``window``.
    """
    words = split_ascii_words(batch["text"])
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    capped_sizes = np.minimum(n_words, window)
    results = [np.empty((5, 0), np.int64)]
    for size in set(capped_sizes.tolist()) - {0} if sizes is None else sizes:
        ngram_size = max(size - GRAMS_PER_WINDOW + 1, min(size, GRAMS_PER_WINDOW))
        ngram_hashes = hash_ngrams(hashes, ngram_size)
        text_idx, ngram_idx, first, count = winnow(
            ngram_hashes, words.bounds, size, ngram_size
        )
        fingerprints = ngram_hashes[ngram_idx].view(np.int64) ^ size
        if sieve is None:
            mask = capped_sizes[text_idx] == size
        else:
            mask = (
                sieve[(fingerprints & (PREFILTER_BITS - 1)) >> 6] >> (fingerprints & 63)
                & 1
                == 1
            )
        selected = [column[mask] for column in (text_idx, fingerprints, first, count)]
        results.append(np.stack([*selected, np.full(mask.sum(), size)]))
    results = np.concatenate(results, 1)
    text_idx, fingerprints, first, count, size = results[
        :, np.argsort(results[0], kind="stable")
    ]
    last = first + count + size - 2
    n_bytes = words.starts[last] + words.sizes[last] - words.starts[first]
    passages = build_binary_array(
        gather(words.data, words.starts[first], n_bytes), sizes_to_bounds(n_bytes)
    )
    fields = {
        "fingerprint": fingerprints,
        "first": first - words.bounds[text_idx],
        "size": size,
    }
    return {
        **dict(zip(batch.schema.names, batch.columns)),
        "n_words": n_words,
        "prints": build_list_array(
            text_idx, batch.num_rows, **fields, passage=passages
        ),
    }


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Explode fingerprints into their source windows, with ``start``, ``end`` and ``words``."""
    tokenized = fingerprints.withColumn("passage", split("passage", " +"))
    exploded = tokenized.withColumn(
        "step", expr("explode(sequence(0, size(passage) - size))")
    )
    return exploded.withColumns(
        {
            "start": expr("first + step"),
            "end": expr("first + step + size"),
            "words": expr("array_join(slice(passage, step + 1, size), ' ')"),
        }
    ).drop("first", "size", "passage", "step")


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("opens", col("start") > prev_max_end)
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window_spec))
    spans = with_span_ids.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )

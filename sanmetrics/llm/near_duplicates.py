"""Near-duplicate detection using locality-sensitive hashing (LSH) of BagMinHash signatures.

1. Exact duplicates are merged, so each distinct text is bucketed only once.
2. Documents that match on a band share a bucket. Buckets are split into tiles of bounded size.
   Within a tile, the exact multiset overlap is computed for pairs with similar enough signatures.
   A tile emits only edges that merge two classes, never all matching pairs.
3. A multi-tile bucket then mostly holds a single class, or documents that only share a template.
   Its remaining pairs are also compared, unless shingles unique to a document rule out a match.

Bucket sizes are not capped. A pair at the 0.8 threshold has a false negative probability below one
in a million, and a pair below the threshold is never linked directly.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from sanmetrics.analytics.graph import find_connected_components
from sanmetrics.llm.bag_minhash import build_shingle_bags, compute_signatures
from sanmetrics.llm.batches import Columns, map_batches, map_groups, columns_to_numpy
from sanmetrics.llm.corpus import (
    add_row_key,
    find_exact_duplicates,
    restore_columns,
    exclude_keys,
)
from sanmetrics.llm.texts import mix64, run_start_mask
from sanmetrics.operators.skew import lookup_join, salted_join
from sanmetrics.session import checkpoint

# Each band packs four 16-bit components into one 64-bit integer.
COMPONENTS_PER_BAND = 4
_MARGIN_STDDEVS = 5.5
_ROUNDING_TOLERANCE = 1e-12
_SUM_TOLERANCE = 1e-6
_SIGNATURE_SCHEMA = "key long, bands array<long>"


class SimilarityConfig(NamedTuple):
    """Match criteria, LSH banding and tile size for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    tile_rows: int = 256


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` and ``is_first`` (first row in its class).

    Two documents match if their texts are equal, or if the weighted Jaccard similarity of their
    shingle multisets meets the threshold, ignoring case and punctuation. Classes are the connected
    components of the match graph, and ``class_id`` is the minimum ``doc_id`` in each.

    Null texts are treated as empty. A text without words matches only exact duplicates. If any id
    is null or duplicated, all rows are still included and classes are numbered in id order.
    """
    keyed_docs = add_row_key(docs.select("doc_id", "text"))
    classes = keyed_docs.select("key", "row.doc_id").join(
        _assign_classes(keyed_docs, similarity), "key"
    )
    return classes.selectExpr("doc_id", "class_id", "key = class_id AS is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each class from ``find_duplicate_classes``, with all its columns."""
    keyed_docs = add_row_key(docs)
    return restore_columns(
        exclude_keys(
            keyed_docs, _assign_classes(keyed_docs, similarity).where("key != class_id")
        ),
        docs,
    )


def _assign_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    exact_duplicates = find_exact_duplicates(docs)
    texts = docs.select("key", make_valid_utf8("text").alias("text"))
    # Computing signatures for exact duplicates is cheaper than shuffling all texts to drop them.
    signatures = map_batches(
        texts, partial(_compute_band_hashes, similarity), _SIGNATURE_SCHEMA
    )
    signatures = checkpoint(
        signatures.join(exact_duplicates.where("key = original"), "key", "left_semi")
    )
    members = _get_bucket_members(signatures)
    skewed_members = members.where(col("n_members") > similarity.tile_rows)

    # Shuffle all texts once, keeping only those in a candidate pair or a skewed bucket.
    candidates = _filter_candidate_rows(
        _build_bucket_tiles(members, similarity), signatures, similarity
    )
    required_rows = candidates.unionByName(
        skewed_members.select("key").distinct(), allowMissingColumns=True
    )
    rows_with_text = checkpoint(required_rows.join(texts, "key"))
    roots = _find_verified_components(
        rows_with_text.where("tile IS NOT NULL"), similarity
    )
    classes = _relabel(
        exact_duplicates.select("key", col("original").alias("class_id")), roots
    )
    if skewed_members.isEmpty():
        return classes

    texts = rows_with_text.where("tile IS NULL").select("key", "text")
    skewed_members = _filter_by_shingle_overlap(skewed_members, texts, similarity)
    skewed_members = checkpoint(
        _relabel(skewed_members.withColumn("class_id", col("key")), roots)
    )
    signatures = map_batches(
        texts, partial(_compute_band_hashes, similarity), _SIGNATURE_SCHEMA
    )
    candidates = _filter_candidate_rows(
        build_cross_class_tiles(skewed_members, similarity), signatures, similarity
    )
    return _relabel(
        classes, _find_verified_components(candidates.join(texts, "key"), similarity)
    )


def _relabel(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with the root of its connected component."""
    joined = lookup_join(
        df, roots.withColumnRenamed("node", "class_id"), ["class_id"], "left"
    )
    return joined.withColumn("class_id", coalesce("root", "class_id")).drop("root")


def _compute_band_hashes(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> Columns:
    bags = build_shingle_bags(batch["text"], similarity.shingle_words)
    has_words = np.diff(bags.bounds) > 0
    signatures = compute_signatures(bags, similarity.n_bands * COMPONENTS_PER_BAND)[
        has_words
    ]
    bands = mix64(signatures.view(np.uint64)).astype(np.uint16).view(np.int64)
    return {
        "key": batch["key"].filter(has_words),
        "bands": pa.FixedSizeListArray.from_arrays(bands.ravel(), similarity.n_bands),
    }


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of all LSH buckets with more than one document."""
    entries = signatures.select("key", posexplode("bands").alias("band", "value"))
    entries = entries.select("key", "band", xxhash64("band", "value").alias("bucket"))
    bucket_sizes = (
        entries.groupBy("bucket").agg(count("*").alias("n_rows")).where("n_rows > 1")
    )
    bucket_sizes = bucket_sizes.withColumn("n_members", col("n_rows"))
    return checkpoint(salted_join(entries, bucket_sizes, ["bucket"]))


def _block_id(count_col: str, tile_rows: int) -> Column:
    return pmod(xxhash64("key", "bucket"), ceil(col(count_col) / tile_rows))


def _build_bucket_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member to one tile. Splits differ by bucket, so large classes stay connected."""
    tile = xxhash64("bucket", _block_id("n_members", similarity.tile_rows)).alias(
        "tile"
    )
    return members.select(
        tile, "band", "key", expr("key AS class_id"), lit(0).alias("side")
    )


def build_cross_class_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles that put two bucket members on opposite sides if a match could merge classes.

    At least one must be outside the bucket's largest class, and at least one must be ``is_core``.
    Core members of the minority classes are therefore compared with all members, and non-core
    ones with the core members of the largest class.
    """
    class_counts = members.groupBy("bucket", "class_id").agg(
        count("*").alias("n"), count_if("is_core").alias("n_core")
    )
    bucket_stats = class_counts.groupBy("bucket").agg(
        F.max(struct("n", "class_id", "n_core")).alias("largest"),
        F.sum("n").alias("n_rows"),
        F.sum("n").alias("n_all"),
        F.sum("n_core").alias("n_core"),
    )
    members = salted_join(members, bucket_stats.where("n_all > largest.n"), ["bucket"])
    is_minority = expr("class_id != largest.class_id")
    is_core = col("is_core")
    n_all = col("n_all")
    n_largest_core = col("largest.n_core")
    n_minority_core = col("n_core") - n_largest_core
    n_minority_noncore = n_all - col("largest.n") - n_minority_core

    def build_assignment(
        grid: int, side: int, n_same_side: Column, n_other_side: Column
    ) -> Column:
        position_cols = (lit(grid).alias("grid"), lit(side).alias("side"))
        return struct(
            *position_cols, n_same_side.alias("n_own"), n_other_side.alias("n_facing")
        )

    assignments = array(
        when(is_minority & is_core, build_assignment(0, -1, n_minority_core, n_all)),
        build_assignment(0, 1, n_all, n_minority_core),
        when(
            is_minority & ~is_core,
            build_assignment(1, -1, n_minority_noncore, n_largest_core),
        ),
        when(
            ~is_minority & is_core,
            build_assignment(1, 1, n_largest_core, n_minority_noncore),
        ),
    )
    block_id = _block_id("n_own", similarity.tile_rows)
    other_block_ids = sequence(lit(0), ceil(col("n_facing") / similarity.tile_rows) - 1)
    exploded = members.select("*", inline(assignments)).where("n_facing > 0")
    exploded = exploded.withColumns(
        {"own": block_id, "facing": explode(other_block_ids)}
    )
    block_pair = expr("if(side < 0, array(own, facing), array(facing, own))")
    tile = xxhash64("bucket", "grid", block_pair).alias("tile")
    return exploded.select(tile, "band", "key", "class_id", "side")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep ``members`` that overlap enough with other ``texts`` to match, and add ``is_core``.

    At threshold ``t``, both texts in a match share at least ``t`` of their shingle weight, and the
    smaller shares at least ``2t / (1 + t)``. A text is core if its overlap with all other texts
    combined reaches the latter bound. Templated pages with their own unique content are not core,
    so they need not be compared with each other.
    """
    compute_weights = partial(_compute_shingle_weights, similarity.shingle_words)
    shingles = map_batches(
        texts, compute_weights, "key long, shingle long, share double"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n"), F.min("key").alias("key"), F.min("share").alias("share")
    )
    unique_weights = (
        shingle_stats.where("n = 1").groupBy("key").agg(F.sum("share").alias("private"))
    )
    shared_weight = 1 - coalesce("private", lit(0.0)) + _SUM_TOLERANCE
    t = similarity.threshold
    candidates = members.join(unique_weights, "key", "left").where(shared_weight >= t)
    return candidates.withColumn("is_core", shared_weight >= 2 * t / (1 + t)).drop(
        "private"
    )


def _compute_shingle_weights(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    bags = build_shingle_bags(batch["text"], shingle_words)
    sizes = np.diff(bags.bounds)
    return {
        "key": np.repeat(batch["key"].to_numpy(), sizes),
        "shingle": bags.shingles.view(np.int64),
        "share": bags.counts / np.repeat(bags.totals(), sizes),
    }


def _filter_candidate_rows(
    tiles: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the rows of ``tiles`` whose signature is similar to another in the same tile."""
    schema = f"tile long, band int, class_id long, side int, {_SIGNATURE_SCHEMA}"
    select_rows = partial(_select_paired_rows, similarity)
    return map_groups(tiles.join(signatures, "key"), "tile", select_rows, schema)


def _find_verified_components(
    tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify pairs using the texts in ``tiles`` and return connected components of class ids."""
    edges = map_groups(
        tiles, "tile", partial(_verify_pairs, similarity), "node long, root long"
    )
    # Checkpoint first, because a retried task may connect the same rows with different edges.
    return find_connected_components(checkpoint(edges).distinct(), [])


def _find_candidate_pairs(
    similarity: SimilarityConfig, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs to verify. Each is emitted only for its first matching band."""
    tile, band, class_id, side = columns_to_numpy(
        batch, "tile", "band", "class_id", "side"
    )
    bands = batch["bands"].flatten().to_numpy().reshape(len(tile), -1)
    components = bands.view(np.uint16)
    expected_matches = components.shape[1] * similarity.threshold
    min_matches = expected_matches - _MARGIN_STDDEVS * math.sqrt(
        expected_matches * (1 - similarity.threshold)
    )
    rows_after = np.searchsorted(tile, tile, "right") - np.arange(len(tile)) - 1
    pair_chunks = [np.empty((2, 0), np.int64)]
    for offset in range(1, rows_after.max() + 1):
        left = np.flatnonzero(rows_after >= offset)
        right = left + offset
        left = left[
            (side[left] + side[right] == 0) & (class_id[left] != class_id[right])
        ]
        left = left[(bands[left] == bands[left + offset]).argmax(1) == band[left]]
        left = left[
            (components[left] == components[left + offset]).sum(1) >= min_matches
        ]
        pair_chunks.append(np.stack([left, left + offset]))
    pairs = np.concatenate(pair_chunks, 1)
    return tuple(pairs[:, np.argsort(pairs[0], kind="stable")])


def _select_paired_rows(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    rows = batch.take(np.union1d(*_find_candidate_pairs(similarity, batch)))
    return dict(zip(rows.schema.names, rows.columns))


def _verify_pairs(similarity: SimilarityConfig, batch: pa.RecordBatch) -> Columns:
    """Verify candidate pairs by exact overlap, skipping pairs that are already connected."""
    left, right = _find_candidate_pairs(similarity, batch)
    bags = build_shingle_bags(batch["text"], similarity.shingle_words)
    totals = bags.totals()
    class_ids = batch["class_id"].to_numpy()
    roots = class_ids.copy()
    group_starts = np.flatnonzero(run_start_mask(left))
    for row, candidates in zip(
        left[group_starts].tolist(), np.split(right, group_starts[1:])
    ):
        candidates = candidates[roots[candidates] != roots[row]]
        if len(candidates):
            intersection = bags.overlaps(row, candidates)
            union = totals[row] + totals[candidates] - intersection
            matches = candidates[
                intersection / union >= similarity.threshold - _ROUNDING_TOLERANCE
            ]
            roots_to_merge = roots[np.append(matches, row)]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return {"node": class_ids[class_ids != roots], "root": roots[class_ids != roots]}

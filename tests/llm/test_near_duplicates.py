"""Test BagMinHash against exact weighted Jaccard, and clustering against all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from sanmetrics.llm.bag_minhash import Bags, compute_signatures
from sanmetrics.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
    build_cross_class_tiles,
)
from sanmetrics.llm.texts import sizes_to_bounds, mix64
from tests.llm.rows import collect_by_id, make_numbered_docs, generate_text, table


def bag_of(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return Counter(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
    )


def brute_force_clusters(texts):
    bags, cluster_ids = list(map(bag_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = (bags[a] & bags[b]).total()
        is_similar = overlap and 5 * overlap >= 4 * (
            bags[a].total() + bags[b].total() - overlap
        )
        if is_similar or (texts[a] or "") == (texts[b] or ""):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if label == max_id else label for label in cluster_ids
            ]
    return cluster_ids


def compute_cluster_ids(spark, texts, config=SimilarityConfig()):
    rows_by_id = collect_by_id(
        find_duplicate_classes(make_numbered_docs(spark, texts), config)
    )
    return [rows_by_id[doc_id].class_id for doc_id in range(len(texts))]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1], [2]),
        ([5], [7]),
        ([1000, 3, 0], [700, 0, 90]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
        (list(range(40)), list(range(40, 0, -1))),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(left, right):
    weights = np.tile([left, right], (200, 1))
    element_ids = (
        np.arange(weights.size // 2, dtype=np.uint64).reshape(200, -1).repeat(2, 0)
    )
    bags = Bags(
        mix64(element_ids[weights > 0]),
        weights[weights > 0],
        sizes_to_bounds((weights > 0).sum(1)),
    )
    signatures = compute_signatures(bags, 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(1)
    jaccard = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    expected_std = np.sqrt(jaccard * (1 - jaccard) / 128)
    assert estimates.mean() == pytest.approx(
        jaccard, abs=4 * expected_std / np.sqrt(200)
    )
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_clusters_match_brute_force(spark):
    base = generate_text(1, 200)
    words = generate_text(2, 400).split()
    texts = [
        *(apply_random_edits(base, n, n) for n in range(9)),
        *(" ".join(words[n : n + 100]) for n in range(0, 300, 8)),
        *(generate_text(3, n) for n in (84, 104)),
        *(generate_text(4, n) for n in (83, 104)),
        *("la la la la " * n for n in (10, 11, 30)),
        *(generate_text(5, 30_000) + f" {generate_text(n, 300)}" for n in (6, 7)),
        generate_text(5, 2000) + " " + generate_text(8, 2000),
        *(base.upper().replace(" ", ", "), "Two words", "two WORDS!", "two"),
        *(None, "", "?", "?", "!"),
    ]
    expected = brute_force_clusters(texts)
    assert expected[47] == expected[48] and expected[49] != expected[50]
    assert compute_cluster_ids(spark, texts) == expected


def test_splitting_buckets_into_tiles_preserves_clusters(spark):
    base = generate_text(1, 120)
    passage = generate_text(2, 90)
    texts = [apply_random_edits(base, 1 + n % 4, n) for n in range(40)]
    texts += [f"{passage} {generate_text(100 + n // 2, 25)} end{n}" for n in range(30)]
    texts += [f"{passage} {generate_text(200 + n, 25)}" for n in range(20)] + [
        base
    ] * 50
    random.Random(0).shuffle(texts)
    assert compute_cluster_ids(
        spark, texts, SimilarityConfig(tile_rows=4)
    ) == brute_force_clusters(texts)


def test_templated_pages_cluster_transitively_through_bare_template(spark):
    linked_template = generate_text(1, 104)
    unlinked_template = generate_text(2, 104)
    texts = [
        f"{linked_template} {generate_text(100 + n, 13 + n % 15)}" for n in range(45)
    ] + [linked_template]
    texts += [f"{unlinked_template} {generate_text(200 + n, 14)}" for n in range(30)]
    texts += [f"{unlinked_template} {generate_text(300 + n, n)}" for n in (12, 13)]
    expected = brute_force_clusters(texts)
    assert sorted(Counter(expected).values())[-3:] == [1, 2, 40]
    assert compute_cluster_ids(spark, texts, SimilarityConfig(tile_rows=2)) == expected


def make_bucket_df(spark, n_members, class_id_expr, is_core_expr):
    columns = (f"{class_id_expr} AS class_id", f"{is_core_expr} AS is_core")
    return spark.range(n_members).selectExpr(
        "7L AS bucket", "0 AS band", "id AS key", *columns
    )


def test_tiles_contain_exactly_the_cross_cluster_candidate_pairs(spark):
    members = make_bucket_df(spark, 40, "if(id < 15, 0, id)", "id % 3 = 0")
    tiles = build_cross_class_tiles(members, SimilarityConfig(tile_rows=4)).toPandas()
    pairs = (
        tiles[tiles.side < 0]
        .merge(tiles[tiles.side > 0], on="tile")
        .query("key_x != key_y")
    )
    expected = {
        (a, b) for a, b in combinations(range(40), 2) if b >= 15 and a * b % 3 == 0
    }
    assert {tuple(sorted(pair)) for pair in zip(pairs.key_x, pairs.key_y)} == expected


@pytest.mark.parametrize(("n_core", "n_rows"), [(0, 0), (1, 51_200 + 200)])
def test_tile_row_count_scales_linearly_for_templated_pages(spark, n_core, n_rows):
    members = make_bucket_df(spark, 51_200, "id", f"id < {n_core}")
    assert build_cross_class_tiles(members, SimilarityConfig()).count() == n_rows


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (None, text),
        (4, text + " more"),
        (4, text + " more"),
        (4, "other"),
        (None, None),
    ]
    docs = table(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(rows[2:])


def test_empty_table(spark):
    assert find_duplicate_classes(table(spark, [])).count() == 0

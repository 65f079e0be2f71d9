"""Tests for the array primitives and row keys shared by all operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sanmetrics.llm.batches import map_groups
from sanmetrics.llm.corpus import add_row_key, find_exact_duplicates, restore_columns
from sanmetrics.llm.texts import (
    GOLDEN_GAMMA,
    split_ascii_words,
    sizes_to_bounds,
    split_unicode_words,
    winnow,
)
from tests.llm.rows import make_numbered_docs, table

TEXTS = st.lists(
    st.none() | st.text("aZ9 _\n\0éÉ漢—", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_are_consistent(texts):
    words = split_ascii_words(pa.array(["skipped", *texts])[1:])
    actual = [
        bytes(words.data[start : start + size])
        for start, size in zip(words.starts, words.sizes)
    ]
    expected = [
        re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
        for text in texts
    ]
    assert [
        actual[low:high] for low, high in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_char_spans_are_code_point_offsets_within_each_text():
    words = split_unicode_words(pa.array(["漢字 x", "«Été»—𝒳y z"]))
    start, end = words.char_spans(np.array([2, 3]), np.array([2, 4]))
    assert (start.tolist(), end.tolist()) == ([1, 6], [4, 10])


def test_winnowing_selects_leftmost_minimum_hash_per_window():
    rng = np.random.default_rng(0)
    bounds = sizes_to_bounds([0, 11, 12, 40_000, 3, 30_000])
    keys = rng.integers(0, 6, bounds[-1]).astype(np.uint64)
    hashes = ((keys * GOLDEN_GAMMA) >> 32).tolist()
    expected = {
        start: (text_idx, min(range(start, start + 9), key=hashes.__getitem__))
        for text_idx, (low, high) in enumerate(zip(bounds, bounds[1:]))
        for start in range(low, high - 11)
    }
    fingerprints = list(zip(*winnow(keys, bounds, 12, 4)))
    actual = {
        first + n: (text_idx, pos)
        for text_idx, pos, first, count in fingerprints
        for n in range(count)
    }
    assert actual == expected
    assert len(fingerprints) == len(set(expected.values()))


def test_row_keys_equal_ids_unless_any_id_is_null_or_duplicated(spark):
    assert {
        row.key for row in add_row_key(table(spark, [(-4, "a"), (9, None)])).collect()
    } == {-4, 9}
    docs = table(spark, [(None, "a"), (7, "b"), (7, "b"), (2, None), (None, "a")])
    rows = add_row_key(docs).orderBy("key").collect()
    assert [row.row.doc_id for row in rows] == [2, 7, 7, None, None]
    assert len({row.key for row in rows}) == 5
    assert restore_columns(add_row_key(docs), docs).columns == docs.columns


def test_find_exact_duplicates_treats_null_as_empty(spark):
    rows = find_exact_duplicates(
        add_row_key(make_numbered_docs(spark, ["é", None, "é", "", "e"]))
    ).collect()
    assert sorted((row.key, row.original, row.n_bytes) for row in rows) == [
        (0, 0, 2),
        (1, 1, 0),
        (2, 0, 2),
        (3, 1, 0),
        (4, 4, 1),
    ]


def test_map_groups_passes_complete_groups_across_batch_boundaries(spark):
    def count_by_group(batch):
        groups, counts = np.unique(batch["group"].to_numpy(), return_counts=True)
        return {"group": groups, "n": counts}

    df = spark.range(300_000).selectExpr("id % 12 AS group")
    actual = map_groups(df, "group", count_by_group, "group long, n long").collect()
    assert sorted(actual) == [(group, 25_000) for group in range(12)]

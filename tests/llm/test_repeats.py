"""Test column-wise suffix sorting and substring deduplication against naive implementations."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sanmetrics.llm.collection_bwt import build_suffix_array
from sanmetrics.llm.repeats import remove_repeats, find_repeated_spans
from sanmetrics.llm.texts import sizes_to_bounds
from tests.llm.rows import collect_by_id, make_numbered_docs, generate_text, table


def reference_repeat_removal(texts, min_length):
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                repeat_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(b for b, is_repeat in zip(data, repeat_mask) if not is_repeat),
            )
        )
    return results


def assert_removal_matches_reference(docs, texts, min_length, **options):
    rows_by_id = collect_by_id(find_repeated_spans(docs, min_length, **options))
    results = [
        (row.n_bytes, row.spans, row.kept) for _, row in sorted(rows_by_id.items())
    ]
    assert results == reference_repeat_removal(texts, min_length)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab\0", max_size=12).map(str.encode), max_size=7),
    st.sampled_from([3, 300]),
    st.sampled_from([1, 5, 1000]),
)
@example([bytes(range(256)), bytes(range(254))], 100, 1000)
@example([bytes(range(254))] * 2, 255, 1000)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, strings, max_lcp, block_size
):
    work_dir = tmp_path_factory.mktemp("passes")
    data = b"".join(strings)
    bounds = sizes_to_bounds([len(string) for string in strings])
    expected = sorted(
        (data[start:string_end], start)
        for string_start, string_end in zip(bounds, bounds[1:])
        for start in range(string_start, string_end)
    )
    suffixes = [b"", *(suffix for suffix, _ in expected)]
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    suffix_array, lcp = build_suffix_array(
        np.frombuffer(data, np.uint8), bounds, max_lcp, str(work_dir), block_size
    )
    assert suffix_array.tolist() == [start for _, start in expected]
    assert lcp.tolist() == expected_lcp
    assert not list(work_dir.iterdir())


@pytest.mark.parametrize("segments_per_anchor", [50_000, 3])
def test_removal_matches_brute_force(spark, segments_per_anchor):
    passage = generate_text(1, 80)
    line = generate_text(2, 12)
    texts = [
        f"{generate_text(3, 30)}|{passage}|{generate_text(4, 30)}",
        f"<{passage[:99]}>",
        f"<{passage[200:300]}>",
        passage[:100] + passage[300:400],
        passage[:60],
        passage[60:130],
        *("a" * 99, "a" * 100, "a" * 500, "ab" * 300, "漢字é" * 40, None, ""),
        f"{generate_text(5, 20_000)} {passage} {generate_text(5, 40)}",
        *(
            f"{generate_text(10 + n % 9, 4)}\n{line}\n{generate_text(30 + n, 15)}"
            for n in range(30)
        ),
        *[generate_text(6, 50)] * 20,
    ]
    docs = make_numbered_docs(spark, texts)
    assert_removal_matches_reference(
        docs, texts, 100, segments_per_anchor=segments_per_anchor
    )


def test_handles_dense_repeats_in_random_text(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(300))) for _ in range(80)]
    assert_removal_matches_reference(make_numbered_docs(spark, texts), texts, 16)


def test_handles_long_runs_with_one_segment_per_window(spark):
    actual = find_repeated_spans(
        make_numbered_docs(spark, ["x" * 1_000_000, "word " * 200_000])
    ).collect()
    assert sorted(row[2:] for row in actual) == [
        ([(1, 10**6)], b"x"),
        ([(5, 10**6)], b"word "),
    ]


def test_removal_matches_brute_force_on_external_corpus(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert_removal_matches_reference(
        docs, [row.text for row in docs.orderBy("doc_id").collect()], 100
    )


def test_removal_preserves_valid_utf8_and_columns(spark):
    passage = generate_text(1, 40)
    # On each side of the passage, the two documents' characters share one of their two UTF-8 bytes.
    rows = [
        (1, f"é{passage}é"),
        (2, f"©{passage}è"),
        (3, None),
        (4, ""),
        (None, passage),
    ]
    docs = table(spark, [*rows, (5, generate_text(2, 40)), (5, generate_text(2, 40))])
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    texts = {doc_id: row.text for doc_id, row in collect_by_id(deduplicated_df).items()}
    assert texts == {1: rows[0][1], 2: "©è", 3: None, 4: "", 5: generate_text(2, 40)}


def test_empty_table_and_null_text(spark):
    assert find_repeated_spans(table(spark, [])).count() == 0
    assert find_repeated_spans(make_numbered_docs(spark, [None])).collect() == [
        (0, 0, [], b"")
    ]

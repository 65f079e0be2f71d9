"""Test segments against a brute-force reference, and scores on injected passages and held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sanmetrics.llm import queries
from sanmetrics.llm.toxicity import (
    drop_toxic,
    find_maximal_segments,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.rows import collect_by_id, make_numbered_docs, generate_text, table

# Nonsense words used as placeholders for insults.
INSULTS = ["zorgling", "vuxxy", "quözz"]
NON_TOXIC_WORDS = generate_text(0, 300).split()
LABEL_OPTIONS = {"columns": ("doc_id", "toxic"), "types": (pa.int64(), pa.int32())}


def generate_non_toxic_text(seed, n_words):
    return " ".join(random.Random(seed).choices(NON_TOXIC_WORDS, k=n_words))


def reference_segments(scores, low, high):
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(low, high)
        for b in range(a + 1, high + 1)
    ]
    total, _, a, b = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *reference_segments(scores, low, a),
        (a, b - 1, total),
        *reference_segments(scores, b, high),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_non_toxic_text(n, 80) for n in range(900)]
    texts[::5] = [
        f"{text} {INSULTS[n % 3]} {INSULTS[n % 2]}" for n, text in enumerate(texts)
    ][::5]
    labels = [(n, int(n % 5 == 0)) for n in range(901)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    return train_toxicity_model(
        make_numbered_docs(spark, [*texts, None]),
        table(spark, labels, **LABEL_OPTIONS),
        800,
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=16))
def test_find_maximal_segments_matches_reference(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(
        scores, 0, len(scores)
    )


def test_detects_all_toxic_passages_in_long_text(spark, model):
    passages = ["Zorgling, QUÖZZ vuxxy", "quözz «vuxxy» zorglings"]
    text = f"été {generate_non_toxic_text(1, 50)} {passages[0]} {generate_non_toxic_text(2, 50_000)} {passages[1]}."
    rows_by_id = collect_by_id(
        score_toxicity(
            make_numbered_docs(spark, [text, generate_non_toxic_text(3, 50_000)]), model
        )
    )
    assert [
        text[passage.start : passage.end] for passage in rows_by_id[0].passages
    ] == passages
    assert all(passage.p_value < 0.05 for passage in rows_by_id[0].passages)
    assert rows_by_id[1].score < 0.1 < 0.5 < rows_by_id[0].score <= 1


def test_scores_edge_case_rows_and_keeps_non_toxic_rows(spark, model):
    docs = table(
        spark, [(1, None), (1, ""), (1, "vuxxy quözz"), (None, "fine"), (None, "fine")]
    )
    scores = sorted(row.score for row in score_toxicity(docs, model).collect())
    assert scores[:4] == [model.curve.floor] * 4 and scores[4] > 0.5
    non_toxic_docs = drop_toxic(docs, model)
    assert non_toxic_docs.columns == docs.columns
    assert sorted(row.text or "" for row in non_toxic_docs.collect()) == [
        "",
        "",
        "fine",
        "fine",
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_model_with_insufficient_labels_drops_no_rows(spark, labels):
    docs = make_numbered_docs(spark, ["some words", None])
    assert (
        drop_toxic(
            docs, train_toxicity_model(docs, table(spark, labels, **LABEL_OPTIONS))
        ).count()
        == 2
    )


def test_training_is_invariant_to_duplicates_and_row_order(spark):
    rows = [
        (n, generate_non_toxic_text(n, 40) + " vuxxy quözz" * (n % 4 == 0))
        for n in range(100)
    ]
    labels = table(spark, [(n, int(n % 4 == 0)) for n in range(100)], **LABEL_OPTIONS)
    expected = train_toxicity_model(table(spark, rows), labels)
    actual = train_toxicity_model(table(spark, rows + rows[:20] * 50), labels)
    assert (actual.tail, actual.curve) == (expected.tail, expected.curve)
    assert actual.lexicon.log_odds.tolist() == expected.lexicon.log_odds.tolist() != []


def test_score_toxicity_handles_empty_input(spark, model):
    assert score_toxicity(table(spark, []), model).count() == 0


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (
        queries.toxicity(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.9
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01

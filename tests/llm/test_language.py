"""Test language identification against exhaustive search, known spans and held-out labels."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sanmetrics.llm import queries
from sanmetrics.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.rows import collect_by_id, make_numbered_docs, generate_text, table

# Three synthetic languages, two of which share a script.
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoprstu", "cc": "абвгдеж"}
LABELLED_DOC_OPTIONS = {
    "columns": ("doc_id", "text", "lang"),
    "types": (pa.int64(), pa.string(), pa.string()),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 600, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS, "aa"] * 5)
    ]
    rows += [
        (90, None, "dd"),
        (91, "unlabelled", None),
        (None, "", "aa"),
        (92, "123", "bb"),
    ]
    return train_language_model(table(spark, rows, **LABELLED_DOC_OPTIONS))


def test_viterbi_path_is_optimal():
    rng = np.random.default_rng(1)
    lengths = [6, 0, 1, 7, 5, 7] * 4
    bounds = np.cumsum([0, *lengths])
    scores = rng.normal(size=(9, 3))
    word_ids = rng.integers(0, 9, bounds[-1])
    decoded = viterbi_decode(scores, word_ids, bounds, 0.8)

    def score_path(path, words):
        return scores[words, list(path)].sum() - 0.8 * np.count_nonzero(np.diff(path))

    for start, end in zip(bounds, bounds[1:]):
        best_score = max(
            score_path(path, word_ids[start:end])
            for path in product(range(3), repeat=end - start)
        )
        assert score_path(decoded[start:end], word_ids[start:end]) == pytest.approx(
            best_score
        )


def test_splits_mixed_text_into_spans_ignoring_isolated_same_script_word(spark, model):
    first = generate_text(50, 30, "iklmn")
    second = generate_text(51, 60, "oprsu")
    texts = [f"{first} {second}", f"{first} poursop {first}", f"{first} где {first}"]
    predictions = collect_by_id(
        identify_languages(make_numbered_docs(spark, texts), model)
    )
    assert predictions[0].spans == [
        (0, len(first), "aa"),
        (len(first) + 1, len(texts[0]), "bb"),
    ]
    assert predictions[0].lang_pred == "bb"
    assert predictions[0].score == pytest.approx(len(second) / len(first + second))
    assert [span.lang for span in predictions[1].spans] == ["aa"]
    assert [span.lang for span in predictions[2].spans] == ["aa", "cc", "aa"]


def test_handles_edge_case_texts_and_null_ids(spark, model):
    long_text = (
        generate_text(60, 30_000, ALPHABETS["aa"])
        + " "
        + generate_text(61, 40_000, ALPHABETS["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ … ٣"),
        (4, "漢字"),
        (5, long_text),
        (None, "ГДЕ"),
        (None, "ГДЕ"),
    ]
    predictions = (
        identify_languages(table(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "cc",
        "cc",
        "und",
        "und",
        "und",
        "aa",
        "bb",
    ]
    assert [row.score for row in predictions[2:6]] == pytest.approx([0, 0, 0, 1 / 3])


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    untrained = train_language_model(table(spark, [], **LABELLED_DOC_OPTIONS))
    assert (
        identify_languages(make_numbered_docs(spark, ["word"]), untrained)
        .first()
        .lang_pred
        == "und"
    )


def test_raises_when_labels_exceed_max_languages(spark):
    docs = table(
        spark, [(0, "word", lang) for lang in ALPHABETS], **LABELLED_DOC_OPTIONS
    )
    assert train_language_model(docs, max_languages=3).languages == list(ALPHABETS)
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(docs, max_languages=2)


def test_held_out_accuracy(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    labelled_df = spark.read.parquet(f"{dataset_dir}/documents.parquet")
    held_out = (
        queries.language_id(spark, dataset_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert all(0 <= row.score <= 1 for row in held_out)

"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import random
import re

from sanmetrics.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.rows import collect_by_id, make_numbered_docs, generate_text, table

ITEM_OPTIONS = {"columns": ("item_id", "text")}


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_contamination(text, items):
    words = tokenize(text)
    hit_mask = bytearray(len(words))
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(len(item), 10)
        ngrams = {item[n : n + size] for n in range(len(item) - size + 1)} - {()}
        for start in range(len(words) - size + 1):
            if words[start : start + size] in ngrams:
                hit_mask[start : start + size] = b"x" * size
                matched_ids.add(item_id)
    spans = [match.span() for match in re.finditer(b"x+", hit_mask)]
    return (
        len(words),
        hit_mask.count(b"x"),
        spans,
        sorted(map(str, matched_ids - {None})),
    )


def assert_contamination_matches_reference(spark, texts, items):
    rows_by_id = collect_by_id(
        detect_contamination(
            make_numbered_docs(spark, texts), table(spark, items, **ITEM_OPTIONS)
        )
    )
    results = [rows_by_id[doc_id][1:] for doc_id in range(len(texts))]
    assert results == [reference_contamination(text, items) for text in texts]
    return results


def test_detects_benchmark_ngrams_at_every_offset(spark):
    words = generate_text(1, 40).split()
    item = " ".join(words)
    items = [(9, item), (10, item), (10, item), (2, "Été 42")]
    items += [(None, "nameless"), (3, None), (4, "?")]
    texts = [
        f"x {' '.join(words[n : n + size])} y" for size in (9, 10) for n in range(31)
    ]
    texts += [
        " ".join(words[:5]),
        " ".join(words[5:10]),
        ";\n".join(words).upper(),
        None,
        "",
    ]
    texts += [
        "ÉTé-42",
        "été 42",
        "Nameless",
        f"{generate_text(2, 30_000)} {item} {item}",
    ]
    results = assert_contamination_matches_reference(spark, texts, items)
    assert [n_hit for _, n_hit, *_ in results[:62]] == [0] * 31 + [10] * 31
    assert results[31][3] == ["10", "9"]


def test_handles_hash_ties_from_two_word_vocabulary(spark):
    rng = random.Random(0)
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in range(5, 16)] + [
        (0, "a " * 30)
    ]
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)] + [
        "a " * 50
    ]
    assert_contamination_matches_reference(spark, texts, items)


def test_document_repeating_shared_prompt_matches_all_items(spark):
    prompt, n_items = generate_text(1, 11), 60_000
    items = spark.range(n_items).selectExpr("id AS item_id", f"'{prompt}' AS text")
    actual = collect_by_id(
        detect_contamination(
            make_numbered_docs(spark, [f"{prompt} " * 20_000, "clean"]), items
        )
    )
    assert actual[0].n_hit == actual[0].n_words == 220_000
    assert actual[0].item_ids == sorted(map(str, range(n_items)))
    assert actual[1].item_ids == []


def test_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    docs = table(
        spark, [(1, "a leak"), (1, "clean"), (1, "clean"), (None, "leak"), (None, None)]
    )
    clean_df = drop_contaminated(docs, table(spark, [(0, "leak")], **ITEM_OPTIONS))
    assert clean_df.columns == docs.columns
    assert sorted(row.text or "" for row in clean_df.collect()) == [
        "",
        "clean",
        "clean",
    ]


def test_empty_tables(spark):
    assert (
        detect_contamination(
            table(spark, []), table(spark, [(0, "a")], **ITEM_OPTIONS)
        ).count()
        == 0
    )
    assert_contamination_matches_reference(spark, ["some words"], [])

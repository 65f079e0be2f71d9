"""Round-trip tests for token files and packing, using the tokenizers library as the reference."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sanmetrics.llm.packing import assemble_sequences, pack_documents
from sanmetrics.llm.token_files import TokenFile, read_token_files, write_token_files
from sanmetrics.llm.tokenization import Encoder
from tests.llm.rows import make_numbered_docs, generate_text, table

# Sorted by doc_id. A "#" before a letter encodes to id 2, the same as the end-of-document token.
ROWS = [
    (-3, "First ##a"),
    (1, None),
    (2, ""),
    (5, generate_text(1, 5000)),
    (6, "twice"),
    (6, "twice"),
    *((10 + n, generate_text(n, n)) for n in range(40)),
    (None, "Ünïcode 漢字 <|endoftext|>"),
]
FRAGMENTS = [
    *"aΣİé1'.,!#~ \t\n\x0b\x1c\x85\xa0\u0301\u2003漢",
    "'s",
    "'LL",
    "<|endoftext|>",
]


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.by_word
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_overflow_does_not_change_token_ids(spark, plain_ids, monkeypatch):
    monkeypatch.setattr("sanmetrics.llm.tokenization.REMEMBERED_BYTES", 2000)
    encoder = Encoder(spark)
    for text in (generate_text(seed % 3, 100 + seed) for seed in range(7)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  blanks\n\nand lines"
    ids, _ = Encoder(spark, path, end_id=70_000).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 70_000]


def test_token_files_round_trip_all_documents_in_id_order(
    spark, encoder, plain_ids, tmp_path
):
    manifest = write_token_files(
        table(spark, ROWS), encoder, str(tmp_path), 64
    ).orderBy("part")
    # Simulate a partial file left by a task attempt that failed mid-write.
    (tmp_path / "tokens-000000-lost.arrows").write_bytes(b"half a file")
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [plain_ids(text) for _, text in ROWS]
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    end_offsets = np.cumsum([len(ids) for ids in expected]).tolist()
    assert [row.start + row.n_tokens for row in actual] == end_offsets

    stream = []
    for entry in manifest.collect():
        sequences = TokenFile(tmp_path / entry.file)
        assert (len(sequences), len(stream)) == (entry.n_sequences, entry.first_token)
        for ids, mask in sequences:
            assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            stream += ids[mask.to_pylist()].tolist()
    assert stream == sum(expected, [])


def test_documents_span_batch_and_file_boundaries(spark, encoder, plain_ids, tmp_path):
    docs = spark.range(120_000).selectExpr(
        "id AS doc_id", "repeat('ab ', id % 7) AS text"
    )
    assert write_token_files(docs, encoder, str(tmp_path), 50).count() > 1
    actual = read_token_files(spark, str(tmp_path)).toArrow().sort_by("start")
    expected = [np.array(plain_ids("ab " * n), "<u4").tobytes() for n in range(7)]
    assert actual["doc_id"].to_pylist() == list(range(120_000))
    assert actual["ids"].to_pylist() == [expected[n % 7] for n in range(120_000)]
    assert np.array_equal(np.diff(actual["start"]), actual["n_tokens"][:-1])

    chunks = (
        pack_documents(docs, encoder, 50).where("start = 0").toArrow().sort_by("doc_id")
    )
    positions = chunks["sequence_id"].to_numpy() * 50 + chunks["offset"].to_numpy()
    assert np.array_equal(positions, actual["start"])


def test_reading_token_file_with_missing_batches_raises(spark, encoder, tmp_path):
    path = (
        tmp_path
        / write_token_files(make_numbered_docs(spark, ["a"]), encoder, str(tmp_path))
        .first()
        .file
    )
    path.write_bytes(pa.ipc.open_stream(path.read_bytes()).schema.serialize())
    with pytest.raises(PythonException, match="does not hold the ids"):
        read_token_files(spark, str(tmp_path)).collect()


def test_packing_matches_chunking_concatenated_tokens(spark, encoder, plain_ids):
    chunks = pack_documents(table(spark, ROWS), encoder, 64)
    stream = [
        (doc_id, start, len(ids), token)
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in ROWS)
        for start, token in enumerate(ids)
    ]
    tokens_by_position = {}
    for chunk in chunks.collect():
        assert len(chunk.ids) == 4 * chunk.length and chunk.offset + chunk.length <= 64
        for i, token in enumerate(unpack_token_ids(chunk.ids)):
            position = chunk.sequence_id * 64 + chunk.offset + i
            assert position not in tokens_by_position
            tokens_by_position[position] = (
                chunk.doc_id,
                chunk.start + i,
                chunk.doc_tokens,
                token,
            )
    assert tokens_by_position == dict(enumerate(stream))

    sequences = (
        assemble_sequences(chunks, 64, pad_id=9).orderBy("sequence_id").collect()
    )
    padded = [token for *_, token in stream] + [9] * (-len(stream) % 64)
    assert [token for row in sequences for token in row.input_ids] == padded
    assert [chunk.doc_id for chunk in sequences[0].boundaries] == [-3, 1, 2, 5]


def test_token_files_and_packing_handle_empty_input(spark, encoder, tmp_path):
    assert write_token_files(table(spark, []), encoder, str(tmp_path)).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert assemble_sequences(pack_documents(table(spark, []), encoder)).count() == 0

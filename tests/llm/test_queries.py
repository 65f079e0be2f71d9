"""Test the queries against reference SQL and checksums, and the pipeline on synthetic documents."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from sanmetrics.llm import queries, queries_sql
from tests.comparison import assert_matches_sql
from tests.llm.rows import collect_by_id, generate_text, table
from tests.llm.test_toxicity import LABEL_OPTIONS, generate_non_toxic_text


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.neighbours, queries_sql.NEIGHBOURS),
        (queries.decontamination, queries_sql.DECONTAMINATION),
        (queries.url_filter, queries_sql.URL_FILTER),
    ],
    ids=["neighbours", "decontamination", "url_filter"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    assert_matches_sql(query(spark, folder), connection, statement)


def test_token_id_checksums(spark, folder, texts, plain_ids):
    ids_by_doc = {
        doc_id: np.array(plain_ids(text), "<u4") for doc_id, text in texts.items()
    }
    checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.token_files(spark, folder).collect()
    }
    assert checksums == {
        doc_id: zlib.crc32(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    chunks = queries.packing(spark, folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_text_checksums(spark, folder, texts):
    bytes_by_doc = {doc_id: text.encode() for doc_id, text in texts.items()}
    shard_entries = {
        row.doc_id: row[1:3] for row in queries.shards(spark, folder).collect()
    }
    assert shard_entries == {
        doc_id: (len(data) + 1, zlib.crc32(data))
        for doc_id, data in bytes_by_doc.items()
    }
    for row in queries.suffix_dedup(spark, folder).collect():
        is_unchanged = (
            row.kept_sha256 == hashlib.sha256(bytes_by_doc[row.doc_id]).hexdigest()
        )
        assert is_unchanged == (row.n_removed == 0) == (row.n_spans == 0)


def test_pipeline_applies_every_stage(spark, plain_ids, tmp_path):
    # "vuxxy" and "zorgling" are placeholders for toxic words.
    rows = [
        (n, generate_non_toxic_text(n, 60) + " vuxxy zorgling" * (n % 5 == 0))
        for n in range(300)
    ]
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    item = generate_text(3, 20)
    rows += [(300, base), (301, base), (301, base), (302, base + " more")]
    rows += [
        (303, f"{generate_text(4, 90)}<{passage}>"),
        (304, f"{generate_text(5, 90)}({passage})"),
    ]
    rows += [
        (305, f"{generate_text(6, 90)} {item}"),
        (306, None),
        (307, ""),
        (None, generate_text(7, 20_000)),
    ]
    docs = table(spark, rows).selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    labels = table(spark, [(n, int(n % 5 == 0)) for n in range(300)], **LABEL_OPTIONS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items = table(spark, [(0, item)], ("item_id", "text"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    chunks_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    expected = {
        n: text for n, text in rows if n not in (*range(0, 300, 5), 301, 302, 305, 307)
    }
    expected[304] = f"{generate_text(5, 90)}()"
    clean_df = spark.read.parquet(str(tmp_path / "out" / "decontamination"))
    assert clean_df.dtypes == docs.dtypes
    assert {n: row.text for n, row in collect_by_id(clean_df).items()} == expected
    assert clean_df.where("NOT n_chars <=> length(text)").isEmpty()
    packed_ids = b"".join(
        row.ids for row in chunks_df.orderBy("sequence_id", "offset").collect()
    )
    assert np.frombuffer(packed_ids, "<u4").tolist() == sum(
        map(plain_ids, expected.values()), []
    )

    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0

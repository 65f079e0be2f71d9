"""Run each operator on a full table in a data directory, replacing large outputs with checksums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    substr,
    when,
)

from sanmetrics.llm.corpus import is_held_out, read_table, utf8_bytes
from sanmetrics.llm.decontamination import detect_contamination
from sanmetrics.llm.language import identify_languages, train_language_model
from sanmetrics.llm.near_duplicates import find_duplicate_classes
from sanmetrics.llm.neighbours import find_nearest_neighbours
from sanmetrics.llm.packing import pack_documents
from sanmetrics.llm.repeats import find_repeated_spans
from sanmetrics.llm.sharding import assign_shards
from sanmetrics.llm.token_files import read_token_files, write_token_files
from sanmetrics.llm.tokenization import Encoder
from sanmetrics.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from sanmetrics.llm.url_rules import (
    ALLOW,
    BLOCK,
    JUNK_PATTERNS,
    DOMAIN_ANCHOR,
    classify_urls,
    create_rules_df,
)
from sanmetrics.session import new_scratch_path

N_SHARDS = 8
N_NEIGHBOURS = 20
QUERY_STRIDE = 20

# Manually curated allow and block rules for domains and path prefixes.
SITE_RULES = {
    "||org/": ALLOW,
    "||example.org/es/": BLOCK,
    "||example.org/en/1": BLOCK,
    "||com/fr/": ALLOW,
    "||com/de/": BLOCK,
}


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    n_spans = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", n_spans
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to Arrow stream files, then read them back and summarise them."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark)
    write_token_files(docs, Encoder(spark), output_dir)
    tokens = read_token_files(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate classes using five-word shingles and a 0.8 similarity threshold."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a uniform shuffle into eight shards of equal row count."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id",
        (length(utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, vectors, N_NEIGHBOURS)


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return checksum_pieces(
        pack_documents(read_table(spark, data_dir, "documents"), Encoder(spark))
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all previously seen 100-byte substrings."""
    return find_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by site ``rule``, then by junk ``pattern``, defaulting to allow."""
    rules = create_rules_df(spark, SITE_RULES | dict.fromkeys(JUNK_PATTERNS, BLOCK))
    is_site_rule = col("rule").startswith(DOMAIN_ANCHOR)
    return classify_urls(read_table(spark, data_dir, "pages"), rules).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, substr("rule", lit(len(DOMAIN_ANCHOR) + 1))).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 25% holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the documents and labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def checksum_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return packed pieces with a checksum in place of their token ids, plus any ``extra_cols``."""
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, *extra_cols
    )

"""Preprocess raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the columns
of ``docs``. Every row is treated as a document, even if its id is null or duplicated, and null
text is treated as empty.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sanmetrics.llm.corpus import read_table, read_or_compute
from sanmetrics.llm.decontamination import drop_contaminated
from sanmetrics.llm.near_duplicates import drop_near_duplicates
from sanmetrics.llm.packing import pack_documents
from sanmetrics.llm.queries import checksum_pieces, toxicity_model
from sanmetrics.llm.repeats import remove_repeats
from sanmetrics.llm.tokenization import Encoder
from sanmetrics.llm.toxicity import drop_toxic
from sanmetrics.session import (
    TEXT_TASK_SIZES,
    build_session,
    configure,
    new_scratch_path,
)


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence of each.

    Documents left empty are dropped, and ``n_chars`` is recomputed if present.
    """
    deduplicated = remove_repeats(docs)
    if "n_chars" not in deduplicated.columns:
        return deduplicated
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences; return one row per piece with its token ids."""
    return checksum_pieces(pack_documents(docs, Encoder(spark)), "ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", reject_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces.

    Each stage is written as Parquet to ``<output_dir>/<stage>`` and read back, so losing an
    executor does not recompute earlier stages. ``output_dir`` defaults to a new path under the
    session's shared directory. Rerunning with the same ``output_dir`` resumes after the last
    completed stage, so use a different directory for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or new_scratch_path(spark)
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, f"{output_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="folder for the stages; a stopped run goes on there"
    )
    parser.add_argument(
        "--master", help="Spark master, if not the one given to spark-submit"
    )
    args = parser.parse_args()
    spark = configure(build_session(args.master), TEXT_TASK_SIZES)
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.output}/{name}").count())


if __name__ == "__main__":
    main()

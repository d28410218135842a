"""Corpus pipeline: filter toxic, low-quality, near-duplicate and contaminated documents, then pack training sequences.

Each stage takes the session, the previous stage's output, and the directory containing the other tables.
The filtering stages accept any extra columns and leave the retained rows unchanged. Null text is treated as
empty, rows may be duplicated or have no id, and an empty input produces an empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from keepline.llm.decontamination import drop_contaminated
from keepline.llm.jobs import PIECE_COLUMNS
from keepline.llm.packing import tokenize_into_pieces, pack_pieces
from keepline.llm.quality import drop_low_quality, train_quality_model
from keepline.llm.simhash import drop_near_duplicates
from keepline.llm.tables import QUALITY_FOLD, TOXICITY_FOLD, read_corpus_table
from keepline.llm.toxicity import drop_toxic, train_toxicity_model
from keepline.runtime import new_scratch_path
from keepline.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    labels = TOXICITY_FOLD.others(read_corpus_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, train_toxicity_model(docs, labels), labels)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = QUALITY_FOLD.others(read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, train_quality_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its position in a packed sequence, token ids and their checksum."""
    return (
        pack_pieces(tokenize_into_pieces(docs))
        .withColumn("ids_crc32", crc32("ids"))
        .select(*PIECE_COLUMNS, "ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_classifier", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the packed pieces as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()

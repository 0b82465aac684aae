"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input data directory. All stages except the
last preserve the input schema, including any extra columns. Empty input produces empty output, null text is treated
as an empty string, and rows with a null ID are processed like any other row.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import folders
from wardlake.llm.corpus import checkpoint_to_storage
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from wardlake.llm.pii import redact_pii
from wardlake.llm.quality import drop_low_quality
from wardlake.llm.simhash import drop_near_duplicates
from wardlake.llm.tokenizing import read_tokenizer
from wardlake.scratch import release_materialized, tracking_steps
from wardlake.session import get_or_create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language. Duplicate rows get the same verdict."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and one copy of any duplicate rows."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(
        docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_pii(docs)
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. Return one row per chunk with its token IDs, checksum and position."""
    chunks_df = tokenize_and_chunk(
        docs, read_tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return pack_chunks(
        chunks_df.drop("text_hash").withColumn("ids_crc32", F.crc32("ids")),
        capacity=4096,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output to shared storage as Parquet for the next stage.

    After each checkpoint, the previous checkpoint and the current stage's intermediate tables are released.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    previous_checkpoints = []
    for _, stage in STAGES:
        with tracking_steps() as intermediates:
            result_df = stage(spark, docs, sf_dir)
        docs = checkpoint_to_storage(result_df)
        release_materialized(*previous_checkpoints, *intermediates)
        previous_checkpoints = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus for training."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the packed sequences, as Parquet",
    )
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = get_or_create_session(args.master)
    if folders.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()

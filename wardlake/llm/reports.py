"""Reports that run each operator on a data directory, reducing texts and ids to digests for easy comparison.

The directory contains ``documents.parquet``, ``benchmark.parquet`` and ``pages.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.backoff import count_ngrams, score_documents
from wardlake.llm.decontamination import find_contamination
from wardlake.llm.expressions import extract_words
from wardlake.llm.language import identify_languages, learn_profiles
from wardlake.llm.packing import tokenize_and_chunk, pack_chunks
from wardlake.llm.pii import BASE_RECOGNIZERS, find_pii
from wardlake.llm.quality import evaluate_quality
from wardlake.llm.simhash import near_duplicate_groups
from wardlake.llm.substrings import remove_duplicate_spans
from wardlake.llm.token_shards import read_token_shards, write_token_shards
from wardlake.llm.tokenizing import read_tokenizer
from wardlake.llm.warc import read_archives, write_archives
from wardlake.scratch import create_scratch_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, distances from its language's references, and quality filter result."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text_hash")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through compressed token shards and return each one's offset, length and checksum."""
    shard_dir = f"{create_scratch_dir(spark, 'tokens')}/shards"
    write_token_shards(
        _read_documents(spark, data_dir),
        shard_dir,
        read_tokenizer("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_shards(spark, shard_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences and return each chunk's placement."""
    chunks = tokenize_and_chunk(
        _read_documents(spark, data_dir),
        read_tokenizer("word_bpe_49k.json"),
        end_id=1,
        capacity=4096,
    )
    chunk_checksums = chunks.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_chunks(chunk_checksums, capacity=4096)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the documents; the rest are held out."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ words found in earlier documents; return word counts and a digest of the remaining text."""
    cleaned = remove_duplicate_spans(_read_documents(spark, data_dir), min_words=50)
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        _digest(extract_words("text"), " ").alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the email, address, card and phone spans."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: str | Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        _digest(format_spans(filter_spans(*kinds)), ",").alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives with deduplicated payloads and return each record's metadata."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(
        spark.read.parquet(f"{data_dir}/pages.parquet"),
        archive_dir,
        min_revisit_bytes=0,
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words are covered by benchmark 10-grams, and which items they match."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model of the whole corpus, using leave-one-out counts."""
    docs = _read_documents(spark, data_dir)
    return score_documents(
        docs, count_ngrams(docs, order=3, min_count=2), backoff=0.4, leave_one_out=True
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.array_join(parts, separator), 256)

"""Test the corpus pipeline end to end, and every report on empty input. All documents are synthetic."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    to_row_multiset,
    documents,
    encode_with_library,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_token_shards import WORD_BPE, as_bytes
from wardlake.llm import reports
from wardlake.llm.corpus import checkpoint_to_storage
from wardlake.scratch import tracking_steps

BENCHMARK_ITEM = generate_text(99, 30)


def write_tables(spark, data_dir, rows):
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.selectExpr("doc_id AS page_id", "lang AS url", "text AS html").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def no_documents(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_documents"), [])


def test_run_applies_all_stages_and_releases_intermediates(spark, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(15)}
    rejected_texts = {
        20: "too short",
        21: generate_text(21, 300).upper(),
        22: clean_texts[3],
        23: f"{generate_text(23, 300)} {BENCHMARK_ITEM}",
    }
    pii_texts = {24: f"{generate_text(24, 300)} someone@mail.example"}
    data_dir = write_tables(
        spark,
        tmp_path,
        [(*row, "aa") for row in (clean_texts | rejected_texts | pii_texts).items()],
    )
    expected = clean_texts | {24: f"{generate_text(24, 300)} <EMAIL>"}
    encoded_texts = map(as_bytes, encode_with_library(WORD_BPE, expected.values(), 1))
    with tracking_steps() as materialized_dfs:
        packed_df = corpus_pipeline.run(spark, data_dir)
    assert materialized_dfs == [packed_df]
    actual = to_row_multiset(packed_df, "doc_id", "ids", "ids_crc32")
    assert actual == Counter(
        (doc_id, token_bytes, zlib.crc32(token_bytes))
        for doc_id, token_bytes in zip(expected, encoded_texts)
    )


def test_cli_writes_sequences_and_rejects_existing_output_dir(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [(doc_id, generate_text(doc_id, 300), "aa") for doc_id in range(15)],
    )
    argv = ["--data", data_dir, "--output", f"{tmp_path}/sequences"]
    corpus_pipeline.main(argv)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(15))
    assert all(
        len(sequence.ids) == 4 * sequence.n_tokens <= 4 * 4096 for sequence in sequences
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_preserves_schema_and_returns_subset_of_edge_case_rows(
    spark, no_documents, name, stage
):
    docs = checkpoint_to_storage(
        documents(spark, make_edge_case_rows()).withColumn(
            "n_chars", F.length("text").cast("long")
        )
    )
    result_df = stage(spark, docs, no_documents)
    assert result_df.dtypes == docs.dtypes and Counter() < to_row_multiset(
        result_df
    ) <= to_row_multiset(docs)


@pytest.mark.parametrize(
    "job",
    [
        reports.quality_verdicts,
        reports.simhash_components,
        reports.stored_token_ids,
        reports.packed_pieces,
        reports.language_predictions,
        reports.repeated_passage_removal,
        reports.personal_data_spans,
        reports.archived_pages,
        reports.benchmark_overlap,
        reports.backoff_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, no_documents, job):
    assert job(spark, no_documents).collect() == []

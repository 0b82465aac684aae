"""Test reports against their reference SQL definitions. The edge-case tables are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_results_equal
from wardlake.definitions import get_sql_definition
from wardlake.llm import reports

DEFINITIONS = {
    reports.repeated_passage_removal: "words_left_after_repeats",
    reports.archived_pages: "archive_records",
    reports.benchmark_overlap: "benchmark_hits",
    reports.backoff_scores: "trigram_scores",
}


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    passage = generate_text(1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage,
        f"{generate_text(2, 30)} {passage}\n{passage}",
        passage.upper(),
    ]
    ids = list(range(len(texts)))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [f"https://site.example/{page_id}" for page_id in ids],
            "html": texts,
        },
        "benchmark": {
            "item_id": [9, 10, 11, 12, 13],
            "text": [passage, passage[:90], "two WORDS", "...", None],
        },
    }
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", DEFINITIONS)
@pytest.mark.parametrize("corpus", ["medium_dir", "odd_corpus"])
def test_report_matches_sql_definition(request, spark, job, corpus):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(get_sql_definition(DEFINITIONS[job])))
    assert_results_equal(job(spark, data_dir), expected)

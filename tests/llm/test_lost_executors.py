"""Test that output files, scores and packed sequences are unaffected by repeated loss of shuffle output."""

import pytest

import corpus_pipeline
from tests.faults import losing_shuffle_output
from tests.support import assert_results_equal
from wardlake.llm import reports


@pytest.mark.parametrize(
    "job",
    [
        reports.stored_token_ids,
        reports.archived_pages,
        reports.language_predictions,
        reports.repeated_passage_removal,
        reports.backoff_scores,
        corpus_pipeline.run,
    ],
)
def test_stage_retries_do_not_change_results(spark, small_dir, job):
    with losing_shuffle_output(spark, every_shuffles=1):
        actual = job(spark, small_dir).toArrow()
    assert_results_equal(actual, job(spark, small_dir))

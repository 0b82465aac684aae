"""Tests that job results stay correct when repeated shuffle output loss forces stage retries."""

import time

import pytest

from tests.faults import losing_shuffle_output
from wardlake.care.follow_ups import follow_up_chains
from wardlake.finance.revenue import patient_spend_deciles
from wardlake.plans.gold import gold_patient_summary
from wardlake.plans.silver import silver_cleanse


def test_simulated_shuffle_loss_reruns_completed_tasks(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            # Delay the second task so the first task's shuffle output is lost before it can be fetched.
            time.sleep(batch["id"][0].as_py() / 50)
            yield batch

    df = spark.range(100, numPartitions=2).mapInArrow(count_rows, "id long")
    with losing_shuffle_output(spark, every_shuffles=1):
        assert df.distinct().count() == 100
    assert rows_read.value > 100

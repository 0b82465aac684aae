"""Tests that validate sketches and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows, run_sql
from wardlake.care.population import approx_patient_reach
from wardlake.definitions import get_sql_definition, inline_sql_dependencies
from wardlake.finance.revenue import approx_bill_quantiles
from wardlake.finance.reviews import bill_review_sample, sample_bills_for_review
from wardlake.operators.profiling import estimate_cardinalities
from wardlake.quality.profiles import approx_column_cardinality, sample_rows
from wardlake.sources.extract import Extract

SORTED_AMOUNTS = inline_sql_dependencies("""
    SELECT lower(payment_method) AS method, year(bill_date) AS year, list(amount ORDER BY amount) AS amounts
    FROM silver_billing WHERE amount > 0 GROUP BY ALL
""")

STRATA = inline_sql_dependencies("""
    SELECT stratum, list(bill_id ORDER BY bill_id) AS bills
    FROM (SELECT bill_id, min(lower(payment_method)) AS stratum FROM silver_billing GROUP BY bill_id)
    WHERE bill_id NOT IN ('', 'Unknown')
    GROUP BY stratum
""")


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, exact",
    [
        (approx_column_cardinality, "exact_cardinalities"),
        (approx_patient_reach, "exact_patient_reach"),
    ],
)
def test_distinct_estimates_are_within_five_percent(spark, data_dir, job, exact):
    row_pairs = zip(
        collect_sorted_rows(job(spark, data_dir)),
        collect_sorted_rows(run_sql(get_sql_definition(exact), data_dir)),
        strict=True,
    )
    for (*group, estimate), (*expected_group, exact_count) in row_pairs:
        assert group == expected_group
        assert abs(estimate - exact_count) <= exact_count * 0.05


@pytest.mark.parametrize("distinct", [100, 1600, 100_000])
def test_distinct_estimate_ignores_row_order_and_duplicates(spark, distinct):
    unique_df = spark.range(distinct, numPartitions=1)
    variants = [
        unique_df,
        unique_df.orderBy(F.hash("id")),
        unique_df.union(unique_df).repartition(7),
    ]
    assert (
        len({estimate_cardinalities(df).first().distinct_estimate for df in variants})
        == 1
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    actual = collect_sorted_rows(approx_bill_quantiles(spark, data_dir))
    expected = collect_sorted_rows(run_sql(SORTED_AMOUNTS, data_dir))
    for (method, year, size, *estimates), (*group, amounts) in zip(
        actual, expected, strict=True
    ):
        assert [method, year, size] == [*group, len(amounts)]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.005) * size
                and upper_rank >= (quantile - 0.005) * size
            )


def test_review_sample_draws_quota_uniformly_from_each_stratum(spark, data_dir):
    sample = collect_sorted_rows(bill_review_sample(spark, data_dir))
    strata = dict(collect_sorted_rows(run_sql(STRATA, data_dir)))
    assert {(stratum, size) for _, stratum, size in sample} == {
        (name, len(bill_ids)) for name, bill_ids in strata.items()
    }
    for name, bill_ids in strata.items():
        sampled_ids = [bill_id for bill_id, stratum, _ in sample if stratum == name]
        assert (
            len(sampled_ids)
            == len(set(sampled_ids) & set(bill_ids))
            == math.ceil(len(bill_ids) / 50)
        )
        if len(sampled_ids) >= 200:
            assert (
                0.4
                < sum(bill_id < bill_ids[len(bill_ids) // 2] for bill_id in sampled_ids)
                / len(sampled_ids)
                < 0.6
            )


def test_review_sample_depends_on_seed_not_row_order(spark, medium_dir):
    billing_df = Extract(spark, medium_dir).silver.values("billing")
    sample = collect_sorted_rows(sample_bills_for_review(billing_df, seed=7))
    assert (
        collect_sorted_rows(sample_bills_for_review(billing_df.repartition(5), seed=7))
        == sample
    )
    assert (
        len(
            set(collect_sorted_rows(sample_bills_for_review(billing_df, seed=8)))
            & set(sample)
        )
        < len(sample) / 5
    )


def test_sample_rows_returns_raw_rows_unchanged(spark, odd_dir, empty_dir):
    sample_counts = Counter(collect_sorted_rows(sample_rows(spark, odd_dir)))
    assert sample_counts.total() == 5 and sample_counts <= Counter(
        collect_sorted_rows(Extract(spark, odd_dir).raw("billing"))
    )
    assert collect_sorted_rows(sample_rows(spark, empty_dir)) == []

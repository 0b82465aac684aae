"""Tests for model holdout accuracy, target leakage and robustness to edge-case rows."""

import math
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_results_equal,
    make_dataframe,
    records,
    collect_sorted_rows,
    run_sql,
    write_extract,
)
from wardlake.definitions import inline_sql_dependencies
from wardlake.identity.linkage import (
    PAIR_KEYS,
    LinkageModel,
    generate_candidate_pairs,
    compare_pairs,
    compute_value_rarity,
    link_registrations,
    patient_linkage_model,
    normalize_linkage_fields,
)
from wardlake.models.anomalies import billing_anomaly_scores
from wardlake.models.costs import impute_costs, treatment_cost_imputation
from wardlake.models.demand import (
    FORECAST_STARTS,
    appointment_demand_forecast,
    forecast_demand,
)
from wardlake.models.risk import (
    TRAINING_CUTOFF,
    RiskModel,
    bill_nonpayment_model,
    no_show_model,
    no_show_risk,
    nonpayment_risk,
    scheduled_no_show_risk,
    score_scheduled,
)
from wardlake.models.segments import patient_segments, segment
from wardlake.operators.cleansing import standardize
from wardlake.operators.frames import create_small_df
from wardlake.scratch import materialize
from wardlake.sources.extract import Extract

# Maps each model to (prediction column, validity check for each prediction, reference SQL for the other columns).
PREDICTIONS = {
    no_show_model: (
        "risk",
        lambda risk: 0 <= risk <= 1,
        """
        SELECT appointment_id, (lower(status) = 'no-show')::INTEGER AS label FROM silver_appointments
        QUALIFY count(*) OVER (PARTITION BY appointment_id) = 1
            AND appointment_date >= '2024-07-01' AND lower(status) IN ('no-show', 'completed')
        """,
    ),
    bill_nonpayment_model: (
        "risk",
        lambda risk: 0 <= risk <= 1,
        """
        SELECT bill_id, amount, (lower(payment_status) <> 'paid')::INTEGER AS label FROM silver_billing
        QUALIFY count(*) OVER (PARTITION BY bill_id) = 1 AND bill_date >= '2024-07-01' AND amount > 0
        """,
    ),
    treatment_cost_imputation: (
        "predicted_cost",
        lambda cost: 0 < cost < math.inf,
        """
        SELECT treatment_id, if(cost = 0, 'missing', 'holdout') AS role, cost FROM silver_treatments
        QUALIFY count(*) OVER (PARTITION BY treatment_id) = 1 AND (cost = 0 OR cost > 0 AND treatment_id LIKE '%0')
        """,
    ),
    appointment_demand_forecast: (
        "forecast",
        lambda forecast: 0 <= forecast < math.inf,
        """
        SELECT d.department, forecast_date, count(DISTINCT appointment_id) AS actual
        FROM (
            SELECT department, DATE '2024-11-04' + unnest(range(28))::INTEGER AS forecast_date
            FROM (SELECT DISTINCT department FROM department_visits WHERE appointment_date < '2024-11-04')
        ) d
        LEFT JOIN department_visits v ON v.department = d.department AND appointment_date = forecast_date
        GROUP BY ALL
        """,
    ),
    patient_segments: (
        "segment",
        lambda segment_id: segment_id in range(5),
        """
        SELECT patient_id,
            (SELECT count(DISTINCT appointment_id) FROM silver_appointments a WHERE a.patient_id = p.patient_id)
                AS visits,
            sum(if(amount > 0, amount, 0)) AS billed,
            sum(if(amount > 0 AND lower(payment_status) <> 'paid', amount, 0)) AS unpaid
        FROM (SELECT DISTINCT patient_id FROM silver_patients) p LEFT JOIN silver_billing USING (patient_id)
        GROUP BY patient_id
        """,
    ),
}


@pytest.mark.parametrize("extract", ["odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", PREDICTIONS)
def test_every_eligible_row_gets_valid_prediction(request, spark, job, extract):
    prediction_col, is_valid, reference_sql = PREDICTIONS[job]
    data_dir = request.getfixturevalue(extract)
    result = job(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns(prediction_col),
        run_sql(inline_sql_dependencies(reference_sql), data_dir),
    )
    assert all(map(is_valid, result[prediction_col].to_pylist()))


@pytest.mark.parametrize(
    "job, least_area, most_bias",
    [(no_show_model, 0.67, 0.05), (bill_nonpayment_model, 0.66, 0.08)],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, medium_dir, job, least_area, most_bias
):
    labels, risks = np.array(
        collect_sorted_rows(job(spark, medium_dir), "label", "risk")
    ).T
    assert np.greater.outer(risks[labels == 1], risks[labels == 0]).mean() >= least_area
    assert abs(risks.mean() - labels.mean()) <= most_bias


@pytest.mark.parametrize(
    "model, table, day, status, outcomes",
    [
        (
            no_show_risk,
            "appointments",
            "appointment_date",
            "status",
            ["Completed", "No-show"],
        ),
        (nonpayment_risk, "billing", "bill_date", "payment_status", ["Paid", "Failed"]),
    ],
)
def test_risk_models_have_no_target_leakage(
    spark, small_dir, tmp_path, model, table, day, status, outcomes
):
    extract = Extract(spark, small_dir)

    def score_with_holdout_outcome(outcome):
        status_expr = F.when(F.col(day) >= TRAINING_CUTOFF, outcome).otherwise(
            F.col(status)
        )
        df = extract.silver.rows(table).withColumn(status, status_expr)
        return [
            row[-1]
            for row in collect_sorted_rows(
                model(df, extract.silver.rows("patients"), str(tmp_path / outcome))
            )
        ]

    risks_a, risks_b = map(score_with_holdout_outcome, outcomes)
    assert len(set(risks_a)) > 50 and risks_a == pytest.approx(risks_b, abs=1e-6)


def test_scheduled_appointment_risk_matches_holdout_risk(spark, small_dir, tmp_path):
    appointments_df, patients_df = map(
        Extract(spark, small_dir).silver.rows, ("appointments", "patients")
    )
    holdout_risks = dict(
        collect_sorted_rows(
            no_show_risk(appointments_df, patients_df, str(tmp_path)),
            "appointment_id",
            "risk",
        )
    )
    scheduled_df = appointments_df.withColumn("status", F.lit("Scheduled"))
    scored_df = score_scheduled(
        scheduled_df, patients_df, RiskModel.load(spark, str(tmp_path))
    )
    assert (
        holdout_risks
        and holdout_risks.items()
        <= dict(collect_sorted_rows(scored_df, "appointment_id", "risk")).items()
    )


@pytest.mark.parametrize("extract", ["odd_dir", "empty_dir"])
def test_scores_only_upcoming_appointments_once_per_id(request, spark, extract):
    upcoming_sql = """
        SELECT appointment_id, patient_id, appointment_date FROM silver_appointments
        WHERE appointment_date >= '2024-07-01' AND lower(status) = 'scheduled'
    """
    data_dir = request.getfixturevalue(extract)
    eligible_rows = set(
        collect_sorted_rows(run_sql(inline_sql_dependencies(upcoming_sql), data_dir))
    )
    scored_rows = collect_sorted_rows(scheduled_no_show_risk(spark, data_dir))
    assert [row[0] for row in scored_rows] == sorted({row[0] for row in eligible_rows})
    assert all(row[:3] in eligible_rows and 0 <= row[3] <= 1 for row in scored_rows)


def test_cost_imputation_holdout_error_is_within_tolerance(spark, medium_dir):
    holdout_df = treatment_cost_imputation(spark, medium_dir).filter("role = 'holdout'")
    costs, predicted = np.array(
        collect_sorted_rows(holdout_df, "cost", "predicted_cost"), dtype=float
    ).T
    assert np.median(abs(predicted - costs) / costs) <= 0.175


def test_cost_imputation_is_independent_of_partitioning(spark, medium_dir):
    treatments_df, doctors_df = map(
        Extract(spark, medium_dir).silver.rows, ("treatments", "doctors")
    )
    assert_results_equal(
        *(
            impute_costs(
                treatments_df.repartition(num_partitions, "treatment_id"), doctors_df
            )
            for num_partitions in (1, 7)
        )
    )


def test_cost_imputation_ignores_holdout_costs_and_outliers(spark):
    training_rows = [
        ("T1", "MRI", 100),
        ("T2", "mri", 100),
        ("T3", "MRI", 10_000),
        ("T4", "ECG", 100),
    ]
    scoring_rows = [
        *((f"T{n}0", "MRI", 7) for n in range(1, 5)),
        ("T5", "never seen", None),
    ]
    treatments_df = standardize(
        make_dataframe(
            spark,
            "treatments",
            "treatment_id treatment_type cost",
            *training_rows,
            *scoring_rows,
        )
    )
    predictions_df = impute_costs(
        treatments_df, standardize(make_dataframe(spark, "doctors"))
    )
    assert [
        cost for (cost,) in collect_sorted_rows(predictions_df, "predicted_cost")
    ] == pytest.approx([100] * 5)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    baseline_sql = """
        SELECT department, count(DISTINCT (appointment_id, appointment_date)) / 28 AS mean FROM department_visits
        WHERE DATE '2024-11-04' - appointment_date BETWEEN 1 AND 28 GROUP BY department
    """
    baseline = dict(
        collect_sorted_rows(run_sql(inline_sql_dependencies(baseline_sql), large_dir))
    )
    forecasts = collect_sorted_rows(
        appointment_demand_forecast(spark, large_dir),
        "department",
        "actual",
        "forecast",
    )
    total_error = sum(abs(forecast - actual) for _, actual, forecast in forecasts)
    assert total_error <= 0.8 * sum(
        abs(baseline.get(department, 0) - actual) for department, actual, _ in forecasts
    )


@pytest.mark.parametrize("days_of_history", [70, 400, 800])
def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(
    spark, days_of_history
):
    weekly_pattern = [900, 700, 700, 700, 600, 200, 100]
    days = [
        FORECAST_STARTS + timedelta(offset) for offset in range(-days_of_history, 28)
    ]
    rows = [
        ("North", day, weekly_pattern[day.weekday()] if day < FORECAST_STARTS else 1)
        for day in days
    ]
    demand_df = create_small_df(
        spark, rows, "department string, appointment_date date, demand long"
    )
    forecasts = collect_sorted_rows(
        forecast_demand(demand_df, FORECAST_STARTS), "forecast_date", "forecast"
    )
    assert [forecast for _, forecast in forecasts] == pytest.approx(
        weekly_pattern * 4, rel=0.001
    )


@pytest.mark.parametrize("extract", ["small_dir", "medium_dir", "large_dir"])
def test_segments_have_low_within_cluster_variance(request, spark, extract):
    segments_df = patient_segments(spark, request.getfixturevalue(extract))
    data = np.array(
        collect_sorted_rows(segments_df, "segment", "visits", "billed", "unpaid"),
        dtype=float,
    )
    segments = data[:, 0].astype(int)
    log_features = np.log1p(data[:, 1:])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    assert np.all(np.diff([points[segments == k].mean() for k in range(5)]) > 0)
    distances = np.array(
        [
            ((points - points[segments == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == segments).mean() >= 0.97
    assert distances[segments, np.arange(len(points))].sum() <= 0.2 * (points**2).sum()


@pytest.mark.parametrize("values, segments", [([3, 3, 3], 1), ([0, 0, 9, 9], 2)])
def test_identical_points_are_assigned_to_same_segment(spark, values, segments):
    activity_df = create_small_df(
        spark, [(value, 1) for value in values], "visits int, billed int"
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    segment(activity_df, ["visits", "billed"]), "segment"
                )
            )
        )
        == segments
    )


def test_linkage_merges_duplicates_but_not_household_members(spark):
    rng = Random(11)

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    # Synthetic patients: 10% have a duplicate registration with a typo, and 10% have a relative at the same address.
    patients, expected_matches = [], set()
    for n in range(600):
        first_name = generate_word()
        last_name = generate_word()
        email = generate_word()
        address = generate_word()
        birth_date = str(date(1950, 1, 1) + timedelta(n * 9))
        phone = "000" if n % 4 == 0 else generate_word()
        patients.append(
            (f"P{n}", first_name, last_name, birth_date, phone, email, address)
        )
        if n % 10 == 0:
            birth_date, email = rng.choice(
                [
                    (birth_date, email),
                    (birth_date, generate_word()),
                    (birth_date, None),
                    (None, email),
                ]
            )
            patients.append(
                (
                    f"Q{n}",
                    first_name,
                    last_name[1:],
                    birth_date,
                    phone,
                    email,
                    rng.choice([address, generate_word()]),
                )
            )
            expected_matches.add((f"P{n}", f"Q{n}", f"P{n}"))
        elif n % 10 == 1:
            patients.append(
                (
                    f"R{n}",
                    generate_word(),
                    last_name,
                    f"{1990 + n % 30}-05-05",
                    generate_word(),
                    generate_word(),
                    address,
                )
            )
    columns = (
        "patient_id first_name last_name date_of_birth contact_number email address"
    )
    pairs_df = link_registrations(
        standardize(make_dataframe(spark, "patients", columns, *patients))
    )
    matches = set(
        collect_sorted_rows(
            pairs_df.dropna(subset=["master_id"]),
            "patient_id_a",
            "patient_id_b",
            "master_id",
        )
    )
    assert matches <= expected_matches and len(matches) >= 0.95 * len(expected_matches)


def test_linkage_matches_within_high_frequency_address_and_compares_all_values(spark):
    rng = Random(3)

    def generate_word():
        return "".join(rng.choices("bcdefghijklmnop", k=8))

    # Synthetic patients: 60 share a care home address, and 10% have a duplicate with a misspelled last name.
    patients = [
        (
            f"P{n}",
            generate_word(),
            generate_word(),
            str(date(1930, 1, 1) + timedelta(n)),
            generate_word(),
            "Care Home" if n < 60 else generate_word(),
        )
        for n in range(300)
    ]
    duplicates = [
        (f"Q{row[0]}", row[1], row[2][:-1], *row[3:]) for row in patients[::10]
    ]
    address_match_row = ("R1", *patients[1][1:3], None, None, "Care Home")
    multi_email_rows = [
        ("R99", *patients[99][1:3], None, email, None)
        for email in ("a", patients[99][4])
    ]
    columns = "patient_id first_name last_name date_of_birth email address"
    raw_df = make_dataframe(
        spark,
        "patients",
        columns,
        *patients,
        *duplicates,
        address_match_row,
        *multi_email_rows,
    )
    scored_pairs = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(link_registrations(standardize(raw_df)))
    }
    assert (
        scored_pairs["P1", "R1"][0] > 0.5
        and scored_pairs["P1", "R1"][1] == "first_name,last_name,address"
    )
    assert scored_pairs["P99", "R99"][1:] == ("first_name,last_name,email", "P99")
    assert all(
        master_id is None
        for (_, patient_id_b), (*_, master_id) in scored_pairs.items()
        if patient_id_b.startswith("P")
    )


def test_linkage_scores_all_pairs_sharing_high_frequency_address(spark):
    rng = Random(5)

    def generate_word():
        return "".join(rng.choices("abcdefghijklmnop", k=8))

    # Synthetic patients: 200 share a care home address. Duplicates of P0 sort far from it by name and by birth date.
    patients = [
        ("P0", "Catherine", "Moreau", "1941-03-02", generate_word(), "Care Home")
    ] + [
        (
            f"P{n}",
            generate_word(),
            generate_word(),
            str(date(1933, 1, 1) + timedelta(30 * n)),
            generate_word(),
            "Care Home" if n < 200 else generate_word(),
        )
        for n in range(1, 600)
    ]
    duplicates = [(f"Q{row[0]}", row[1][1:], *row[2:]) for row in patients[200::10]]
    resident_duplicates = [
        ("R1", "Katherine", "Moreau", None, None, "Care Home"),
        ("R2", None, "Moreau", None, None, "Care Home"),
        ("R3", "Katherine", "Vasseur", None, None, "Care Home"),
    ]
    columns = "patient_id first_name last_name date_of_birth email address"
    raw_df = make_dataframe(
        spark, "patients", columns, *patients, *duplicates, *resident_duplicates
    )
    scored_pairs = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(link_registrations(standardize(raw_df)))
    }
    assert scored_pairs["P0", "R1"][1:] == ("first_name,last_name,address", "P0")
    assert (
        scored_pairs["P0", "R2"][1] == "last_name,address"
        and scored_pairs["P0", "R3"][1] == "first_name,address"
    )
    assert scored_pairs.keys() >= set(
        combinations(sorted(row[0] for row in patients[:200] + resident_duplicates), 2)
    )
    assert all(
        master_id is None
        for (_, patient_id_b), (*_, master_id) in scored_pairs.items()
        if patient_id_b.startswith("P")
    )


def test_linkage_does_not_merge_residents_sharing_all_contact_details(spark):
    rng = Random(7)

    def generate_words(count):
        return ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(count)]

    # Synthetic patients: 200 share their care home's phone, email and address. Five others are registered twice.
    shared_contacts = generate_words(3)
    patients = [
        (
            f"P{n}",
            *generate_words(2),
            str(date(1930, 1, 1) + timedelta(n)),
            *(shared_contacts if n < 200 else generate_words(3)),
        )
        for n in range(600)
    ]
    duplicates = [(f"Q{row[0]}", *row[1:]) for row in patients[-5:]]
    columns = (
        "patient_id first_name last_name date_of_birth contact_number email address"
    )
    pairs_df = link_registrations(
        standardize(make_dataframe(spark, "patients", columns, *patients, *duplicates))
    )
    matches = set(
        collect_sorted_rows(
            pairs_df.dropna(subset=["master_id"]), "patient_id_a", "patient_id_b"
        )
    )
    assert matches == {(row[0][1:], row[0]) for row in duplicates}


def test_linkage_prunes_placeholder_blocks_without_losing_plausible_matches(
    spark, monkeypatch
):
    rng = Random(9)
    models = []
    original_fit = LinkageModel.fit
    monkeypatch.setattr(
        LinkageModel,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[-1],
    )

    def generate_word(null_rate=0.0):
        return (
            None
            if rng.random() < null_rate
            else "".join(rng.choices("abcdefghijklmnop", k=8))
        )

    # Synthetic patients, most with a placeholder phone or email. Duplicates keep, misspell, change or omit each field.
    patients = [
        (
            f"P{n}",
            generate_word(),
            generate_word(),
            str(date(1930, 1, 1) + timedelta(n)),
            "0" if n < 600 else generate_word(0.5),
            email,
        )
        for n, email in enumerate(
            "desk" if n % 4 else generate_word(0.5) for n in range(750)
        )
    ]
    clear_duplicates = [
        (f"Q{row[0]}", row[1], row[2][n % 2 :], *row[3:])
        for n, row in enumerate(patients[::10])
    ]
    noisy_duplicates = [
        (
            f"R{row[0]}",
            *(rng.choice([name, name[2:], generate_word(), None]) for name in row[1:3]),
            rng.choice([row[3], None, None]),
            *row[4:],
        )
        for row in patients[:150] + patients[:20]
    ]
    columns = "patient_id first_name last_name date_of_birth contact_number email"
    patients_df = standardize(
        make_dataframe(
            spark, "patients", columns, *patients, *clear_duplicates, *noisy_duplicates
        )
    )
    actual_scores = {
        row[:2]: row[2] for row in collect_sorted_rows(link_registrations(patients_df))
    }
    assert len(actual_scores) < 5 * len(patients)

    rarity_df = materialize(
        compute_value_rarity(
            normalize_linkage_fields(patients_df),
            len({row[0] for row in patients + clear_duplicates + noisy_duplicates}),
        )
    )
    scored_df = compare_pairs(
        generate_candidate_pairs(patients_df, rarity_df), rarity_df
    ).select(*PAIR_KEYS, models[0].probability().alias("p"))
    expected_scores = {
        row[:2]: row[2] for row in collect_sorted_rows(scored_df.filter("p >= 0.01"))
    }
    assert len(expected_scores) > 150 and {
        pair: actual_scores.get(pair) for pair in expected_scores
    } == pytest.approx(expected_scores)


def test_injected_doctor_and_bill_anomalies_score_highest(spark, tmp_path):
    indices = range(600)

    def get_bill_amount(n):
        return 9000 if n == 1 else 130 if n % 6 == 3 and n < 300 else 90 + n % 20

    appointments = [(f"A{n}", "P1", f"D{n % 6}", "Completed") for n in indices]
    treatments = [(f"T{n}", f"A{n}", "ECG", 100) for n in indices]
    bills = [(f"B{n}", "P1", f"T{n}", get_bill_amount(n)) for n in indices]
    data_dir = write_extract(
        tmp_path,
        doctors=records(
            "doctor_id specialization", *((f"D{n}", "Cardiology") for n in range(6))
        ),
        appointments=records(
            "appointment_id patient_id doctor_id status", *appointments
        ),
        treatments=records(
            "treatment_id appointment_id treatment_type cost", *treatments
        ),
        billing=records("bill_id patient_id treatment_id amount", *bills),
    )
    scores = billing_anomaly_scores(spark, data_dir).orderBy(F.desc("score")).collect()
    doctors, bills = (
        [row for row in scores if row.subject == subject]
        for subject in ("doctor", "bill")
    )
    assert (len(doctors), len(bills)) == (6, 600)
    assert (
        doctors[0].subject_id == "D3"
        and "billed_above_cost" in doctors[0].reasons
        and doctors[1].score < 3
    )
    assert bills[0].subject_id == "B1" and "high_amount" in bills[0].reasons


@pytest.mark.parametrize("extract", ["odd_dir", "empty_dir"])
def test_scores_are_finite_with_unique_keys_on_edge_case_input(request, spark, extract):
    data_dir = request.getfixturevalue(extract)
    pairs = collect_sorted_rows(
        patient_linkage_model(spark, data_dir),
        "patient_id_a",
        "patient_id_b",
        "match_probability",
    )
    scores = collect_sorted_rows(
        billing_anomaly_scores(spark, data_dir), "subject", "subject_id", "score"
    )
    assert all(
        patient_id_a < patient_id_b and 0 <= probability <= 1
        for patient_id_a, patient_id_b, probability in pairs
    )
    assert all(0 <= score < math.inf for *_, score in scores)
    for rows in (pairs, scores):
        assert len({row[:2] for row in rows}) == len(rows) and bool(rows) == (
            extract == "odd_dir"
        )

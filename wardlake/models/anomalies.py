"""Anomaly scores that prioritize fraud review of the bills and doctors that deviate most from their peers.

Each bill is checked for a few anomaly flags. Scores measure surprisal (negative log probability) in nats, so a score
of 7 is roughly a one-in-a-thousand event. A high score warrants review but does not establish fraud.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import added, log_quantile, sum_amounts
from wardlake.functions.text import has_label, is_known
from wardlake.operators.frames import latest_row_per_key
from wardlake.operators.skew import skew_join
from wardlake.schemas import MONEY_TOTAL
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract
from wardlake.sources.silver_tables import SilverTables

ANOMALY_FLAGS = (
    "high_amount",
    "billed_above_cost",
    "no_completed_visit",
    "other_patient",
)

# A treatment's bills are flagged when their net total exceeds this multiple of its cost.
COST_TOLERANCE = 1.1

# Tukey fence: flag log amounts more than this many IQRs above the upper quartile for their treatment type.
AMOUNT_FENCE = 1.5

# Lower bound on the IQR, so that a fixed-price treatment is not flagged for being a few cents over.
MIN_SPREAD = 0.05

# A flag is listed as a reason when its score exceeds this threshold (roughly a one-in-twenty event).
REASON_SCORE_THRESHOLD = 3.0


def enrich_bills(silver: SilverTables) -> DataFrame:
    """Return one row per charged bill id, joined with any available treatment and visit details."""
    charges = silver.values("billing").filter(
        is_known("bill_id") & (F.col("amount") != 0)
    )
    charges = charges.select("bill_id", "amount", "treatment_id", "patient_id")
    bills = materialize(latest_row_per_key(charges, ["bill_id"], ["amount"]))
    visits = (
        silver.values("appointments")
        .filter(is_known("appointment_id"))
        .withColumn("completed", has_label("status", "completed"))
        .select(
            "appointment_id",
            "completed",
            "doctor_id",
            F.col("patient_id").alias("visitor"),
        )
    )
    treatments = (
        silver.values("treatments")
        .filter(is_known("treatment_id"))
        .select(
            "treatment_id",
            "cost",
            "appointment_id",
            F.lower("treatment_type").alias("treatment_type"),
        )
    )
    net_amounts = bills.groupBy("treatment_id").agg(
        sum_amounts("amount").alias("net_billed")
    )
    billed_treatments = latest_row_per_key(treatments, ["treatment_id"], ["cost"]).join(
        net_amounts, "treatment_id"
    )
    visits = latest_row_per_key(visits, ["appointment_id"], ["completed"])
    treatment_details = skew_join(
        billed_treatments, visits, "appointment_id", sized_by=treatments
    )
    return skew_join(
        bills.filter(F.col("amount") > 0), treatment_details, "treatment_id"
    ).fillna({"treatment_type": "unknown"})


def flag_bills(bills: DataFrame) -> DataFrame:
    """Return each enriched bill with one boolean column per flag in ``ANOMALY_FLAGS``."""
    q1, q3 = (log_quantile("amount", quantile) for quantile in (0.25, 0.75))
    fence = q3 + AMOUNT_FENCE * F.greatest(q3 - q1, F.lit(MIN_SPREAD))
    fences = materialize(bills.groupBy("treatment_type").agg(fence.alias("fence")))
    conditions = {
        "high_amount": F.log("amount") > F.col("fence"),
        "billed_above_cost": (F.col("cost") > 0)
        & (F.col("net_billed") > F.col("cost") * COST_TOLERANCE),
        "no_completed_visit": ~F.col("completed").eqNullSafe(True),
        "other_patient": is_known("patient_id")
        & (F.lower("patient_id") != F.lower("visitor")),
    }
    flags = [conditions[flag].eqNullSafe(True).alias(flag) for flag in ANOMALY_FLAGS]
    return skew_join(bills, fences, "treatment_type").select(
        "bill_id", "doctor_id", "treatment_type", "amount", *flags
    )


def score_bills(flagged_bills: DataFrame) -> DataFrame:
    """Score each bill against bills of the same treatment type, weighting flags by their rarity in that group."""
    rarities = flagged_bills.groupBy("treatment_type").agg(
        *(
            F.log((F.count("*") + 1) / (F.count_if(flag) + 0.5)).alias(f"{flag}_rarity")
            for flag in ANOMALY_FLAGS
        )
    )
    flag_scores = {
        flag: F.when(F.col(flag), F.col(f"{flag}_rarity")).otherwise(0.0)
        for flag in ANOMALY_FLAGS
    }
    return skew_join(flagged_bills, materialize(rarities), "treatment_type").select(
        F.lit("bill").alias("subject"),
        F.col("bill_id").alias("subject_id"),
        "doctor_id",
        F.col("treatment_type").alias("peer_group"),
        F.lit(1).cast("long").alias("bills"),
        F.col("amount").cast(MONEY_TOTAL).alias("billed_amount"),
        *_score_and_reasons(flag_scores, from_surprise=0.0),
    )


def score_doctors(flagged_bills: DataFrame, doctors: DataFrame) -> DataFrame:
    """Score each doctor against the other doctors with the same specialization.

    Flag counts above what the peer rate predicts are scored with the Poisson log-likelihood ratio, so high-volume
    doctors are not penalized for volume alone, nor low-volume doctors for a single unusual bill.
    """
    peer_groups = doctors.groupBy("doctor_id").agg(
        F.min(F.lower("specialization")).alias("peer_group")
    )
    flag_counts = [F.count_if(flag).alias(flag) for flag in ANOMALY_FLAGS]
    totals = materialize(
        flagged_bills.filter(is_known("doctor_id"))
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("bills"),
            sum_amounts("amount").alias("billed_amount"),
            *flag_counts,
        )
        .join(peer_groups, "doctor_id")
    )
    peer_totals = totals.groupBy("peer_group").agg(
        *(F.sum(name).alias(f"all_{name}") for name in ("bills", *ANOMALY_FLAGS))
    )

    def score_flag(flag: str) -> Column:
        observed = F.col(flag)
        expected = (
            F.col("bills")
            * (F.col(f"all_{flag}") - observed + 0.5)
            / (F.col("all_bills") - F.col("bills") + 1)
        )
        return F.when(
            observed > expected,
            observed * F.log(observed / expected) - observed + expected,
        ).otherwise(0.0)

    return skew_join(totals, peer_totals, "peer_group").select(
        F.lit("doctor").alias("subject"),
        F.col("doctor_id").alias("subject_id"),
        "doctor_id",
        "peer_group",
        "bills",
        "billed_amount",
        *_score_and_reasons(
            {flag: score_flag(flag) for flag in ANOMALY_FLAGS}, REASON_SCORE_THRESHOLD
        ),
    )


def anomaly_scores(silver: SilverTables) -> DataFrame:
    """Return a score and reasons for every charged bill and every registered doctor with at least one such bill."""
    flagged_bills = flag_bills(materialize(enrich_bills(silver)))
    return score_doctors(flagged_bills, silver.values("doctors")).unionByName(
        score_bills(flagged_bills)
    )


def billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors and bills for unusual billing relative to their peers."""
    return anomaly_scores(open_extract(spark, data_dir).silver)


def _score_and_reasons(
    flag_scores: Mapping[str, Column], from_surprise: float
) -> list[Column]:
    reasons = [
        F.when(score > from_surprise, flag) for flag, score in flag_scores.items()
    ]
    return [
        added(flag_scores.values()).alias("score"),
        F.concat_ws(",", *reasons).alias("reasons"),
    ]

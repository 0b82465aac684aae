"""Patient segmentation by hospital utilization and outstanding balance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_amounts, sum_pending_amounts
from wardlake.operators.aggregates import count_distinct_ids
from wardlake.operators.frames import zero_fill
from wardlake.scratch import materialize
from wardlake.session import run_concurrently
from wardlake.sources.extract import open_extract

MEASURES = ("visits", "billed", "unpaid")


def patient_activity(
    patients: DataFrame, appointments: DataFrame, billing: DataFrame
) -> DataFrame:
    """Return the visit count, billed amount and unpaid amount per patient id, excluding refunds."""
    visit_counts = count_distinct_ids(
        appointments, ["patient_id"], "appointment_id", "visits"
    )
    billing_totals = (
        billing.filter(F.col("amount") > 0)
        .groupBy("patient_id")
        .agg(
            sum_amounts("amount").alias("billed"), sum_pending_amounts().alias("unpaid")
        )
    )
    patient_ids = patients.select("patient_id").distinct()
    return zero_fill(
        patient_ids.join(visit_counts, "patient_id", "left").join(
            billing_totals, "patient_id", "left"
        ),
        MEASURES,
    )


def segment(
    activity: DataFrame,
    measures: Sequence[str] = MEASURES,
    num_segments: int = 5,
    num_inits: int = 4,
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed, standardized measures.

    The log transform keeps an outlier such as a shared account from forming its own cluster. K-means can converge to
    a poor local optimum, so it runs with several seeds and the lowest-cost model is selected. Segments are numbered
    in ascending order of utilization.
    """
    activity = materialize(activity)
    log_cols = [F.log1p(name) for name in measures]
    means, stddevs = activity.agg(
        F.array(*map(F.avg, log_cols)), F.array(*map(F.stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return activity.withColumn("segment", F.lit(0))
    scaled_cols = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(log_cols, means, stddevs)
    ]
    features_df = activity.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
        ).fit(features_df)

    best_model = min(
        run_concurrently(activity.sparkSession, fit_kmeans, range(num_inits)),
        key=lambda model: model.summary.trainingCost,
    )
    cluster_ranks = (
        np.sum(best_model.clusterCenters(), axis=1).argsort().argsort().tolist()
    )
    return (
        best_model.transform(features_df)
        .withColumn("segment", F.get(F.lit(cluster_ranks), F.col("segment")))
        .drop("features")
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into five segments by visit count, billed amount and unpaid amount."""
    silver = open_extract(spark, data_dir).silver
    patients = silver.values("patients")
    appointments = silver.values("appointments")
    return segment(patient_activity(patients, appointments, silver.rows("billing")))

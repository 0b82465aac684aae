"""Impute the missing treatment costs that were set to 0 during cleansing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import log_quantile, zero_if_null
from wardlake.functions.text import is_known, unknown_if_null
from wardlake.operators.aggregates import filter_unique_keys
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

log = logging.getLogger(__name__)

# Cost factors, strongest first, with their prior weights: the sample size at which an effect is shrunk by half.
FACTORS = {"kind": 0, "branch": 5, "doctor_id": 20}


@dataclass(frozen=True)
class CostModel:
    """Models cost as a base times one multiplier per factor, stored in log space. Unseen values have no effect."""

    base: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, train_df: DataFrame) -> CostModel:
        """Fit each factor in turn to the residuals of the previous factors.

        Medians are used throughout for robustness to outliers, such as a cost entered 100 times too high.
        """
        model = cls(train_df.agg(log_quantile("cost", 0.5)).first()[0] or 0.0, {})
        for factor, prior_weight in FACTORS.items():
            residual = log_quantile(F.col("cost") / F.col("predicted_cost"), 0.5)
            effect = residual * F.count("*") / (F.count("*") + prior_weight)
            effects = materialize(
                model.predict(train_df).groupBy(factor).agg(effect.alias("effect"))
            )
            model = cls(model.base, model.effects | {factor: effects})
        return model

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cost``, which is always positive."""
        predictions = df.withColumn("predicted_cost", F.exp(F.lit(self.base)))
        for factor, effects in self.effects.items():
            adjusted = {
                "predicted_cost": F.col("predicted_cost")
                * F.exp(zero_if_null("effect"))
            }
            predictions = (
                skew_join(predictions, effects, factor, sized_by=df)
                .withColumns(adjusted)
                .drop("effect")
            )
        return predictions


def impute_costs(treatments: DataFrame, doctors: DataFrame) -> DataFrame:
    """Predict costs for treatments with a missing cost and for a 10% holdout set used to evaluate the model.

    The holdout set is the treatments with a known cost whose id ends in 0. Ids with conflicting rows are excluded.
    """
    cost, role = F.col("cost"), F.col("role")
    doctor_attributes = doctors.groupBy("doctor_id").agg(
        F.min(F.lower("hospital_branch")).alias("branch"),
        F.min(F.lower("specialization")).alias("specialization"),
    )
    unique_treatments = filter_unique_keys(
        treatments.select("treatment_id", "doctor_id", "treatment_type", "cost"),
        "treatment_id",
    )
    # When the treatment type is missing, fall back to the doctor's specialization as the best available proxy.
    treatment_type = F.when(is_known("treatment_type"), F.lower("treatment_type"))
    features = materialize(
        skew_join(
            unique_treatments.filter(cost >= 0),
            doctor_attributes,
            "doctor_id",
            sized_by=treatments,
        ).select(
            "treatment_id",
            F.when(cost == 0, "missing")
            .when(F.col("treatment_id").endswith("0"), "holdout")
            .alias("role"),
            cost,
            F.coalesce(
                treatment_type, F.concat_ws(" ", F.lit("Any in"), "specialization")
            ).alias("kind"),
            unknown_if_null("branch").alias("branch"),
            "doctor_id",
        )
    )
    predictions = CostModel.fit(features.filter(role.isNull())).predict(
        features.filter(role.isNotNull())
    )
    error_expr = F.percentile_approx(F.abs(F.col("predicted_cost") - cost) / cost, 0.5)
    holdout_count, median_error = (
        predictions.filter(role == "holdout").agg(F.count("*"), error_expr).first()
    )
    log.info(
        "median relative error on %d held-out costs: %s", holdout_count, median_error
    )
    return predictions.select("treatment_id", "role", "cost", "predicted_cost")


def treatment_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return imputed treatment costs, along with predictions for holdout treatments whose cost is known."""
    silver = open_extract(spark, data_dir).silver
    return impute_costs(
        silver.rows("treatments", cluster_by="treatment_id"), silver.values("doctors")
    )

"""No-show and nonpayment risk models, trained on data before a cutoff date and scored on the rest.

Both models are logistic regressions on hashed features, so unseen categories such as a new insurer or visit reason
need no special handling. Both also use the patient's historical outcomes as a target-encoded feature.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake import folders
from wardlake.functions.measures import is_paid, zero_if_null
from wardlake.functions.text import has_label, is_known
from wardlake.operators.aggregates import filter_unique_keys
from wardlake.operators.frames import latest_row_per_key, literal_rows
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize, get_output_dir
from wardlake.sources.extract import open_extract

log = logging.getLogger(__name__)

AS_OF_SETTING = "spark.wardlake.asOf"
NO_SHOW_MODELS = "models/no_show"
NONPAYMENT_MODELS = "models/nonpayment"

TRAINING_CUTOFF = date(2024, 7, 1)
NUM_HASHED_FEATURES = 4096

# Pseudo-count of average outcomes added to each patient's history, which shrinks short histories toward the mean.
HISTORY_SMOOTHING = 8


class EvaluationMetrics(NamedTuple):
    """Ranking (ROC AUC) and calibration (mean risk vs. mean label) metrics."""

    rows: int
    area_under_roc: float | None
    mean_risk: float | None
    mean_label: float | None


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier plus each patient's training row count (``outcomes``) and centered label sum (``excess``)."""

    classifier: PipelineModel
    histories: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, feature_cols: Sequence[str]) -> RiskModel:
        """Fit on rows with a ``patient_id``, a binary ``label`` and the feature columns."""
        centered_label = F.col("label") - (
            train_df.agg(F.avg("label")).first()[0] or 0.0
        )
        histories = materialize(
            train_df.groupBy("patient_id").agg(
                F.count("*").alias("outcomes"), F.sum(centered_label).alias("excess")
            )
        )
        # Leave-one-out encoding: exclude each row's own outcome from its history to prevent target leakage.
        loo_history = _smoothed_history(
            F.col("excess") - centered_label, F.col("outcomes") - 1
        )
        encoded_df = skew_join(train_df, histories, "patient_id").select(
            "label", *feature_cols, loo_history.alias("history")
        )
        # Add one featureless example per class so that fitting works on empty or single-class training data.
        prior_df = train_df.sparkSession.range(1, numPartitions=1).select(
            literal_rows([{"label": 0}, {"label": 1}])
        )
        stages = [
            FeatureHasher(
                inputCols=[*feature_cols, "history"],
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            ),
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                encoded_df.unionByName(prior_df, allowMissingColumns=True)
            ),
            histories,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        return cls(
            PipelineModel.load(f"{folder}/classifier"),
            spark.read.parquet(f"{folder}/histories"),
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, which must not already contain one."""
        self.classifier.save(f"{folder}/classifier")
        self.histories.write.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(
            f"{folder}/histories"
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted probability of the positive class. No label column is required."""
        history = _smoothed_history(zero_if_null("excess"), zero_if_null("outcomes"))
        predictions = self.classifier.transform(
            skew_join(df, self.histories, "patient_id").withColumn("history", history)
        )
        return predictions.select(
            *df.columns, vector_to_array("probability")[1].alias("risk")
        )


def measure(scored_df: DataFrame) -> EvaluationMetrics:
    """Evaluate the predicted ``risk`` against ``label``."""
    row_count, mean_risk, mean_label = scored_df.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    has_both_classes = row_count > 0 and 0 < mean_label < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored_df)
        if has_both_classes
        else None
    )
    return EvaluationMetrics(row_count, auc, mean_risk, mean_label)


def train_and_score(
    examples: DataFrame,
    features: Mapping[str, Column],
    passthrough_cols: Sequence[str],
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on examples whose ``day`` is before the cutoff, then save and reload the model to score the holdout set."""
    feature_exprs = [expr.alias(name) for name, expr in features.items()]
    examples = materialize(
        examples.select(*passthrough_cols, "patient_id", "day", "label", *feature_exprs)
    )
    RiskModel.fit(examples.filter(F.col("day") < cutoff), list(features)).save(folder)
    model = RiskModel.load(examples.sparkSession, folder)
    scored_df = materialize(
        model.score(examples.filter(F.col("day") >= cutoff)).select(
            *passthrough_cols, "label", "risk"
        )
    )
    log.info("held-out quality of the model in %s: %s", folder, measure(scored_df))
    return scored_df


def no_show_risk(
    appointments: DataFrame,
    patients: DataFrame,
    folder: str,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a no-show model and score appointments on or after the cutoff, excluding ids with conflicting rows."""
    label = F.when(has_label("status", "no-show"), 1).when(
        has_label("status", "completed"), 0
    )
    examples = (
        _bookings(appointments).withColumn("label", label).dropna(subset=["label"])
    )
    return train_and_score(
        _join_patient_attributes(examples, patients),
        _booking_features(),
        ["appointment_id"],
        folder,
        cutoff,
    )


def score_scheduled(
    appointments: DataFrame,
    patients: DataFrame,
    model: RiskModel,
    as_of: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Score appointments scheduled on or after ``as_of`` with a previously trained model.

    Every scheduled row is scored, then deduplicated to the highest-risk row per appointment id.
    """
    upcoming_df = appointments.withColumn("day", F.col("appointment_date")).filter(
        F.col("day") >= as_of
    )
    scheduled_df = _join_patient_attributes(
        upcoming_df.filter(has_label("status", "scheduled")), patients
    )
    scored_df = model.score(scheduled_df.withColumns(_booking_features()))
    risk_scores = scored_df.select(
        "appointment_id", "patient_id", "appointment_date", "risk"
    )
    return latest_row_per_key(risk_scores, ["appointment_id"], ["risk"])


def new_version_path(models_dir: str) -> str:
    """Return a path under ``models_dir`` for a new model version, named with the current UTC timestamp."""
    return f"{models_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"


def find_latest_version(spark: SparkSession, models_dir: str) -> str | None:
    """Return the path of the latest fully saved model version under ``models_dir``, if any."""
    success_marker = max(
        folders.glob_paths(spark, f"{models_dir}/*/histories/_SUCCESS"), default=None
    )
    return success_marker and success_marker.removesuffix("/histories/_SUCCESS")


def nonpayment_risk(
    billing: DataFrame, patients: DataFrame, folder: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a nonpayment model and score bills from the cutoff on, excluding refunds and ids with conflicting rows."""
    examples = filter_unique_keys(
        billing.drop("appointment_id", "treatment_id"), "bill_id"
    ).filter(F.col("amount") > 0)
    examples = examples.withColumns(
        {"label": (~is_paid()).cast("int"), "day": F.col("bill_date")}
    )
    features = {
        "log_amount": F.log("amount"),
        "method": F.lower("payment_method"),
        "method_and_insurer": F.concat_ws("|", F.lower("payment_method"), "insurer"),
        **_patient_features(),
    }
    return train_and_score(
        _join_patient_attributes(examples, patients),
        features,
        ["bill_id", "amount"],
        folder,
        cutoff,
    )


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the no-show model and score appointments from July 2024 onward."""
    silver = open_extract(spark, data_dir).silver
    appointments = silver.rows("appointments", cluster_by="appointment_id")
    return no_show_risk(
        appointments,
        silver.values("patients"),
        new_version_path(get_output_dir(spark, NO_SHOW_MODELS)),
    )


def scheduled_no_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the no-show risk of upcoming appointments to prioritize reminders.

    Uses the latest model saved by ``no_show_model`` and trains one only if none exists. Scores appointments on or
    after the date in ``spark.wardlake.asOf``, which defaults to the first day after the training period.
    """
    silver = open_extract(spark, data_dir).silver
    models_dir = get_output_dir(spark, NO_SHOW_MODELS)
    patients = silver.values("patients")
    folder = find_latest_version(spark, models_dir)
    if folder is None:
        folder = new_version_path(models_dir)
        no_show_risk(
            silver.rows("appointments", cluster_by="appointment_id"), patients, folder
        )
    as_of = date.fromisoformat(spark.conf.get(AS_OF_SETTING, str(TRAINING_CUTOFF)))
    return score_scheduled(
        silver.values("appointments"), patients, RiskModel.load(spark, folder), as_of
    )


def bill_nonpayment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the nonpayment model and score bills from July 2024 onward to prioritize collections."""
    silver = open_extract(spark, data_dir).silver
    billing = silver.rows("billing", cluster_by="bill_id")
    return nonpayment_risk(
        billing,
        silver.values("patients"),
        new_version_path(get_output_dir(spark, NONPAYMENT_MODELS)),
    )


def _smoothed_history(centered_label_sum: Column, outcome_count: Column) -> Column:
    return centered_label_sum / (outcome_count + HISTORY_SMOOTHING)


def _bookings(appointments: DataFrame) -> DataFrame:
    bookings = filter_unique_keys(
        appointments.drop("doctor_id", "duration_minutes"), "appointment_id"
    )
    return bookings.withColumn("day", F.col("appointment_date"))


def _booking_features() -> dict[str, Column]:
    lead_days = F.datediff("day", F.col("booked_at").cast("date"))
    return {
        "log_weeks_ahead": F.when(lead_days >= 0, F.log1p(lead_days / 7)),
        "booking": F.when(lead_days == 0, "same day")
        .when(lead_days > 0, "ahead")
        .otherwise("unknown"),
        "weekday": F.dayofweek("day").cast("string"),
        "hour": F.floor(F.col("start_minute") / 60).cast("string"),
        "reason": F.lower("reason_for_visit"),
        "is_follow_up": is_known("follow_up_of"),
        **_patient_features(),
    }


def _join_patient_attributes(examples: DataFrame, patients: DataFrame) -> DataFrame:
    """Drop examples with a null ``day`` and left join each patient's insurer and date of birth."""
    attributes = patients.groupBy("patient_id").agg(
        F.min(F.lower("insurance_provider")).alias("insurer"),
        F.max("date_of_birth").alias("date_of_birth"),
    )
    return skew_join(
        materialize(examples.dropna(subset=["day"])), attributes, "patient_id"
    )


def _patient_features() -> dict[str, Column]:
    age = F.year("day") - F.year("date_of_birth")
    return {"insurer": F.col("insurer"), "decade": F.floor(age / 10).cast("string")}

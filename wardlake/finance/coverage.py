"""SCD Type 2 history of each patient's insurer, with contiguous, non-overlapping validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.cleansing import standardize
from wardlake.operators.frames import latest_row_per_key
from wardlake.operators.ordering import OrderedGroups
from wardlake.operators.skew import skew_join
from wardlake.schemas import INT, LONG, TEXT, TIMESTAMP, schema_of
from wardlake.scratch import materialize, get_output_dir, release_materialized
from wardlake.sources.extract import open_extract
from wardlake.sources.feeds import split_by_arrival_period
from wardlake.sources.upserts import UpsertTable

PATIENT_CHANGE_KEYS = ["patient_id", "changed_at"]

HISTORY_SCHEMA = schema_of(
    patient_id=TEXT,
    changed_at=TIMESTAMP,
    change_id=LONG,
    insurance_provider=TEXT,
    version=INT,
    valid_to=TIMESTAMP,
)


def cleanse_coverage(changes: DataFrame) -> DataFrame:
    """Apply silver standardization to coverage changes and drop those without a patient ID."""
    return standardize(
        changes.select("patient_id", "changed_at", "change_id", "insurance_provider"),
        ["patient_id"],
    )


def assign_validity_periods(changes: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to`` to changes that start a period; no-op changes (same insurer) get nulls.

    ``changes`` must contain the full history of each affected patient, with one row per patient and timestamp.
    """
    timelines = OrderedGroups.of(changes, ["patient_id"], ["changed_at"])
    with_previous = timelines.sliding(
        1, lambda window: {"before": F.lag("insurance_provider").over(window)}
    )
    is_unchanged = F.col("insurance_provider").eqNullSafe(F.col("before"))
    periods = (
        with_previous.where(~is_unchanged)
        .numbered("version")
        .sliding(1, lambda window: {"valid_to": F.lead("changed_at").over(window)})
        .rows()
        .withColumn("version", F.col("version").cast(INT))
    )
    return periods.unionByName(
        with_previous.where(is_unchanged).rows(), allowMissingColumns=True
    ).drop("before")


class CoverageHistory:
    """Persisted coverage history. A merge writes only affected patients' rows and never rewrites existing files.

    No-op changes (same insurer) are retained because a late-arriving, backdated change can turn one into a switch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(spark, path, HISTORY_SCHEMA, PATIENT_CHANGE_KEYS)

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, recomputing validity periods only for the patients in the batch."""
        incoming = cleanse_coverage(changes)
        patient_ids = incoming.select("patient_id").distinct()
        existing = self.table.read(
            lambda df: skew_join(df, patient_ids, "patient_id", "left_semi")
        )
        existing = existing.select(*incoming.columns, F.lit(True).alias("is_stored"))
        combined = existing.unionByName(incoming.withColumn("is_stored", F.lit(False)))
        deduplicated = materialize(
            latest_row_per_key(
                combined, PATIENT_CHANGE_KEYS, ["change_id", "is_stored"]
            )
        )
        if not deduplicated.filter(~F.col("is_stored")).isEmpty():
            self.table.upsert(
                assign_validity_periods(deduplicated).select(*HISTORY_SCHEMA.names),
                self.table.next_batch_id(),
            )
        release_materialized(deduplicated)

    def periods(self) -> DataFrame:
        """Return one row per patient and validity period. ``valid_to`` is exclusive, and null for the current period."""
        return (
            self.table.read()
            .filter(F.col("version").isNotNull())
            .withColumnRenamed("changed_at", "valid_from")
            .select(
                "patient_id", "version", "insurance_provider", "valid_from", "valid_to"
            )
            .withColumn("is_current", F.isnull("valid_to"))
        )


def coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the coverage feed into the history table, batched by arrival year, and return the validity periods."""
    changes = open_extract(spark, data_dir).raw("coverage_changes")
    history = CoverageHistory(spark, get_output_dir(spark, "coverage_history"))
    for batch in split_by_arrival_period(changes, "year"):
        history.merge(batch)
    return history.periods()

"""Incremental maintenance of the billing table and revenue mart from the CDC feed. Cost scales with change volume."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from wardlake import folders
from wardlake.finance.changes import CHANGE_ORDER, get_latest_changes
from wardlake.functions.dates import month_name
from wardlake.functions.text import is_missing
from wardlake.operators.frames import latest_row_per_key, create_small_df
from wardlake.operators.skew import skew_join
from wardlake.plans.marts import hospital_revenue
from wardlake.schemas import (
    BILLING,
    DATE,
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from wardlake.scratch import materialize, get_output_dir, release_materialized
from wardlake.sources.extract import open_extract
from wardlake.sources.feeds import split_by_arrival_period
from wardlake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

LEDGER_SCHEMA = StructType(BILLING.schema.fields + schema_of(bill_month=TEXT).fields)

JOURNAL_SCHEMA = StructType(
    BILLING.schema.fields
    + schema_of(
        changed_at=TIMESTAMP, change_id=LONG, is_deleted=BooleanType(), batch=INT
    ).fields
)

REVENUE_SCHEMA = schema_of(
    bill_date=DATE,
    payment_status=TEXT,
    payment_method=TEXT,
    total_bills=LONG,
    total_billed_amount=MONEY_TOTAL,
    total_paid_amount=MONEY_TOTAL,
    total_pending_amount=MONEY_TOTAL,
    bill_month=TEXT,
)


class BillingLedger:
    """Merge-on-read table of silver bills, partitioned by month, with a journal of changes since the last full load.

    A merge reads and writes only the journal, which is also used to detect stale and duplicate changes. Reads apply
    the pending journal batches to the base table. Once pending rows exceed ``fold_share`` of the table, they are
    compacted into the affected partitions, which amortizes the cost of rewrites over many changes.
    """

    def __init__(self, spark: SparkSession, path: str, fold_share: float = 0.1):
        self.spark = spark
        self.fold_share = fold_share
        self._folded_note = f"{path}/_folded"
        self.table = PartitionedTable(
            spark, f"{path}/months", LEDGER_SCHEMA, "bill_month"
        )
        self.journal = PartitionedTable(
            spark, f"{path}/journal", JOURNAL_SCHEMA, "batch"
        )

    def load(self, billing: DataFrame) -> None:
        """Initialize the ledger from a full load, which is treated as older than any change."""
        self.table.replace_all(_with_month(billing))
        folders.write_text(self.spark, self._folded_note, "0")
        self.journal.replace_all(create_small_df(self.spark, [], JOURNAL_SCHEMA))

    def bills(self, months: Collection[str] | None = None) -> DataFrame:
        """Return the current bills, pruning partitions to ``months`` if given."""
        bills = self.table.read(months)
        if batches := self._pending_batches():
            bills = _apply_changes_to_months(bills, self._last_changes(batches), months)
        return bills.drop("bill_month")

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per bill in a batch, unless the journal already has the same or a later version."""
        latest_changes = materialize(get_latest_changes(changes))
        journaled = skew_join(
            self.journal.read().select("bill_id", *CHANGE_ORDER),
            latest_changes,
            "bill_id",
            "left_semi",
        )
        max_versions = journaled.groupBy("bill_id").agg(
            F.max(F.struct(*CHANGE_ORDER)).alias("newest")
        )
        is_new = F.isnull("newest") | (F.struct(*CHANGE_ORDER) > F.col("newest"))
        new_changes = materialize(
            latest_changes.join(max_versions, "bill_id", "left")
            .filter(is_new)
            .drop("newest")
        )
        release_materialized(latest_changes)
        return new_changes

    def accept(self, new_changes: DataFrame) -> None:
        """Append the changes returned by ``news`` to the journal, and compact if the threshold is exceeded."""
        if new_changes.isEmpty():
            return
        batch = max(self._batches(), default=0) + 1
        self.journal.replace_partitions(
            new_changes.withColumn("batch", F.lit(batch)), [batch]
        )
        if (
            self.journal.read(self._pending_batches()).count()
            > self.fold_share * self.table.read().count()
        ):
            self.fold()

    def merge(self, changes: DataFrame) -> int:
        """Apply a batch of inserts, updates and deletes, and return the number skipped for a missing ``bill_id``."""
        new_changes = self.news(changes)
        skipped_count = changes.filter(is_missing("bill_id")).count()
        self.accept(new_changes)
        release_materialized(new_changes)
        log.info("skipped %d changes without a bill_id", skipped_count)
        return skipped_count

    def fold(self) -> None:
        """Compact pending changes into the affected partitions. If interrupted, the journal still takes precedence."""
        if batches := self._pending_batches():
            pending = materialize(self._last_changes(batches))
            months = get_affected_months(self.table.read(), pending)
            self.table.replace_partitions(
                _apply_changes_to_months(self.table.read(months), pending, months),
                months,
            )
            folders.write_text(self.spark, self._folded_note, str(max(batches)))
            release_materialized(pending)
            log.info("folded %d batches into %d months", len(batches), len(months))

    def _batches(self) -> list[int]:
        return list(
            map(
                folders.partition_number,
                folders.glob_paths(self.spark, f"{self.journal.folder}/batch=*"),
            )
        )

    def _pending_batches(self) -> list[int]:
        # A truncated compaction marker yields an earlier batch number. This is safe: reapplying batches is idempotent.
        last_compacted_batch = int(
            folders.read_text(self.spark, self._folded_note) or 0
        )
        return [batch for batch in self._batches() if batch > last_compacted_batch]

    def _last_changes(self, batches: list[int]) -> DataFrame:
        return latest_row_per_key(
            self.journal.read(batches).drop("batch"), ["bill_id"], CHANGE_ORDER
        )


class RevenueMart:
    """Revenue mart derived from a ledger and, like the ledger, partitioned by month."""

    def __init__(self, ledger: BillingLedger, path: str):
        self.ledger = ledger
        self.table = PartitionedTable(
            ledger.table.spark, path, REVENUE_SCHEMA, "bill_month"
        )

    @classmethod
    def open(cls, path: str, billing: DataFrame) -> RevenueMart:
        """Open the mart and its ledger under ``path``, initializing them from ``billing`` if not yet written."""
        mart = cls(
            BillingLedger(billing.sparkSession, f"{path}/billing"), f"{path}/revenue"
        )
        if not folders.is_complete(billing.sparkSession, mart.table.folder):
            mart.ledger.load(billing)
            mart.rebuild()
        return mart

    def rebuild(self) -> None:
        """Recompute all partitions from the ledger."""
        self.table.replace_all(_compute_monthly_revenue(self.ledger.bills()))

    def refresh(self, changes: DataFrame) -> list[str]:
        """Apply changes to the mart and its ledger, and return the months that were rewritten.

        The ledger is committed last, so a retry after an earlier failure recomputes the same months.
        """
        new_changes = self.ledger.news(changes)
        if months := get_affected_months(self.ledger.bills(), new_changes):
            bills = _apply_changes_to_months(
                _with_month(self.ledger.bills(months)), new_changes, months
            )
            self.table.replace_partitions(_compute_monthly_revenue(bills), months)
        self.ledger.accept(new_changes)
        release_materialized(new_changes)
        return months

    def read(self) -> DataFrame:
        return self.table.read().drop("bill_month")


def get_affected_months(bills: DataFrame, changes: DataFrame) -> list[str]:
    """Return the old and new months of the changed bills. Only the id and date columns of ``bills`` are read."""
    old_dates = skew_join(
        bills.select("bill_id", "bill_date"), changes, "bill_id", "left_semi"
    )
    affected_dates = old_dates.union(
        changes.filter(~F.col("is_deleted")).select(*old_dates.columns)
    )
    return sorted(
        month
        for (month,) in affected_dates.select(month_name("bill_date"))
        .distinct()
        .collect()
    )


def billing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver billing, merge the change feed in batches by arrival month, and return the current bills."""
    extract = open_extract(spark, data_dir)
    ledger = BillingLedger(spark, get_output_dir(spark, "billing_ledger"))
    ledger.load(extract.silver.rows("billing"))
    for batch in split_by_arrival_period(extract.raw("billing_changes"), "month"):
        ledger.merge(batch)
    return ledger.bills()


def revenue_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart, refresh only the months affected by the change feed, and return the mart."""
    extract = open_extract(spark, data_dir)
    mart = RevenueMart.open(
        get_output_dir(spark, "revenue"), extract.silver.rows("billing")
    )
    mart.refresh(extract.raw("billing_changes"))
    return mart.read()


def _apply_changes_to_months(
    target: DataFrame, changes: DataFrame, months: Collection[str] | None
) -> DataFrame:
    """Apply upserts and deletes to the rows of ``months`` (all if None). Expects at most one change per bill."""
    upserts = _with_month(changes.filter(~F.col("is_deleted"))).select(*target.columns)
    scoped_upserts = (
        upserts
        if months is None
        else upserts.filter(F.col("bill_month").isin(list(months)))
    )
    return skew_join(
        target, changes.select("bill_id"), "bill_id", "left_anti"
    ).unionByName(scoped_upserts)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("bill_month", month_name("bill_date"))


def _compute_monthly_revenue(bills: DataFrame) -> DataFrame:
    return _with_month(hospital_revenue(bills))

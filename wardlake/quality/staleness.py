"""Read-only staleness checks that compare stored tables row by row with a rebuild from the upstream layer."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_counts
from wardlake.functions.text import column
from wardlake.operators.cleansing import (
    conform_types,
    drop_exact_duplicates,
    standardize,
)
from wardlake.operators.frames import create_small_df, unique_column_name
from wardlake.operators.repeats import hashable_columns
from wardlake.plans.gold import MARTS
from wardlake.schemas import SOURCES, Source
from wardlake.session import run_concurrently
from wardlake.sources.silver_tables import SilverTables
from wardlake.sources.tables import TableReader, diff_schemas

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "layer string, table_name string, stored_rows long, expected_rows long, missing_rows long, surplus_rows long,"
    " state string"
)

DIGEST_BUCKETS = 2048


def compare_rows(stored: DataFrame, expected: DataFrame) -> tuple[int, int, int, int]:
    """Count stored, expected, missing and surplus rows, including duplicates. No rows match if the schemas differ."""
    if diff_schemas(stored.schema, expected.schema):
        stored_rows = stored.count()
        expected_rows = expected.count()
        return stored_rows, expected_rows, expected_rows, stored_rows
    is_stored_col, stored_count_col, expected_count_col = (
        unique_column_name(stored, name) for name in ("is_stored", "has", "wants")
    )
    row_counts = (
        stored.withColumn(is_stored_col, F.lit(True))
        .unionByName(expected.withColumn(is_stored_col, F.lit(False)))
        .groupBy(*map(column, stored.columns))
        .agg(
            F.count_if(is_stored_col).alias(stored_count_col),
            F.count_if(~F.col(is_stored_col)).alias(expected_count_col),
        )
    )
    diff = F.col(stored_count_col) - F.col(expected_count_col)
    totals = [
        sum_counts(stored_count_col),
        sum_counts(expected_count_col),
        sum_counts(-diff, diff < 0),
        sum_counts(diff, diff > 0),
    ]
    return tuple(row_counts.agg(*totals).first())


def compare_digests(
    stored: DataFrame, expected: DataFrame
) -> tuple[int, int, int, int]:
    """Compute the ``compare_rows`` counts from 128-bit row digests, for large tables that are cheap to scan twice.

    Digests are summed per bucket, with opposite signs for the two sides. A bucket whose sums cancel out has the same
    rows on both sides, so only the digests in mismatched buckets are shuffled.
    """
    if (
        diff_schemas(stored.schema, expected.schema)
        or hashable_columns(stored) != stored.columns
    ):
        return compare_rows(stored, expected)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = [
        expr
        for name in stored.columns
        for expr in (column(name).isNull(), column(name))
    ]
    digest_cols, sign = ("high", "low"), F.col("sign")
    digest = [F.xxhash64(F.lit(name), *hash_inputs).alias(name) for name in digest_cols]
    stored_digests = stored.select(*digest)
    expected_digests = expected.select(*digest)
    bucket = F.pmod("low", F.lit(DIGEST_BUCKETS))
    digest_words = [
        word
        for name in digest_cols
        for word in (F.shiftright(name, 32), F.col(name).bitwiseAND(0xFFFFFFFF))
    ]
    bucket_stats = (
        stored_digests.withColumn("sign", F.lit(1))
        .union(expected_digests.withColumn("sign", F.lit(-1)))
        .groupBy(bucket)
        .agg(
            F.count_if(sign > 0),
            F.count_if(sign < 0),
            *(F.sum(sign * word) for word in digest_words),
        )
        .collect()
    )
    missing = surplus = 0
    if mismatched := [
        bucket_id
        for bucket_id, n_stored, n_expected, *diffs in bucket_stats
        if n_stored != n_expected or any(diffs)
    ]:
        *_, missing, surplus = compare_rows(
            stored_digests.filter(bucket.isin(mismatched)),
            expected_digests.filter(bucket.isin(mismatched)),
        )
    return (
        sum(row[1] for row in bucket_stats),
        sum(row[2] for row in bucket_stats),
        missing,
        surplus,
    )


def check_layers(
    spark: SparkSession, bronze: TableReader, silver: TableReader, gold: TableReader
) -> DataFrame:
    """Return one row per silver table and mart, with a ``state`` of ``current``, ``stale`` or ``absent``.

    A table that cannot be rebuilt because an upstream table is absent has no expected row count and is ``unchecked``.
    """

    def rebuild_silver(source: Source) -> DataFrame:
        typed_df = conform_types(
            drop_exact_duplicates(bronze.read(source.name)), source.schema
        )
        return standardize(typed_df, source.required_keys, source.date_columns)

    stored_silver = SilverTables(silver.read)
    checks = [
        ("silver", silver, source.name, partial(rebuild_silver, source))
        for source in SOURCES
    ]
    checks += [
        ("gold", gold, mart.name, partial(mart.build, stored_silver)) for mart in MARTS
    ]
    return create_small_df(
        spark,
        run_concurrently(spark, lambda check: _check_table(*check), checks),
        REPORT_SCHEMA,
    )


def _check_table(
    layer: str, reader: TableReader, table: str, rebuild: Callable[[], DataFrame]
) -> tuple:
    try:
        expected = rebuild()
    except LookupError as error:
        log.warning("%s table %s cannot be rebuilt: %s", layer, table, error)
        expected = None
    if not reader.exists(table):
        log.warning("%s table %s is absent", layer, table)
        expected_rows = None if expected is None else expected.count()
        return layer, table, 0, expected_rows, expected_rows, 0, "absent"
    if expected is None:
        return layer, table, reader.read(table).count(), None, None, None, "unchecked"
    # Marts are small but expensive to build, so compare their rows in a single pass.
    compare = compare_digests if layer == "silver" else compare_rows
    *row_counts, missing, surplus = compare(reader.read(table), expected)
    return (
        layer,
        table,
        *row_counts,
        missing,
        surplus,
        "stale" if missing or surplus else "current",
    )

"""Erase patients from all three lakehouse layers, cascading to their visits, treatments and bills.

Id matching ignores case and padding here, since a badly formatted reference is still personal data. Null and blank ids
never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.measures import any_of
from wardlake.functions.text import label
from wardlake.operators.frames import (
    create_small_df,
    unique_column_name,
    union_with_label,
    union_all,
)
from wardlake.operators.profiling import row_counts
from wardlake.operators.repeats import CANDIDATE_FLAG, flag_match_candidates
from wardlake.operators.skew import skew_join
from wardlake.plans.gold import load_gold
from wardlake.plans.silver import load_silver
from wardlake.plans.stage import loading
from wardlake.schemas import (
    APPOINTMENTS,
    BILLING,
    PATIENTS,
    SOURCES,
    TREATMENTS,
    UNKNOWN,
    Source,
)
from wardlake.scratch import materialize, release_materialized
from wardlake.sources.tables import Lakehouse, VerificationError

# Parent tables must come before their children.
PERSONAL_SOURCES = (PATIENTS, APPOINTMENTS, TREATMENTS, BILLING)


class IncompleteErasureError(VerificationError):
    """Raised when the tables are clean but directories written by other applications may still contain erased rows."""


def erase_patients(lake: Lakehouse, patients_df: DataFrame) -> DataFrame:
    """Erase every ``patient_id`` in a DataFrame of any size; return each table's ``rows_before`` and ``rows_after``.

    Rows that reference an erased patient, appointment or treatment are deleted from bronze, then silver and gold are
    rebuilt from it. The call is idempotent, and rerunning it after an interruption completes the erasure.

    This library never deletes data written by another application. If such superseded table versions remain, they are
    listed in an ``IncompleteErasureError``, and the erasure is complete only once their owner has deleted them.
    """
    counts_before = _count_table_rows(lake)
    erased_ids = {PATIENTS.key: _ids(patients_df, PATIENTS.key)}
    staged_writes = []
    for source in PERSONAL_SOURCES:
        with loading("bronze", source.name):
            erased_df, retained_df = _split_erased_rows(
                lake.bronze.read(source.name), source, erased_ids
            )
            staged_writes.append(
                lake.bronze.draft(retained_df, source.name, keep_schema=True)
            )
            if source in (APPOINTMENTS, TREATMENTS):
                erased_ids[source.key] = _ids(erased_df, source.key)
    # Commit child tables first: a rerun after an interruption needs the parent rows to find the remaining children.
    for staged_write in reversed(staged_writes):
        lake.bronze.swap_in(staged_write)
    list(load_silver(lake.bronze, lake.silver))
    list(load_gold(lake.silver, lake.gold))

    counts_after = _verify(lake, erased_ids[PATIENTS.key])
    release_materialized(*erased_ids.values())
    rows = [
        (*table, counts_before[table], counts_after[table]) for table in counts_after
    ]
    return create_small_df(
        lake.spark,
        rows,
        "layer string, table_name string, rows_before long, rows_after long",
    )


def _ids(df: DataFrame, key: str) -> DataFrame:
    return materialize(
        df.select(label(key).alias("id")).filter(F.col("id") != "").distinct()
    )


def _split_erased_rows(
    df: DataFrame, source: Source, erased_ids: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that reference an erased id and the rest. Only candidate matches are joined to the ids."""
    keys = sorted(
        erased_ids.keys() & {source.key, *source.foreign_keys} & set(df.columns)
    )
    flagged_df = df
    flag_cols = [unique_column_name(df, f"suspect_{key}") for key in keys]
    for key, flag_col in zip(keys, flag_cols):
        flagged_df = flag_match_candidates(
            flagged_df, [label(key)], erased_ids[key], flag_col
        )
    is_candidate = any_of(map(F.col, flag_cols))
    candidates_df = flagged_df.filter(is_candidate).drop(*flag_cols)
    is_erased = F.lit(False)
    for key in keys:
        join_key = unique_column_name(df, f"plain_{key}")
        match_col = unique_column_name(df, f"erased_{key}")
        ids_df = erased_ids[key].select("id", F.lit(True)).toDF(join_key, match_col)
        candidates_df = skew_join(
            candidates_df.withColumn(join_key, label(key)),
            ids_df,
            join_key,
            sized_by=df.withColumn(join_key, label(key)),
        )
        is_erased |= F.col(match_col).isNotNull()
    retained_df = (
        flagged_df.filter(~is_candidate)
        .to(df.schema)
        .union(candidates_df.filter(~is_erased).to(df.schema))
    )
    return candidates_df.filter(is_erased).to(df.schema), retained_df


def _read_layers(lake: Lakehouse) -> dict[str, dict[str, DataFrame]]:
    return {
        "bronze": {source.name: lake.bronze.read(source.name) for source in SOURCES},
        "silver": {source.name: lake.silver.read(source.name) for source in SOURCES},
        "gold": {source.mart: lake.gold.read(source.mart) for source in SOURCES},
    }


def _count_table_rows(lake: Lakehouse) -> dict[tuple[str, str], int]:
    counts_df = union_with_label(
        {layer: row_counts(tables) for layer, tables in _read_layers(lake).items()},
        "layer",
    )
    return {
        (layer, table): row_count for layer, table, row_count in counts_df.collect()
    }


def _verify(lake: Lakehouse, patient_ids_df: DataFrame) -> dict[tuple[str, str], int]:
    """Verify that no table references an erased patient, and count each table's rows in the same pass."""
    table_dfs = {
        (layer, table): df
        for layer, tables in _read_layers(lake).items()
        for table, df in tables.items()
    }
    references_df = union_all(
        df.select(
            F.lit(f"{layer}.{table}").alias("table"),
            _normalized_patient_id(layer, df).alias("id"),
        )
        for (layer, table), df in table_dfs.items()
    )
    # Only candidate ids get their own group. Each aggregates to one row per table, so none becomes a hot join key.
    candidate_id = F.when(F.col(CANDIDATE_FLAG), F.col("id")).alias("id")
    counts_df = (
        flag_match_candidates(references_df, ["id"], patient_ids_df)
        .groupBy("table", candidate_id)
        .count()
    )
    table_stats = (
        skew_join(
            counts_df,
            patient_ids_df.withColumn("is_erased", F.lit(True)),
            "id",
            sized_by=patient_ids_df,
        )
        .groupBy("table")
        .agg(F.sum("count").alias("rows"), F.count("is_erased").alias("erased_ids"))
        .collect()
    )
    if tables := sorted(row.table for row in table_stats if row.erased_ids):
        raise VerificationError(
            f"erased patients are still named in {', '.join(tables)}"
        )
    if stale_paths := [
        path
        for database in (lake.bronze, lake.silver, lake.gold)
        for path in database.old_copies()
    ]:
        raise IncompleteErasureError(
            f"the tables are clean; to finish the erasure, delete {', '.join(stale_paths)}"
        )
    counts_by_table = {row.table: row.rows for row in table_stats}
    return {
        (layer, table): counts_by_table.get(f"{layer}.{table}", 0)
        for layer, table in table_dfs
    }


def _normalized_patient_id(layer: str, df: DataFrame) -> Column:
    """Return each row's patient id normalized for matching, or null if the row references no patient."""
    if PATIENTS.key not in df.columns:
        return F.lit(None).cast("string")
    # Downstream of bronze, the placeholder for a null id is not a reference, even if an erased id has the same value.
    return F.when(
        (F.col(PATIENTS.key).cast("string") != UNKNOWN) | F.lit(layer == "bronze"),
        label(PATIENTS.key),
    )

"""Reports on data lost or left unresolved by cleansing: rejects, unparseable dates, label variants and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.functions.dates import parse_date
from wardlake.functions.text import unknown_if_null
from wardlake.operators.aggregates import find_duplicate_key_candidates
from wardlake.operators.cleansing import (
    cleanse,
    count_row_occurrences,
    has_missing_key,
    unconverted_date_columns,
)
from wardlake.operators.frames import literal_rows, union_with_label, union_all
from wardlake.quality.profiles import for_each_source
from wardlake.schemas import SOURCES, Source
from wardlake.session import run_concurrently
from wardlake.sources.extract import open_extract
from wardlake.sources.tables import Database, Lakehouse, TableReader

# Free-text columns used as grouping keys in the marts.
LABEL_COLUMNS = {
    "appointments": ["status"],
    "doctors": ["hospital_branch"],
    "treatments": ["treatment_type"],
    "billing": ["payment_status", "payment_method"],
}

# Ignored, along with case, when comparing label spellings: space, tab, no-break space, hyphen and full stop.
LABEL_SEPARATORS = " \t\u00a0-."


def rejected_rows(raw: DataFrame, required_keys: Sequence[str]) -> DataFrame:
    """Return the full rows that cleansing removes, once per ``reason``, with a ``rejected_rows`` count."""
    rejection_counts = literal_rows(
        [
            {"reason": "duplicate", "rejected_rows": F.col("copies") - 1},
            {
                "reason": "missing_" + "_or_".join(required_keys),
                "rejected_rows": has_missing_key(required_keys).cast("long"),
            },
        ]
    )
    affected_df = count_row_occurrences(raw, "copies").filter(
        (F.col("copies") > 1) | has_missing_key(required_keys)
    )
    return (
        affected_df.select("*", rejection_counts)
        .filter(F.col("rejected_rows") > 0)
        .drop("copies")
    )


def quarantine_rejected_rows(bronze: TableReader, quarantine_db: Database) -> DataFrame:
    """Quarantine each source's rejected rows for repair, and return their counts by table, id and reason."""

    def write_rejects(source: Source) -> tuple[str, DataFrame]:
        table = f"rejected_{source.name}"
        quarantine_db.replace(
            rejected_rows(bronze.read(source.name), source.required_keys), table
        )
        record_id = F.col(source.key).alias("record_id")
        return source.name, quarantine_db.read(table).select(
            record_id, "reason", "rejected_rows"
        )

    quarantine_db.create()
    rejects_df = union_with_label(
        dict(run_concurrently(quarantine_db.spark, write_rejects, SOURCES)),
        "table_name",
    )
    return rejects_df.groupBy("table_name", "record_id", "reason").agg(
        F.sum("rejected_rows").alias("rejected_rows")
    )


def find_unparseable_dates(raw: DataFrame, key: str) -> DataFrame:
    """Return the date strings that cleansing turns into nulls, each with its row count and lowest id as an example."""
    values_df = raw.unpivot(
        key, unconverted_date_columns(raw), "column_name", "raw_value"
    )
    return (
        values_df.filter(
            F.col("raw_value").isNotNull() & parse_date("raw_value").isNull()
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"), F.min(key).alias("example_id"))
    )


def find_spelling_variants(labels_df: DataFrame) -> DataFrame:
    """Find spellings that differ only in case and separators, given (``column_name``, ``spelling``) rows.

    The most frequent spelling of a label is proposed as the preferred one.
    """
    counts_df = labels_df.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    label_window = Window.partitionBy("column_name", "label_key")
    most_frequent = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    return (
        counts_df.withColumn(
            "label_key", F.translate(F.lower("spelling"), LABEL_SEPARATORS, "")
        )
        .withColumns(
            {
                "preferred": most_frequent.over(label_window),
                "spellings": F.count("*").over(label_window),
            }
        )
        .filter(F.col("spellings") > 1)
        .select("column_name", "spelling", "label_key", "row_count", "preferred")
    )


def repeated_keys(raw: DataFrame, source: Source) -> DataFrame:
    """Return the keys that are still duplicated after cleansing, and the columns in which their rows differ.

    Dates are compared unparsed. Only rows whose key is duplicated in the raw data are cleansed and compared.
    """
    keyed_df = raw.withColumn("record_id", unknown_if_null(F.trim(source.key)))
    candidates_df = find_duplicate_key_candidates(keyed_df, "record_id").drop(
        "record_id"
    )

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        count_row_occurrences(
            cleanse(candidates_df, source.required_keys, dates=[]), "copies"
        )
        .groupBy(F.col(source.key).alias("record_id"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in raw.columns[1:])
            ).alias("differing_columns"),
        )
        .filter(F.col("row_count") > 1)
    )


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every row dropped between bronze and silver, and return counts by table, id and reason."""
    return quarantine_rejected_rows(
        open_extract(spark, data_dir), Lakehouse.for_products(spark).monitoring
    )


def date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date values that cleansing turns into nulls."""
    extract = open_extract(spark, data_dir)
    tables = {source: extract.raw(source.name) for source in SOURCES}
    reports = {
        s.name: find_unparseable_dates(raw, s.key)
        for s, raw in tables.items()
        if unconverted_date_columns(raw)
    }
    return union_with_label(reports, "table_name")


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spelling variants that split one label across a mart's groups, and propose the most frequent one."""
    silver = open_extract(spark, data_dir).silver
    label_dfs = (
        silver.rows(t).unpivot([], names, "column_name", "spelling")
        for t, names in LABEL_COLUMNS.items()
    )
    return find_spelling_variants(union_all(label_dfs))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that are still duplicated in silver and therefore inflate mart totals."""
    return for_each_source(open_extract(spark, data_dir), repeated_keys)

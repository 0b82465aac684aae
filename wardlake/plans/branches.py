"""Load branch CSV exports, whose columns vary between files, into tables with schema evolution."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake import folders
from wardlake.functions.fields import parse_header_fields, parse_field, split_fields
from wardlake.functions.measures import sum_counts
from wardlake.functions.text import column, label
from wardlake.operators.frames import create_small_df, union_with_label, zero_fill
from wardlake.operators.skew import skew_join
from wardlake.schemas import SOURCES, TEXT, Source, schema_of
from wardlake.scratch import materialize, get_output_dir, release_materialized
from wardlake.session import run_concurrently
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import is_from_sources, is_header
from wardlake.sources.records import FILE_KEYS, assemble_records

log = logging.getLogger(__name__)

FILES_SCHEMA = "source_file string, file_id long, names array<string>, day date"
QUARANTINE_SCHEMA = (
    "source_file string, file_id long, line_no long, reason string, line_text string"
)


@dataclass(frozen=True)
class BranchTables:
    """One table of string columns per source, whose schema is the union of all loaded headers.

    A batch is a directory holding its rows for each table, its quarantined records and its file manifest. It is
    committed with one atomic move, so the data and manifest stay consistent. Existing rows are not rewritten when a
    column is added; the new column reads as null for them.
    """

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> None:
        """Append the files not yet in the manifest, with one batch per header delivery date."""
        lines = skew_join(
            lines.filter(is_from_sources(*SOURCES)),
            self.files(),
            FILE_KEYS,
            "left_anti",
        )
        files = materialize(_extract_file_metadata(lines))
        layouts = sorted(
            files.groupBy("day", "source_file").agg(_collect_column_names()).collect()
        )
        records = materialize(
            _validate_records(
                skew_join(assemble_records(lines), files, FILE_KEYS, sized_by=lines)
            ),
            partition_by="day",
        )
        for day in dict.fromkeys(layout.day for layout in layouts):
            day_filter = F.col("day") == day
            columns_by_source = {
                layout.source_file: layout.names
                for layout in layouts
                if layout.day == day
            }
            self._append(
                day,
                files.filter(day_filter),
                records.filter(day_filter),
                columns_by_source,
            )
        release_materialized(files, records)

    def read(self, source: Source) -> DataFrame:
        """Read all rows of one source, with columns in alphabetical order."""
        column_names = (
            self.files()
            .filter(is_from_sources(source))
            .agg(_collect_column_names())
            .first()
            .names
        )
        return self._stored(source.name, schema_of(**dict.fromkeys(column_names, TEXT)))

    def files(self) -> DataFrame:
        """Return the manifest of loaded files with their header ``names``, which is null for files without a header."""
        return self._stored("files", FILES_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their file, line and rejection reason."""
        return self._stored("quarantine", QUARANTINE_SCHEMA)

    def _append(
        self,
        day: date,
        files: DataFrame,
        records: DataFrame,
        columns_by_source: dict[str, list[str]],
    ) -> None:
        outputs = {
            "files": files,
            "quarantine": records.dropna(subset="reason").drop(
                "fields", "names", "day"
            ),
        }
        for source in SOURCES:
            if column_names := columns_by_source.get(source.file_name):
                outputs[source.name] = records.filter(
                    F.isnull("reason") & is_from_sources(source)
                ).select(*map(_field_by_name, column_names))
        batch_id = f"{day}-{uuid.uuid4().hex}"
        staging_dir = f"{self.folder}/_drafts/{batch_id}"
        folders.create_temporary(self.spark, staging_dir)
        list(
            run_concurrently(
                self.spark,
                lambda table: outputs[table].write.parquet(
                    f"{staging_dir}/batch/{table}"
                ),
                outputs,
            )
        )
        folders.move(
            self.spark, f"{staging_dir}/batch", f"{self.folder}/batches/{batch_id}"
        )
        folders.remove_temporary(self.spark, staging_dir)
        log.info("appended the files of %s for %s", day, ", ".join(columns_by_source))

    def _stored(self, table_name: str, schema: StructType | str) -> DataFrame:
        batch_paths = folders.glob_paths(
            self.spark, f"{self.folder}/batches/*/{table_name}"
        )
        return self.spark.read.schema(schema).parquet(*batch_paths)


def profile_branch_tables(tables: BranchTables) -> DataFrame:
    """For each table and column, count the files containing it, total rows, non-null values and distinct values."""

    def unpivot_source(source: Source) -> DataFrame:
        df = tables.read(source)
        if not df.columns:
            return create_small_df(tables.spark, [], "column_name string, value string")
        return df.unpivot([], list(map(column, df.columns)), "column_name", "value")

    group_keys = ["table_name", "column_name"]
    is_not_null = F.col("value").isNotNull()
    value_counts = (
        union_with_label(
            {source.name: unpivot_source(source) for source in SOURCES}, "table_name"
        )
        .groupBy(*group_keys, "value")
        .count()
    )
    column_stats = value_counts.groupBy(*group_keys).agg(
        sum_counts("count").alias("row_count"),
        sum_counts("count", is_not_null).alias("filled_rows"),
        F.count_if(is_not_null).alias("distinct_values"),
    )
    header_columns = tables.files().select(
        F.substring_index("source_file", ".", 1),
        F.explode(F.array_remove(F.array_distinct("names"), "")),
    )
    file_counts = (
        header_columns.toDF(*group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("files"))
    )
    return zero_fill(
        file_counts.join(column_stats, group_keys, "left"), column_stats.columns[2:]
    )


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append branch files, matching columns by header name, quarantine malformed records and profile the result."""
    tables = BranchTables(spark, get_output_dir(spark, "branches"))
    tables.load(open_extract(spark, data_dir).raw("branch_lines"))
    return profile_branch_tables(tables)


def _extract_file_metadata(lines: DataFrame) -> DataFrame:
    column_names = F.transform(
        parse_header_fields(F.col("line_text")), lambda name: label(name)
    )
    delivered_at = F.coalesce(
        F.min(F.when(is_header(), F.col("delivered_at"))), F.min("delivered_at")
    )
    headers = lines.filter(is_header()).select(*FILE_KEYS, column_names.alias("names"))
    return (
        lines.groupBy(*FILE_KEYS)
        .agg(delivered_at.cast("date").alias("day"))
        .join(headers, FILE_KEYS, "left")
    )


def _validate_records(records: DataFrame) -> DataFrame:
    """Split valid records into ``fields``; malformed records keep their raw text and get a rejection ``reason``."""
    field_count_diff = F.size("fields") - F.size("names")
    is_valid = F.isnull("reason")
    reason = (
        F.when(F.isnull("names"), "no_header")
        .when(~F.col("is_closed"), "open_quote")
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    return (
        records.withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("reason", reason)
        .withColumns(
            {
                "fields": F.when(is_valid, F.col("fields")),
                "line_text": F.when(~is_valid, F.col("line_text")),
            }
        )
        .drop("is_closed", "n_lines")
    )


def _collect_column_names() -> Column:
    return F.sort_array(
        F.array_remove(F.array_distinct(F.flatten(F.collect_set("names"))), "")
    ).alias("names")


def _field_by_name(name: str) -> Column:
    """Look up a field by ``name`` in the record's own header, using the first occurrence if it is duplicated."""
    return parse_field(
        F.get("fields", (F.array_position("names", name) - 1).cast("int")), TEXT
    ).alias(name)

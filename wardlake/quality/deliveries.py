"""Pre-load validation of delivered CSV files, run on their archived lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.fields import (
    has_open_quote,
    parse_header_fields,
    parse_field,
    split_fields,
)
from wardlake.functions.measures import any_of
from wardlake.functions.text import label
from wardlake.operators.frames import min_row_per_key
from wardlake.operators.skew import skew_join
from wardlake.schemas import SOURCES, TEXT, TREATMENTS, Source
from wardlake.scratch import materialize
from wardlake.session import run_concurrently
from wardlake.sources.extract import open_extract
from wardlake.sources.landing import (
    infer_types,
    is_from_sources,
    is_header,
    is_record,
    restore_landing_from_extract,
    typed_columns,
)
from wardlake.sources.records import assemble_records
from wardlake.sources.tables import Database, Lakehouse, VerificationError

QUARANTINE_TABLE = "landing_quarantine"


def delivery_counts(lines_df: DataFrame) -> DataFrame:
    """Count the files, records and blank lines delivered under each file name."""
    file_stats_df = lines_df.groupBy("source_file", "file_id").agg(
        F.count_if(is_record()).alias("records"),
        F.count_if((F.col("line_no") > 1) & ~is_record()).alias("blank_lines"),
        F.max("delivered_at").alias("delivered_at"),
    )
    return file_stats_df.groupBy("source_file").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("records") == 0).alias("empty_files"),
        F.sum("records").alias("record_count"),
        F.sum("blank_lines").alias("blank_lines"),
        F.max("delivered_at").alias("last_delivered_at"),
    )


def infer_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer a schema per file name, using its first header and the narrowest type that fits each column's values."""
    line = F.col("line_text")
    types_df = infer_types(
        lines_df.filter(is_record()), split_fields(line), ["source_file"]
    )
    return (
        min_row_per_key(
            lines_df.filter(is_header()), ["source_file"], ["file_id", "line_text"]
        )
        .select(
            "source_file",
            F.posexplode(parse_header_fields(line)).alias("index", "column_name"),
        )
        .select("source_file", (F.col("index") + 1).alias("position"), "column_name")
        .join(types_df, ["source_file", "position"], "left")
        .fillna({"inferred_type": "string", "filled_values": 0})
    )


def detect_header_drift(lines_df: DataFrame) -> DataFrame:
    """Find added, missing or renamed columns in each file's header by position, ignoring case and padding."""
    expected_names = F.coalesce(
        *(
            F.when(is_from_sources(source), F.lit(source.schema.names))
            for source in SOURCES
        )
    )
    actual_names = F.transform(
        parse_header_fields(F.col("line_text")), lambda name: label(name)
    )
    name_pairs = F.arrays_zip(
        expected_names.alias("expected_name"), actual_names.alias("found_name")
    )
    drift = (
        F.when(F.isnull("expected_name"), "added")
        .when(F.isnull("found_name"), "missing")
        .otherwise("renamed")
    )
    return (
        lines_df.filter(is_header() & is_from_sources(*SOURCES))
        .select(
            "file_id", "source_file", F.posexplode(name_pairs).alias("index", "names")
        )
        .select(
            "file_id", (F.col("index") + 1).alias("position"), "source_file", "names.*"
        )
        .filter(~F.col("expected_name").eqNullSafe(F.col("found_name")))
        .withColumn("drift", drift)
    )


def validate_records(lines_df: DataFrame) -> DataFrame:
    """Return every record of the five sources with its first validation failure as ``reason``, or null if valid."""
    line = F.col("line_text")
    fields = F.col("fields")
    header_width = F.col("width")
    header_widths_df = lines_df.filter(is_header()).select(
        "file_id", F.size(parse_header_fields(line)).alias("width")
    )
    records_df = lines_df.filter(is_record() & is_from_sources(*SOURCES)).select(
        "file_id", "line_no", "source_file", "line_text"
    )
    reason = (
        F.when(header_width.isNull(), "no_header")
        .when(has_open_quote(line), "open_quote")
        .when(F.size(fields) < header_width, "too_few_fields")
        .when(F.size(fields) > header_width, "too_many_fields")
        .when(
            any_of(
                is_from_sources(source) & _has_unparseable_value(fields, source)
                for source in SOURCES
            ),
            "bad_value",
        )
    )
    parsed_df = skew_join(records_df, header_widths_df, "file_id").withColumn(
        "fields", split_fields(line)
    )
    return parsed_df.select(
        "file_id", "line_no", "source_file", reason.alias("reason"), "line_text"
    )


def reassemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records split by newlines inside quoted fields, returning each with its file and first line number.

    Lines are concatenated without limit until the quote closes, and kept only if they form a valid record.
    """
    line = F.col("line_text")
    multiline_df = (
        assemble_records(lines_df.filter(is_from_sources(*SOURCES)))
        .filter("n_lines > 1")
        .drop("n_lines", "is_closed")
    )
    validated_df = validate_records(
        materialize(
            multiline_df.unionByName(
                lines_df.filter(is_header()).select(*multiline_df.columns)
            )
        )
    )
    return validated_df.filter(F.isnull("reason")).select(
        "file_id", "line_no", "source_file", line.alias("record_text")
    )


def quarantine(
    lines_df: DataFrame, target_db: Database, quarantine_db: Database
) -> DataFrame:
    """Write valid records to one typed table per source, and quarantine malformed ones with their location and reason.

    Returns the quarantine table after reconciling the written row counts with the number of delivered records.
    """
    validated_df = materialize(validate_records(lines_df), partition_by="source_file")
    is_valid = F.isnull("reason")

    def write_valid_records(source: Source) -> int:
        fields_df = validated_df.filter(is_valid & is_from_sources(source)).select(
            split_fields(F.col("line_text")).alias("fields")
        )
        return target_db.publish(
            fields_df.select(*typed_columns(F.col("fields"), source)), source.name
        )

    target_db.create()
    valid_count = sum(
        run_concurrently(lines_df.sparkSession, write_valid_records, SOURCES)
    )
    invalid_count = quarantine_db.publish(
        validated_df.filter(~is_valid), QUARANTINE_TABLE
    )
    delivered_count = lines_df.filter(is_record() & is_from_sources(*SOURCES)).count()
    if valid_count + invalid_count != delivered_count:
        raise VerificationError(
            f"{delivered_count} records were delivered, but {valid_count} accepted and {invalid_count} set aside"
        )
    return quarantine_db.read(QUARANTINE_TABLE)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered treatments as CSV with their declared types, keeping malformed records."""
    return restore_landing_from_extract(
        open_extract(spark, data_dir), [TREATMENTS]
    ).read_declared(TREATMENTS)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's column names and types from all its records."""
    return infer_schemas(open_extract(spark, data_dir).raw("landing_lines"))


def landing_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records delivered for each source."""
    return delivery_counts(open_extract(spark, data_dir).raw("landing_lines"))


def landing_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered files whose header does not match the source's schema."""
    return detect_header_drift(open_extract(spark, data_dir).raw("landing_lines"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records, and return the malformed ones with their location and reason."""
    lake = Lakehouse.for_products(spark)
    return quarantine(
        open_extract(spark, data_dir).raw("landing_lines"), lake.bronze, lake.monitoring
    )


def landing_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records quarantined only because of embedded newlines, so they can be redelivered."""
    return reassemble_multiline_records(
        open_extract(spark, data_dir).raw("landing_lines")
    )


def _has_unparseable_value(fields: Column, source: Source) -> Column:
    typed_fields = [
        (F.get(fields, index), f.dataType)
        for index, f in enumerate(source.schema)
        if f.dataType != TEXT
    ]
    return any_of(
        (text != "") & parse_field(text, data_type).isNull()
        for text, data_type in typed_fields
    )

"""Read CSV exports from the landing directory and restore them from the archive table of raw lines."""

from __future__ import annotations

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.fields import (
    INFERRED_TYPES,
    compatible_type_mask,
    narrowest_type,
    parse_field,
    split_fields,
)
from wardlake.functions.text import column
from wardlake.operators.frames import literal_rows
from wardlake.operators.sizing import estimate_task_count
from wardlake.schemas import SOURCES, TEXT, Source, schema_of
from wardlake.scratch import create_scratch_dir
from wardlake.sources.extract import Extract

# These two Unicode noncharacters are reserved for internal use, so they do not occur in the input.
_WHOLE_LINE_CSV_OPTIONS = {"sep": "\ufdd0", "quote": "\ufdd1", "escape": "\ufdd1"}

# Reader options that change how a line is parsed into fields.
_DIALECT_OPTIONS = set(
    "sep delimiter quote escape multiline nullvalue emptyvalue ignoreleadingwhitespace ignoretrailingwhitespace".split()
)


@dataclass(frozen=True)
class LandingFolder:
    """A directory with one CSV file, or one subdirectory of CSV files, per source. Every file has a header.

    By default, fields map to the declared columns by position and the header is ignored. With ``by_header``, they map
    by header name, in any case and order; extra columns are then kept, and all files of a source must have the same
    header. In both modes, short records are padded with nulls, long ones are truncated, and none are dropped.
    ``options`` are passed to Spark's CSV reader; if they set a custom dialect, its ``maxColumns`` limit also applies.
    """

    spark: SparkSession
    folder: str
    by_header: bool = False
    name_prefix: str = ""
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, source: Source) -> str:
        return f"{self.folder}/{self.name_prefix}{source.file_name}"

    def read_text(self, source: Source) -> DataFrame:
        """Read every field as a raw string; empty fields become null."""
        if not self._has_usual_dialect():
            return self._read_csv(source, source.schema.names)
        lines = self._read_lines(source)
        column_names = source.schema.names
        if self.by_header:
            header = next(csv.reader(lines.columns, escapechar="\\"))
            column_names = [
                name.strip() or f"_c{position}" for position, name in enumerate(header)
            ]
        fields_df = lines.select(split_fields(column(lines.columns[0])).alias("fields"))
        return fields_df.select(
            *(
                parse_field(F.get("fields", i), TEXT).alias(name)
                for i, name in enumerate(column_names)
            )
        )

    def read_declared(self, source: Source) -> DataFrame:
        """Read records with the source's declared types; unparseable values become null."""
        raw_df = self.read_text(source)
        types = {f.name: f.dataType for f in source.schema}
        return raw_df.withColumns(
            {
                name: parse_field(column(name), types.get(name, TEXT))
                for name in raw_df.columns
            }
        )

    def read_inferred(self, source: Source) -> DataFrame:
        """Read records, using one extra pass to infer the narrowest type that fits all values in each column.

        Inference is stricter than Spark's ``inferSchema``: a padded date or a malformed value leaves its column as a
        string, so no input data is lost.
        """
        raw_df = self.read_text(source)
        inferred = infer_types(raw_df, F.array(*map(column, raw_df.columns))).collect()
        types = {
            raw_df.columns[row.position - 1]: INFERRED_TYPES[row.inferred_type]
            for row in inferred
        }
        return raw_df.withColumns(
            {name: column(name).cast(types.get(name, TEXT)) for name in raw_df.columns}
        )

    def record_count(self, source: Source) -> int:
        """Count the records, excluding headers and blank lines."""
        return (
            self._read_lines(source)
            if self._has_usual_dialect()
            else self.read_text(source)
        ).count()

    def arguments(self) -> dict:
        """Return the constructor arguments needed to recreate this instance, excluding the Spark session."""
        return {name: value for name, value in vars(self).items() if name != "spark"}

    def _has_usual_dialect(self) -> bool:
        return not _DIALECT_OPTIONS & {name.lower() for name in self.options}

    def _read_lines(self, source: Source) -> DataFrame:
        """Read each record as one string, to be split as in streaming jobs and checks, with no field count limit."""
        return self._read_csv(source, ["line"], **_WHOLE_LINE_CSV_OPTIONS)

    def _read_csv(
        self, source: Source, column_names: Sequence[str], **options: str
    ) -> DataFrame:
        reader = self.spark.read.options(header=True, **self.options, **options)
        if not self.by_header:
            return reader.schema(schema_of(**dict.fromkeys(column_names, TEXT))).csv(
                self.path(source)
            )
        raw_df = reader.csv(self.path(source), enforceSchema=False)
        return raw_df.toDF(*(name.strip().lower() for name in raw_df.columns))


def infer_types(
    records: DataFrame, fields: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``inferred_type`` and ``filled_values`` count for each key and ``position`` with non-empty values."""
    value = F.col("value")
    return (
        records.select(*keys, F.posexplode(fields).alias("index", "value"))
        .filter(value != "")
        .groupBy(*keys, (F.col("index") + 1).alias("position"))
        .agg(
            F.bit_and(compatible_type_mask(value)).alias("fitting"),
            F.count("*").alias("filled_values"),
        )
        .select(
            *keys,
            "position",
            narrowest_type(F.col("fitting")).alias("inferred_type"),
            "filled_values",
        )
    )


def is_header() -> Column:
    """Return whether an archived line is its file's header."""
    return F.col("line_no") == 1


def is_record() -> Column:
    """Return whether an archived line is a data record (neither a header nor blank)."""
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def is_from_sources(*sources: Source) -> Column:
    """Return whether an archived line comes from one of the given sources."""
    return F.col("source_file").isin([source.file_name for source in sources])


def typed_columns(fields: Column, source: Source) -> list[Column]:
    """Parse a field array into the source's columns by position; missing, empty and unparseable values become null."""
    return [
        parse_field(F.get(fields, i), f.dataType).alias(f.name)
        for i, f in enumerate(source.schema)
    ]


def restore_landing(
    lines: DataFrame, output_dir: str, sources: Sequence[Source] = SOURCES
) -> LandingFolder:
    """Write archived lines back to CSV files with headers, so that a past delivery can be replayed.

    Records are distributed evenly across the output files regardless of input skew, and each file gets the source's
    standard header. Every source has at least one file.
    """
    spark = lines.sparkSession
    num_files = estimate_task_count(lines)
    # The CSV reader skips lines containing only control characters, so quote them to preserve the record.
    line_text = F.regexp_replace("line_text", r"^([\x00-\x20]++)\z", '"$1"')
    records = lines.filter(is_record() & is_from_sources(*sources)).select(
        "source_file",
        F.pmod(F.hash("file_id", "line_no"), F.lit(num_files)).alias("file"),
        F.lit(True).alias("is_record"),
        line_text.alias("line_text"),
    )
    header_lines = literal_rows(
        {"source_file": source.file_name, "line_text": ",".join(source.schema.names)}
        for source in sources
    )
    headers = spark.range(num_files, numPartitions=1).select(
        F.col("id").cast("int").alias("file"),
        F.lit(False).alias("is_record"),
        header_lines,
    )
    (
        records.unionByName(headers)
        .repartitionById(num_files, "file")
        .sortWithinPartitions("source_file", "is_record")
        .select("source_file", "line_text")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy("source_file")
        .text(output_dir)
    )
    return LandingFolder(
        spark, output_dir, name_prefix="source_file=", options={"lineSep": "\n"}
    )


def restore_landing_from_extract(
    extract: Extract, sources: Sequence[Source] = SOURCES
) -> LandingFolder:
    """Restore the delivery archived in an extract's ``landing_lines`` to scratch storage."""
    output_dir = f"{create_scratch_dir(extract.spark, 'landing')}/files"
    return restore_landing(extract.raw("landing_lines"), output_dir, sources)

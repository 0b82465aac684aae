"""Tests for databases, partitioned tables, landing folders and scratch storage."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import list_parquet_files, collect_sorted_rows
from wardlake import folders
from wardlake.functions.fields import split_fields
from wardlake.operators.frames import create_small_df
from wardlake.schemas import BILLING, INT, TEXT, schema_of
from wardlake.scratch import (
    materialize,
    release_materialized,
    shared_root,
    tracking_steps,
)
from wardlake.session import run_concurrently, temporary_settings
from wardlake.sources.landing import LandingFolder, typed_columns
from wardlake.sources.partitioned import PartitionedTable
from wardlake.sources.tables import (
    TABLE_FORMAT_SETTING,
    Database,
    Lakehouse,
    LayerReader,
    SchemaChangeError,
    VerificationError,
)


@pytest.fixture
def rows(spark):
    return create_small_df(spark, [(1, "a"), (2, "b"), (3, "c")], "id int, name string")


def test_overwrite_replaces_rows_matching_columns_by_name(lake, rows):
    lake.bronze.overwrite(rows, "things")
    lake.bronze.overwrite(rows.filter("id = 2").select("name", "id"), "things")
    assert collect_sorted_rows(lake.bronze.read("things")) == [(2, "b")]


def test_overwrite_reports_schema_changes_and_preserves_table(lake, rows):
    lake.bronze.overwrite(rows, "things")
    expected_diff = (
        r"id \(int -> string\), name \(string -> absent\), new \(absent -> int\)"
    )
    with pytest.raises(SchemaChangeError, match=expected_diff):
        lake.bronze.overwrite(
            rows.select(F.col("id").cast("string"), F.lit(1).alias("new")), "things"
        )
    assert collect_sorted_rows(lake.bronze.read("things")) == collect_sorted_rows(rows)


def test_publish_creates_database_with_comment_and_allows_schema_change(
    spark, lake, rows
):
    assert lake.gold.publish(rows, "things") == 3
    assert lake.gold.publish(rows.select("name").limit(1), "things") == 1
    assert lake.gold.read("things").columns == ["name"]
    assert spark.catalog.getDatabase(lake.gold.name).description == lake.gold.comment


def test_publish_detects_row_count_mismatch_and_preserves_table(
    lake, rows, monkeypatch
):
    lake.gold.publish(rows.limit(1), "things")
    original_draft = Database.draft
    monkeypatch.setattr(
        Database,
        "draft",
        lambda *args: replace(original_draft(*args), rows=rows.limit(2)),
    )
    with pytest.raises(VerificationError, match="holds 2 rows, but 3 were written"):
        lake.gold.publish(rows, "things")
    assert lake.gold.read("things").count() == 1


@pytest.mark.parametrize(
    "write", [Database.overwrite, Database.replace, Database.publish]
)
def test_partial_write_failure_leaves_table_unchanged(spark, lake, write):
    range_df = spark.range(1000, numPartitions=4)
    failing_df = range_df.select(
        F.when(F.col("id") < 900, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    for table_exists in (False, True):
        with pytest.raises(Exception, match="lost"):
            write(lake.silver, failing_df, "things")
        assert (
            lake.silver.exists("things") == table_exists
            and lake.silver.old_copies() == []
        )
        assert (
            not table_exists
            or spark.table(lake.silver.qualified("things")).count() == 4
        )
        write(lake.silver, range_df.limit(4), "things")


def test_interrupted_swap_leaves_previous_version_readable(spark, lake, rows):
    lake.silver.replace(rows, "things")
    folders.move(
        spark,
        lake.silver.path("things"),
        LayerReader(spark, lake.silver.folder).outgoing("things"),
    )
    assert collect_sorted_rows(lake.silver.read("things")) == collect_sorted_rows(rows)
    lake.silver.overwrite(rows.limit(1), "things")
    assert lake.silver.read("things").count() == 1 and lake.silver.old_copies() == []


def test_overwrite_retains_version_written_by_another_application(spark, lake, rows):
    rows.write.parquet(lake.silver.path("things"))
    for row_count in (1, 2):
        lake.silver.overwrite(rows.limit(row_count), "things")
    (backup_path,) = lake.silver.old_copies()
    assert (
        collect_sorted_rows(spark.read.parquet(backup_path))
        == collect_sorted_rows(rows)
        and lake.silver.read("things").count() == 2
    )


def test_append_conforms_to_schema_and_preserves_existing_rows(spark, lake, rows):
    lake.monitoring.append(rows, "things")
    lake.monitoring.append(
        create_small_df(spark, [("d", 4), (None, 5)], "name string, id short"), "things"
    )
    assert collect_sorted_rows(lake.monitoring.read("things")) == [
        *collect_sorted_rows(rows),
        (4, "d"),
        (5, None),
    ]


def test_reopened_lakehouse_discovers_tables_by_path(spark, lake, rows):
    lake.silver.replace(rows, "things")
    reopened = Lakehouse.at(spark, lake.root, prefix=f"again_{lake.silver.name}_")
    for df in run_concurrently(spark, reopened.silver.read, ["things"] * 6):
        assert collect_sorted_rows(df) == collect_sorted_rows(rows)
    with pytest.raises(LookupError):
        reopened.silver.read("others")


def test_table_format_is_configurable(spark, lake, rows):
    with temporary_settings(spark, {TABLE_FORMAT_SETTING: "orc"}):
        for _ in range(2):
            lake.bronze.overwrite(rows, "things")
        stored_df = Lakehouse.at(
            spark, lake.root, prefix=f"again_{lake.silver.name}_"
        ).bronze.read("things")
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(rows) and all(
        path.endswith(".orc") for path in stored_df.inputFiles()
    )


def test_scratch_databases_are_dropped_from_persistent_catalog_at_exit(
    spark, lake, rows, monkeypatch
):
    exit_handlers = []
    monkeypatch.setattr("wardlake.sources.tables.has_permanent_catalog", lambda _: True)
    monkeypatch.setattr(
        "atexit.register", lambda *args: exit_handlers.append(partial(*args))
    )
    scratch_lake = Lakehouse.scratch(spark)
    for lakehouse in (lake, scratch_lake):
        lakehouse.gold.replace(rows, "things")
    exit_handlers[0]()
    assert (
        not spark.catalog.databaseExists(scratch_lake.gold.name)
        and lake.gold.read("things").count() == 3
    )


def test_reusing_database_name_for_another_location_raises(spark, lake, rows, tmp_path):
    lake.silver.replace(rows, "things")
    conflicting_db = Database(spark, lake.silver.name, str(tmp_path))
    with pytest.raises(ValueError, match="prefix"):
        conflicting_db.overwrite(rows.limit(1), "things")
    assert lake.silver.read("things").count() == 3


def test_replace_partitions_leaves_other_partitions_unchanged(spark, rows, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "things"), schema_of(id=INT, name=TEXT), "name"
    )
    assert collect_sorted_rows(table.read()) == []
    table.replace_all(rows)
    files_before = list_parquet_files(tmp_path / "things" / "name=c")
    table.replace_partitions(
        table.read(["a"]).withColumn("id", F.col("id") + 10), ["a", "b"]
    )
    assert collect_sorted_rows(table.read()) == [(3, "c"), (11, "a")]
    assert list_parquet_files(tmp_path / "things" / "name=c") == files_before


def test_failed_write_leaves_partitions_unchanged(spark, rows, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "things"), schema_of(id=INT, name=TEXT), "name"
    )
    table.replace_all(rows)
    with pytest.raises(Exception, match="lost"):
        table.replace_partitions(
            table.read().withColumn("id", F.raise_error("lost").cast("int")),
            ["a", "b", "c"],
        )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(rows)


def test_landing_preserves_malformed_records_and_invalid_values(spark, tmp_path):
    # Synthetic records: one valid, one with invalid values and an extra field, one truncated.
    valid_line = "B1,P1,A1,T1,2024-01-05,7.5,Card,Paid"
    malformed_line = 'B2,"",A1,T1,2024-01-06,waived," Cash",Paid,X'
    lines = ["ANY,HEADER", valid_line, "", malformed_line, "B3"]
    (tmp_path / "billing.csv").write_text("\r\n".join(lines))
    landing = LandingFolder(spark, str(tmp_path))
    assert landing.record_count(BILLING) == 3
    inferred_df = landing.read_inferred(BILLING)
    assert collect_sorted_rows(
        inferred_df, "bill_id", "patient_id", "bill_date", "amount", "payment_method"
    ) == [
        ("B1", "P1", date(2024, 1, 5), "7.5", "Card"),
        ("B2", None, date(2024, 1, 6), "waived", " Cash"),
        ("B3", None, None, None, None),
    ]
    assert collect_sorted_rows(landing.read_declared(BILLING), "bill_id", "amount") == [
        ("B1", 7.5),
        ("B2", None),
        ("B3", None),
    ]


def test_batch_and_streaming_parsers_agree_on_unclosed_quotes_and_wide_records(
    spark, tmp_path
):
    lines = ['B1,"', "B2,P2" + ",x" * 30_000, 'B3,"P\\"3"']
    (tmp_path / "billing.csv").write_text("\n".join(["header", *lines]))
    batch_df = LandingFolder(spark, str(tmp_path)).read_declared(BILLING)
    lines_df = create_small_df(spark, zip(lines), "line string")
    assert collect_sorted_rows(batch_df) == collect_sorted_rows(
        lines_df.select(*typed_columns(split_fields(F.col("line")), BILLING))
    )
    assert collect_sorted_rows(batch_df, "bill_id", "patient_id") == [
        ("B1", None),
        ("B2", "P2"),
        ("B3", 'P"3'),
    ]


def test_reader_options_override_csv_dialect(spark, tmp_path):
    (tmp_path / "billing.csv").write_text("header\nB1;P,1\n")
    landing = LandingFolder(spark, str(tmp_path), options={"sep": ";"})
    assert collect_sorted_rows(landing.read_text(BILLING), "bill_id", "patient_id") == [
        ("B1", "P,1")
    ]


def test_by_header_reads_column_names_from_header(spark, tmp_path):
    (tmp_path / "billing.csv").write_text(
        "\ufeffAMOUNT, Bill_ID ,desk.no\n7.5,B1,3\nwaived,B2\n", encoding="utf-8"
    )
    landing = LandingFolder(spark, str(tmp_path), by_header=True)
    assert landing.read_inferred(BILLING).dtypes == [
        ("amount", "string"),
        ("bill_id", "string"),
        ("desk.no", "int"),
    ]
    assert collect_sorted_rows(landing.read_declared(BILLING)) == [
        (None, "B2", None),
        (7.5, "B1", "3"),
    ]


def test_by_header_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "billing.csv").mkdir()
    (tmp_path / "billing.csv" / "1.csv").write_text("bill_id,amount\nB1,1\n")
    (tmp_path / "billing.csv" / "2.csv").write_text("amount,bill_id\n2,B2\n")
    with pytest.raises(Exception, match="header"):
        LandingFolder(spark, str(tmp_path), by_header=True).read_inferred(BILLING)


def test_materialize_writes_under_shared_root(spark, rows):
    materialized_df = materialize(rows)
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(rows)
    assert all(
        shared_root(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_only_folders_owned_by_application_can_be_removed(spark, rows, tmp_path):
    materialized_df = materialize(rows)
    release_materialized(materialized_df)
    assert not any(folders.exists(spark, path) for path in materialized_df.inputFiles())
    with pytest.raises(ValueError):
        folders.remove_temporary(spark, str(tmp_path))
    assert not folders.remove_if_owned(spark, str(tmp_path)) and tmp_path.exists()


def test_tracking_steps_lists_unreleased_dataframes_in_scope(rows):
    materialize(rows)
    with tracking_steps() as outer:
        first_df = materialize(rows)
        with tracking_steps() as inner:
            release_materialized(materialize(rows))
            second_df = materialize(first_df)
    materialize(rows)
    assert outer == [first_df, second_df] and inner == [second_df]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert shared_root(configured_session) == "hdfs:///work"


def test_create_temporary_rejects_existing_folder(spark, tmp_path: Path):
    with pytest.raises(FileExistsError):
        folders.create_temporary(spark, str(tmp_path))


def test_run_concurrently_propagates_errors_in_input_order(spark):
    results = run_concurrently(spark, lambda divisor: 6 // divisor, [3, 0, 1])
    assert next(results) == 2
    with pytest.raises(ZeroDivisionError):
        next(results)


def test_temporary_settings_restores_previous_config(spark):
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.wardlake.example": 1}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.wardlake.example", None) is None

"""Test multiline record parsing and schema evolution against a sequential reference parser."""

from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import list_parquet_files, make_dataframe, collect_sorted_rows
from wardlake.plans.branches import BranchTables, landing_schema_evolution
from wardlake.schemas import BILLING, SOURCES
from wardlake.sources.records import assemble_records


def read_fields(text):
    """Parse a CSV record into fields, or return None if it has an unclosed quote."""
    fields = [""]
    in_quotes = False
    at_field_start = True
    characters = iter(text)
    for character in characters:
        if in_quotes and character == "\\":
            escaped = next(characters, "")
            fields[-1] += escaped if escaped in '"\\' else character + escaped
        elif character == '"' and (in_quotes or at_field_start):
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
        at_field_start = character == "," and not in_quotes
    return None if in_quotes else fields


def read_records(lines):
    """Assemble numbered lines into records, yielding (first line number, text, is_closed) for each."""
    buffered_lines = []
    for line_no, line in lines:
        buffered_lines.append((line_no, line))
        if (
            read_fields(text := "\n".join(line for _, line in buffered_lines))
            is not None
        ):
            yield from [(buffered_lines[0][0], text, True)] if text.strip(" ") else []
            buffered_lines = []
    yield from ((*line, False) for line in buffered_lines)


def expected_profile(data_dir):
    lines_by_file = defaultdict(dict)
    file_counts = Counter()
    rows_by_table = defaultdict(list)
    for line in pq.read_table(f"{data_dir}/branch_lines.parquet").to_pylist():
        lines_by_file[line["source_file"], line["file_id"]][line["line_no"]] = line[
            "line_text"
        ]
    for (source_file, _), lines in lines_by_file.items():
        if 1 in lines and source_file in [source.file_name for source in SOURCES]:
            table_name = source_file.removesuffix(".csv")
            columns = [
                column.strip(" ").lower()
                for column in read_fields(lines.pop(1).removeprefix("\ufeff"))
            ]
            file_counts.update((table_name, column) for column in set(columns) - {""})
            records = [
                read_fields(text)
                for _, text, is_closed in read_records(sorted(lines.items()))
                if is_closed
            ]
            rows_by_table[table_name] += [
                dict(zip(columns[::-1], fields[::-1]))
                for fields in records
                if len(fields) == len(columns)
            ]
    for (table_name, column), file_count in sorted(file_counts.items()):
        values = [row[column] for row in rows_by_table[table_name] if row.get(column)]
        yield table_name, column, file_count, len(rows_by_table[table_name]), len(
            values
        ), len(set(values))


def make_landing_lines(spark, *files):
    """Build a branch_lines DataFrame from synthetic billing files given as (file_id, delivered_at, text)."""
    lines = [
        (file_id, line_no, "billing.csv", delivered_at, line)
        for file_id, delivered_at, text in files
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]
    return make_dataframe(
        spark,
        "branch_lines",
        "file_id line_no source_file delivered_at line_text",
        *lines,
    )


@pytest.mark.parametrize("block_lines", [1, 7, 10_000])
def test_record_boundaries_do_not_depend_on_block_size(spark, block_lines):
    rng = Random(block_lines)
    files = [
        [
            (line_no, "".join(rng.choices('a, ,""\\', k=rng.randrange(5))))
            for line_no in range(2, 60)
        ]
        for _ in range(30)
    ]
    lines = [
        (file_id, "x.csv", *line) for file_id, file in enumerate(files) for line in file
    ]
    actual_df = assemble_records(
        make_dataframe(
            spark, "branch_lines", "file_id source_file line_no line_text", *lines
        ),
        block_lines,
    )
    expected = [
        (file_id, *record)
        for file_id, file in enumerate(files)
        for record in read_records(file)
    ]
    assert (
        collect_sorted_rows(actual_df, "file_id", "line_no", "line_text", "is_closed")
        == expected
    )


def test_load_merges_schema_by_name_and_is_idempotent(spark, tmp_path):
    tables = BranchTables(spark, str(tmp_path))
    first_file = (1, "2025-01-01", 'bill_id,amount\nB1,1\n\nB2\nB3,"cut\noff')
    second_file = (
        2,
        "2025-01-02",
        '\ufeffREMARK.TEXT, Bill_ID,,bill_id\n"two\nlines",B4,x,y\nB5,,,,',
    )
    tables.load(make_landing_lines(spark, first_file))
    assert tables.read(BILLING).columns == ["amount", "bill_id"]
    tables.load(make_landing_lines(spark, first_file, second_file))
    files_before = list_parquet_files(tmp_path)
    tables.load(make_landing_lines(spark, second_file))
    assert list_parquet_files(tmp_path) == files_before
    assert collect_sorted_rows(
        tables.read(BILLING), "bill_id", "amount", "remark.text"
    ) == [
        ("B1", "1", None),
        ("B4", None, "two\nlines"),
    ]
    assert collect_sorted_rows(tables.quarantine(), "file_id", "line_no", "reason") == [
        (1, 4, "too_few_fields"),
        (1, 5, "open_quote"),
        (1, 6, "open_quote"),
        (2, 4, "too_many_fields"),
    ]


@pytest.mark.parametrize("extract", ["small_dir", "odd_dir", "empty_dir"])
def test_stored_table_profile_matches_reference(request, spark, extract):
    data_dir = request.getfixturevalue(extract)
    assert collect_sorted_rows(landing_schema_evolution(spark, data_dir)) == list(
        expected_profile(data_dir)
    )

"""Test that a reload shuffles few rows and writes compressed output."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from tests.faults import track_text_shuffles
from tests.support import WELL_FORMED_ROW_COUNT
from wardlake.operators.cleansing import cleanse
from wardlake.session import temporary_settings
from wardlake.sources.extract import Extract


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_reload_compresses_output_and_shuffles_few_rows(
    spark, lake, orderly_dir, settings, codec
):
    with temporary_settings(spark, settings), track_text_shuffles(
        spark
    ) as shuffle_row_counts:
        lake.silver.overwrite(
            cleanse(Extract(spark, orderly_dir).raw("billing")), "billing"
        )
    footers = [
        pq.read_metadata(unquote(urlparse(uri).path))
        for uri in lake.silver.read("billing").inputFiles()
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}
    assert (
        sum(footer.num_rows for footer in footers) == WELL_FORMED_ROW_COUNT + 5
        and sum(shuffle_row_counts) < WELL_FORMED_ROW_COUNT / 10
    )

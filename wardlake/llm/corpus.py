"""Shared helpers for document tables: column selection, join keys and checkpointing of intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.frames import unique_column_name
from wardlake.scratch import materialize
from wardlake.session import temporary_settings

_STORAGE_SETTINGS = {
    # Shuffle files can be as large as the corpus and are not needed once the result is on shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep row groups small: rows can be megabytes long, and a reader may load a whole row group into memory.
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 4,
}

_RANKING_SLICES = 256


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        _doc_id().alias("doc_id"), text_or_empty().alias("text"), *extra_columns
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_join_key() -> Column:
    """Return a non-null key for joining results back to documents. It distinguishes texts that share an id."""
    return F.struct(
        _doc_id().alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def filter_by_document_keys(
    docs: DataFrame, doc_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the rows of ``docs`` that match ``doc_keys`` on ``doc_id`` and ``text_hash``; ``left_anti`` drops them."""
    key_col = unique_column_name(docs, "chosen")
    return docs.join(
        doc_keys.select(F.struct("doc_id", "text_hash").alias(key_col)),
        document_join_key() == F.col(key_col),
        how,
    )


def top_items_per_group(
    counts: DataFrame, group_col: str, item_col: str, limit: int
) -> DataFrame:
    """Return an array of the top ``limit`` items per group, ordered by descending ``count``, then ascending item."""

    def keep_top_n(df: DataFrame, *partition_keys: str | Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy(F.desc("count"), item_col)
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    # Rank within hash buckets first to bound the number of rows each group's final task has to sort.
    top_items = keep_top_n(
        keep_top_n(
            counts, F.pmod(F.xxhash64(item_col), F.lit(_RANKING_SLICES)), group_col
        ),
        group_col,
    )
    return top_items.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", item_col)))[item_col].alias(
            "items"
        )
    )


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and read it back, so the result survives executor loss."""
    with temporary_settings(df.sparkSession, _STORAGE_SETTINGS):
        return materialize(df)


def _doc_id() -> Column:
    return F.col("doc_id").cast("long")

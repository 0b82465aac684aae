"""Silver table access for marts and reports, either from storage or by cleansing raw tables on read."""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from wardlake.operators.cleansing import cleanse, standardize
from wardlake.operators.sizing import is_small
from wardlake.operators.skew import find_hot_keys
from wardlake.schemas import SOURCES_BY_NAME


class SilverTables:
    """Stored silver tables, accessed through a function that reads a table by name."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        # Reuse one DataFrame per table so that hot key detection runs only once.
        self._read = cache(read_table)
        self._derived = cache(lambda derive: derive(self))
        self._reading = threading.Lock()
        self._deriving = threading.RLock()

    def values(self, table: str) -> DataFrame:
        """Return the table's rows, possibly including exact duplicates.

        This is always a plain scan that supports predicate pushdown and column pruning. Prefer it wherever duplicates
        cannot affect the result, such as distinct counts, minimums and maximums.
        """
        with self._reading:
            return self._read(table)

    def once(self, derive: Callable[[SilverTables], DataFrame]) -> DataFrame:
        """Memoize the DataFrame that ``derive`` materializes from these tables, sharing it across callers and threads."""
        with self._deriving:
            return self._derived(derive)

    def rows(self, table: str, cluster_by: str | None = None) -> DataFrame:
        """Return the table's exact rows, after silver deduplication.

        Set ``cluster_by`` to the downstream grouping or join key so that all those steps share one shuffle. If that
        column has a hot key, each step keeps its own shuffle and partially aggregates before it.
        """
        df = self.values(table)
        is_skewed = (
            cluster_by is not None
            and not is_small(df)
            and find_hot_keys(df, [cluster_by])
        )
        return (
            self._spread_rows(table)
            if is_skewed
            else self._exact_rows(table, cluster_by)
        )

    def _spread_rows(self, table: str) -> DataFrame:
        return self.values(table)

    def _exact_rows(self, table: str, cluster_by: str | None) -> DataFrame:
        return (
            self.values(table).repartition(cluster_by)
            if cluster_by
            else self.values(table)
        )


class CleansedTables(SilverTables):
    """Silver tables computed on read, using a function that reads a raw table by name."""

    def __init__(self, read_raw: Callable[[str], DataFrame]):
        super().__init__(self._standardized)
        self._raw = cache(read_raw)

    def _standardized(self, table: str) -> DataFrame:
        source = SOURCES_BY_NAME[table]
        return standardize(self._raw(table), source.required_keys, source.date_columns)

    def _spread_rows(self, table: str) -> DataFrame:
        """Deduplicate with a single shuffle on all columns, which also distributes hot keys across tasks."""
        source = SOURCES_BY_NAME[table]
        return standardize(
            self._raw(table).distinct(), source.required_keys, source.date_columns
        )

    def _exact_rows(self, table: str, cluster_by: str | None) -> DataFrame:
        source = SOURCES_BY_NAME[table]
        return cleanse(
            self._raw(table), source.required_keys, source.date_columns, cluster_by
        )

"""Helpers shared by the refresh stages: per-table error context, and schema and sample logging."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wardlake.operators.profiling import preview

log = logging.getLogger(__name__)

# Sample rows contain personal data, so they use a dedicated logger that can be silenced or routed separately.
sample_log = logging.getLogger("wardlake.samples")


class LoadError(RuntimeError):
    """Raised when a table fails to load, aborting the stage. The original error is chained as the cause."""

    def __init__(self, layer: str, table: str, cause: Exception):
        super().__init__(f"could not load {layer} table {table}: {cause}")
        self.layer, self.table = layer, table


@contextmanager
def loading(layer: str, table: str) -> Iterator[None]:
    """Wrap any exception raised in the block in a ``LoadError`` that identifies the table."""
    try:
        yield
    except Exception as error:
        raise LoadError(layer, table, error) from error


def show(name: str, df: DataFrame) -> None:
    """Log a table's schema and a few sample rows."""
    log.info("%s has the schema %s", name, df.schema.simpleString())
    if sample_log.isEnabledFor(logging.INFO):
        for row in preview(df).collect():
            sample_log.info("%s sample: %s", name, row.asDict())

"""Run vectorized code over DataFrame partitions in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, object]


def map_texts(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: str,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``func`` to each partition, in batches holding about ``batch_bytes`` of the ``text`` column.

    Texts are never split, so a long text produces a larger batch. ``func`` yields the columns of ``schema`` by name.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_resize_batches(batches, batch_bytes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at the offsets in ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _resize_batches(batches: Batches, batch_bytes: int) -> Batches:
    buffer, remaining_bytes = [], batch_bytes
    for batch in batches:
        # Add a fixed per-row overhead so that batches of empty texts are bounded too.
        byte_offsets = offsets(pc.binary_length(batch["text"]).to_numpy() + 16)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], batch_bytes
    if buffer:
        yield pa.concat_batches(buffer)

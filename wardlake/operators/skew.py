"""Hot key detection and salted joins that spread skewed keys across tasks."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.measures import any_of
from wardlake.functions.text import column
from wardlake.operators.frames import create_small_df
from wardlake.operators.sizing import is_small, shuffle_partitions, will_broadcast

# A key is hot if its row count exceeds this setting. The default is the average row count per shuffle partition,
# with a floor of MIN_HOT_KEY_ROWS, which any task can process quickly.
HOT_KEY_ROWS_SETTING = "spark.wardlake.hotKeyRows"
MIN_HOT_KEY_ROWS = 20_000

# Row counts per key are estimated from a sample in which a key at the hot threshold has about this many rows.
SAMPLE_ROWS_PER_HOT_KEY = 100

# Salt buckets are hash-partitioned, so use several per task to even out the load.
SALT_BUCKETS_PER_TASK = 4

# Hot keys cannot be detected in advance for a stream, so every key is salted into this many buckets.
STREAM_SALT_BUCKETS = 16

_KEY_HASH = "_key_hash"
_SLICES = "_slices"
_SLICE = "_slice"

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], dict[int, int]]] = (
    WeakKeyDictionary()
)
_hot_key_locks: WeakKeyDictionary[DataFrame, threading.Lock] = WeakKeyDictionary()


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. Null keys also get a hash."""
    return F.xxhash64(*map(column, keys))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salt buckets.

    This only affects partitioning, never results, so an estimate is sufficient. It scans the key columns once and is
    cached per DataFrame. The number of keys returned is capped at the shuffle partition count, since any further key
    has fewer rows than the average partition.
    """
    with _hot_key_locks.setdefault(df, threading.Lock()):
        cache = _hot_key_cache.setdefault(df, {})
        if tuple(keys) not in cache:
            cache[tuple(keys)] = _measure_hot_keys(df, keys)
    return cache[tuple(keys)]


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, on, how)`` when ``facts`` may be heavily skewed on the join key.

    No salting is used if ``lookup`` will be broadcast, ``facts`` is small, or no key is hot. Otherwise each hot key's
    fact rows are salted into several buckets, and only that key's lookup rows are replicated to each. AQE's skew join
    optimization is not a substitute: it does not apply when a side has just been aggregated by the join key.

    Hot key detection eagerly scans ``facts`` once. If it is expensive to compute, pass its materialized source as
    ``sized_by``. ``how`` must be ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Intended for one or a few lookup rows per key. If both sides can have duplicate keys, use ``many_to_many_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated parent rows")
    if any(facts.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"the two sides give {', '.join(keys)} different types, which hash differently"
        )

    facts_are_small = not facts.isStreaming and is_small(facts)
    if (facts_are_small and is_small(lookup)) or will_broadcast(lookup):
        return facts.join(lookup, keys, how)
    if facts.isStreaming:
        return _salted_join(
            *(
                df.withColumn(_SLICES, F.lit(STREAM_SALT_BUCKETS))
                for df in (facts, lookup)
            ),
            keys,
            how,
        )
    if facts_are_small:
        # Spark cannot broadcast the left side of a left join, but a semi join on its keys can prefilter the right side.
        return facts.join(
            lookup.join(facts.select(*keys), keys, "left_semi"), keys, how
        )
    hot_keys = find_hot_keys(facts if sized_by is None else sized_by, keys)
    if not hot_keys:
        return facts.join(lookup, keys, how)
    salt_counts = F.broadcast(
        create_small_df(
            facts.sparkSession, hot_keys.items(), f"{_KEY_HASH} long, {_SLICES} int"
        )
    )
    sides = (
        df.withColumn(_KEY_HASH, key_hash(keys)).join(salt_counts, _KEY_HASH, "left")
        for df in (facts, lookup)
    )
    return _salted_join(*(side.drop(_KEY_HASH) for side in sides), keys, how)


def many_to_many_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Compute a ``left`` or ``inner`` many-to-many join, whose output can be skewed even when the inputs are small.

    A key's cost is its fact row count times its lookup row count. If that is too much for one task, both sides are
    salted and each pair of salt buckets is joined separately. Both sides are counted first, so materialize the inputs.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left", "inner"):
        raise ValueError(f"a {how} join does not multiply rows")
    grids = _heavy_key_salt_grids(facts, lookup, keys)
    if not grids:
        return skew_join(facts, lookup, keys, how)
    salt_counts = F.broadcast(
        create_small_df(
            facts.sparkSession, grids, f"{_KEY_HASH} long, {_SLICES} array<int>"
        )
    )
    num_partitions = shuffle_partitions(facts)

    def salt_side(df: DataFrame, side: int) -> DataFrame:
        grid_shape = F.col(_SLICES)
        salt = F.pmod(
            key_hash(df.columns) % grid_shape[side] + F.spark_partition_id(),
            grid_shape[side],
        ).cast("int")
        hot_rows = df.withColumn(_KEY_HASH, key_hash(keys)).join(salt_counts, _KEY_HASH)
        hot_rows = hot_rows.withColumn(
            _SLICE, F.explode(F.sequence(F.lit(0), grid_shape[1 - side] - 1))
        )
        cell = (
            F.xxhash64(_KEY_HASH, _SLICE, salt)
            if side
            else F.xxhash64(_KEY_HASH, salt, _SLICE)
        )
        # An explicit partition count stops AQE from coalescing partitions that are only small before the join.
        return hot_rows.select(
            *map(column, df.columns), cell.alias(_SLICE)
        ).repartition(num_partitions, _SLICE, *keys)

    hot_joined = (
        salt_side(facts, 0)
        .join(salt_side(lookup, 1).hint("merge"), [_SLICE, *keys])
        .drop(_SLICE)
    )
    is_ordinary = ~key_hash(keys).isin([key for key, _ in grids]) | any_of(
        column(key).isNull() for key in keys
    )
    return skew_join(
        facts.filter(is_ordinary), lookup.filter(is_ordinary), keys, how
    ).unionByName(hot_joined)


def _heavy_key_salt_grids(
    facts: DataFrame, lookup: DataFrame, keys: list[str]
) -> list[tuple[int, list[int]]]:
    """Return (key hash, salt buckets per side) for the keys with the most output rows, at most one per partition."""
    configured_rows = facts.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
    num_partitions = shuffle_partitions(facts)
    threshold = int(configured_rows or MIN_HOT_KEY_ROWS)
    has_key = ~any_of(column(key).isNull() for key in keys)
    left, right = (
        df.filter(has_key).select(key_hash(keys).alias(_KEY_HASH))
        for df in (facts, lookup)
    )
    tagged = left.withColumn("is_fact", F.lit(True)).union(
        right.withColumn("is_fact", F.lit(False))
    )
    counts = tagged.groupBy(_KEY_HASH).agg(
        F.count_if("is_fact").alias("facts"), F.count("*").alias("rows")
    )
    counts = counts.withColumn(
        "rows", F.col("facts").cast("double") * (F.col("rows") - F.col("facts"))
    )
    grids = []
    for key, fact_rows, output_rows in (
        counts.filter(F.col("rows") > threshold)
        .orderBy(F.desc("rows"))
        .take(num_partitions)
    ):
        num_cells = SALT_BUCKETS_PER_TASK * min(
            math.ceil(output_rows / threshold), num_partitions
        )
        # Square grid cells, with equal row counts from each side, minimize replication.
        fact_buckets = min(
            max(round(fact_rows * math.sqrt(num_cells / output_rows)), 1), num_cells
        )
        grids.append((key, [fact_buckets, math.ceil(num_cells / fact_buckets)]))
    return grids


def _measure_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    configured_rows = df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, None)
    num_partitions = shuffle_partitions(df)
    threshold = int(configured_rows or MIN_HOT_KEY_ROWS)
    sample_threshold = min(threshold, SAMPLE_ROWS_PER_HOT_KEY)
    # The rollup adds the total sample size as a row with a null hash.
    counts = (
        df.sample(sample_threshold / threshold, seed=0).rollup(key_hash(keys)).count()
    )
    top_keys = dict(
        counts.filter(F.col("count") > sample_threshold)
        .orderBy(F.desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = top_keys.pop(None, 0) / num_partitions
    return {
        key: SALT_BUCKETS_PER_TASK
        * min(math.ceil(row_count / sample_threshold), num_partitions)
        for key, row_count in top_keys.items()
        if configured_rows or row_count > avg_partition_rows
    }


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join on salted keys. Both sides must have the key's salt bucket count in ``_SLICES``, where null means one."""
    num_buckets = F.coalesce(_SLICES, F.lit(1))
    # The partition id spreads identical rows. Unlike a random salt, this is deterministic across task retries.
    raw_salt = key_hash(facts.columns) % num_buckets + F.spark_partition_id()
    salted = facts.withColumn(
        _SLICE,
        F.when(num_buckets > 1, F.pmod(raw_salt, num_buckets)).otherwise(0).cast("int"),
    )
    replicated = lookup.withColumn(
        _SLICE, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Using a hash as the first join key also speeds up the join's sort, since ids often share a prefix.
    salted, replicated = (
        df.withColumn(_SLICE, key_hash([*keys, _SLICE])).drop(_SLICES)
        for df in (salted, replicated)
    )
    return salted.join(replicated, [_SLICE, *keys], how).drop(_SLICE)

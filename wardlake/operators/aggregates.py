"""Exact distinct counts and rollups that scale linearly even with duplicate ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.frames import zero_fill
from wardlake.operators.repeats import (
    CANDIDATE_FLAG,
    flag_match_candidates,
    flag_duplicate_candidates,
)
from wardlake.operators.skew import many_to_many_join, key_hash, skew_join
from wardlake.scratch import materialize

# Maximum owners per link for a direct item-to-owner join. Bounding the fan-out keeps the join linear.
NARROW_LINK_OWNERS = 8


def count_distinct_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    count_col: str,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count distinct non-null ids per key as ``count_col``, plus the ids with a row matching each named condition.

    Multiple ``countDistinct`` calls in one aggregation would expand every row once per call. Flagging each id first
    avoids that, and distributes a hot key across partitions by id.
    """
    conditions = conditions or {}
    flagged_df = df.select(
        *keys,
        id_col,
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    distinct_ids = (
        flagged_df.groupBy(*keys, id_col).agg(*(F.max(n).alias(n) for n in conditions))
        if conditions
        else flagged_df.distinct()
    )
    has_id = F.col(id_col).isNotNull()
    return distinct_ids.groupBy(*keys).agg(
        F.count(id_col).alias(count_col),
        *(F.count_if(has_id & F.col(name)).alias(name) for name in conditions),
    )


def count_mostly_unique_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    count_col: str,
    *extra_aggs: Column,
    repeated: DataFrame | None = None,
) -> DataFrame:
    """Count distinct non-null ids per key as ``count_col``, with any extra aggregates, when most ids are unique.

    Unique ids use a plain row count, so tasks buffer and shuffle only duplicate candidates. Finding the candidates
    takes an extra scan unless ``repeated`` is given, in which case its ``id_col`` must contain every duplicated id.
    """
    id_cols = [id_col]
    flagged_df = (
        flag_duplicate_candidates(df, id_cols)
        if repeated is None
        else flag_match_candidates(df, id_cols, repeated.select(*id_cols))
    )
    is_candidate = F.col(CANDIDATE_FLAG)
    record_id = F.col(id_col)
    distinct_count = F.count(F.when(~is_candidate, record_id)) + F.count_distinct(
        F.when(is_candidate, record_id)
    )
    return flagged_df.groupBy(*keys).agg(distinct_count.alias(count_col), *extra_aggs)


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose key occurs exactly once. Partial aggregation reduces hot keys before the shuffle."""
    payload = F.struct(*(name for name in df.columns if name != key))
    grouped_df = df.groupBy(key).agg(
        F.count("*").alias("rows"), F.first(payload).alias("only")
    )
    return grouped_df.filter(F.col("rows") == 1).select(key, "only.*")


def find_duplicate_key_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    The duplicate hashes are materialized first. If there are few of them, the input rows are never shuffled.
    """
    hashed_df = df.withColumn("_hash", key_hash([key]))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return skew_join(hashed_df, duplicate_hashes, "_hash", "left_semi").drop("_hash")


def join_totals(
    dimension_df: DataFrame,
    key: str,
    *totals: DataFrame,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Left join the metrics from each DataFrame in ``totals`` to the dimension, filling missing metrics with zero.

    Each totals DataFrame must have one row per key, which prevents join fan-out between different facts.
    """
    combined_df = totals[0]
    for totals_df in totals[1:]:
        combined_df = combined_df.join(totals_df, key, "full")
    metric_cols = [name for name in combined_df.columns if name != key]
    return zero_fill(
        skew_join(dimension_df, combined_df, key, sized_by=sized_by), metric_cols
    )


def duplicate_item_links(items: DataFrame, item_col: str, link_col: str) -> DataFrame:
    """Materialize the distinct (item, link) pairs for items that appear in multiple rows."""
    return materialize(
        find_duplicate_key_candidates(
            items.select(item_col, link_col), item_col
        ).distinct()
    )


def compute_overcounts(
    item_links: DataFrame,
    owners: DataFrame,
    item_col: str,
    link_col: str,
    owner_col: str,
) -> DataFrame:
    """Compute how much summing per-link item counts overstates each owner's distinct item count.

    A link is the join key between items and owners. ``item_links`` comes from ``duplicate_item_links``, and ``owners``
    holds (link, owner) pairs, with duplicates ignored. A distinct count over their join would need the Cartesian
    product of each link's items and owners, and a placeholder link has many of both. Summing per-link counts is
    linear and overcounts only items with multiple links; subtracting ``surplus`` corrects for them.
    """
    link_owners = skew_join(
        owners.select(link_col, owner_col),
        item_links.select(link_col).distinct(),
        link_col,
        "left_semi",
        sized_by=owners,
    )
    link_owners = materialize(link_owners.distinct())
    high_fanout_links = (
        link_owners.groupBy(link_col)
        .agg(F.count("*").alias("owners"))
        .filter(F.col("owners") > NARROW_LINK_OWNERS)
    )
    if not high_fanout_links.isEmpty():
        return _overcounts_with_high_fanout(
            materialize(skew_join(item_links, high_fanout_links, link_col)),
            link_owners,
            item_col,
            link_col,
            owner_col,
        )
    match_counts = (
        skew_join(item_links, link_owners, link_col, "inner")
        .groupBy(owner_col, item_col)
        .count()
    )
    return match_counts.groupBy(owner_col).agg(
        F.sum(F.col("count") - 1).alias("surplus")
    )


def _overcounts_with_high_fanout(
    item_links: DataFrame,
    link_owners: DataFrame,
    item_col: str,
    link_col: str,
    owner_col: str,
) -> DataFrame:
    """Compute overcounts when some links have many ``owners``, without joining individual items on those links.

    Items with the same set of high-fan-out links match the same owners through them, so each set is joined once for
    all its items. The link with the highest fan-out (``widest``) is never expanded: owners matched through the other
    links are checked for it with a lookup join.
    """
    high_fanout_df = item_links.dropna(subset="owners")
    low_fanout_df = item_links.filter(F.isnull("owners"))
    link_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), link_col)) for seed in range(2))
    ).alias("link_set")
    item_link_sets = materialize(
        high_fanout_df.groupBy(item_col).agg(
            link_set_hash, F.max(F.struct("owners", link_col))[link_col].alias("widest")
        )
    )
    representative_items = item_link_sets.groupBy("link_set", "widest").agg(
        F.min(item_col).alias(item_col), F.count("*").alias("items")
    )
    set_links = materialize(
        skew_join(high_fanout_df, representative_items, item_col, "inner").filter(
            F.col(link_col) != F.col("widest")
        )
    )

    group_cols = [owner_col, "link_set", "widest"]
    set_matches = many_to_many_join(set_links, link_owners, link_col, "inner").select(
        *group_cols, "items", F.col("items").alias("paths")
    )
    item_matches = (
        skew_join(
            skew_join(low_fanout_df, item_link_sets, item_col),
            link_owners,
            link_col,
            "inner",
            sized_by=item_links,
        )
        .groupBy(*group_cols)
        .agg(F.count_distinct(item_col).alias("items"), F.count("*").alias("paths"))
    )
    # Use max: an owner matched on a high-fan-out link has every item in the set, including those matched individually.
    match_counts = (
        set_matches.unionByName(item_matches)
        .groupBy(owner_col, "link_set", F.col("widest").alias(link_col))
        .agg(F.max("items").alias("items"), F.sum("paths").alias("paths"))
    )
    flagged_df = match_counts.join(
        link_owners.withColumn("holds_widest", F.lit(True)),
        [link_col, owner_col],
        "left",
    )
    overcount = F.when(F.col("holds_widest"), F.col("paths")).otherwise(
        F.col("paths") - F.col("items")
    )
    return flagged_df.groupBy(owner_col).agg(F.sum(overcount).alias("surplus"))

"""Frequent itemset mining on treatments to find candidates for order sets and bundled pricing."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.text import is_missing, label
from wardlake.operators.frames import create_small_df
from wardlake.operators.sizing import shuffle_partitions
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

BUNDLE_SCHEMA = (
    "bundle string, size int, appointments long, support double, lift double"
)


def find_frequent_bundles(
    treatments: DataFrame, min_support_denominator: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more treatment types in raw treatments.

    An itemset must occur in at least two appointments and have support of at least ``1 / min_support_denominator``.
    ``lift`` is its support divided by the support expected if its types were independent. Infrequent types are dropped
    before baskets are built, which bounds basket size even for a heavily skewed appointment id.
    """
    appointment_items = materialize(
        treatments.filter(~is_missing("appointment_id") & ~is_missing("treatment_type"))
        .select(
            F.trim("appointment_id").alias("appointment_id"),
            label("treatment_type").alias("type"),
        )
        .distinct()
    )
    appointment_count = appointment_items.select("appointment_id").distinct().count()
    min_count = max(2, -(-appointment_count // min_support_denominator))
    frequent_types = materialize(
        appointment_items.groupBy("type").count().filter(F.col("count") >= min_count)
    )
    baskets = materialize(
        skew_join(appointment_items, frequent_types, "type", "left_semi")
        .groupBy("appointment_id")
        .agg(F.collect_list("type").alias("items"))
        .filter(F.size("items") > 1)
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        return create_small_df(treatments.sparkSession, [], BUNDLE_SCHEMA)

    # FP-growth rounds its count threshold up, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=shuffle_partitions(baskets),
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(F.size("items") > 1)
    )
    exploded_itemsets = itemsets.select(
        F.sort_array("items").alias("items"), "freq", F.explode("items").alias("type")
    )
    support = F.col("freq") / appointment_count
    return (
        skew_join(exploded_itemsets, frequent_types, "type", "inner")
        .groupBy("items", "freq")
        .agg(F.product(F.col("count") / appointment_count).alias("by_chance"))
        .select(
            F.array_join("items", " + ").alias("bundle"),
            F.size("items").alias("size"),
            F.col("freq").alias("appointments"),
            support.alias("support"),
            (support / F.col("by_chance")).alias("lift"),
        )
    )


def treatment_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of treatments that frequently occur in the same appointment."""
    return find_frequent_bundles(open_extract(spark, data_dir).raw("treatments"))

"""Graph analysis of follow-up appointments: visit chains and referrals between doctors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.measures import sum_counts
from wardlake.functions.text import is_known
from wardlake.operators.graph import page_rank, trace_to_roots
from wardlake.operators.skew import many_to_many_join, skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract


def resolve_follow_up_chains(appointments: DataFrame) -> DataFrame:
    """Return the root appointment and follow-up chain depth for each appointment id.

    References to unknown appointments are ignored. Appointments in or leading to a cycle are flagged ``in_loop``.
    """
    valid_df = appointments.filter(is_known("appointment_id")).select(
        F.col("appointment_id").alias("node"), "follow_up_of"
    )
    nodes = valid_df.select("node").distinct()
    edges = valid_df.filter(is_known("follow_up_of"))
    parents = (
        skew_join(
            edges.distinct(),
            nodes.toDF("follow_up_of"),
            "follow_up_of",
            "left_semi",
            sized_by=edges,
        )
        .groupBy("node")
        .agg(F.min("follow_up_of").alias("parent"))
    )
    node_roots = trace_to_roots(parents).withColumn("in_loop", F.isnull("root"))
    is_root = F.isnull("in_loop")
    return nodes.join(node_roots, "node", "left").select(
        F.col("node").alias("appointment_id"),
        F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).cast("int").alias("depth"),
        F.coalesce("in_loop", F.lit(False)).alias("in_loop"),
    )


def build_referral_edges(appointments: DataFrame) -> DataFrame:
    """Build edges from a visit's doctor (``source``) to the follow-up doctor (``target``), weighted by follow-up count.

    A placeholder id matches many doctors and many follow-ups, so follow-ups are pre-aggregated to limit join fan-out.
    Only a follow-up with multiple parent visits keeps its id through the join, since it could match the same doctor
    twice and must be deduplicated.
    """
    valid_df = appointments.filter(is_known("appointment_id") & is_known("doctor_id"))
    sources = valid_df.select(
        F.col("appointment_id").alias("follow_up_of"),
        F.col("doctor_id").alias("source"),
    )
    targets = valid_df.filter(is_known("follow_up_of")).withColumnRenamed(
        "doctor_id", "target"
    )
    join_keys = ["appointment_id", "target"]
    links = targets.select(*join_keys, "follow_up_of").distinct()
    multi_parent_df = links.groupBy(*join_keys).count().filter(F.col("count") > 1)
    follow_up_counts = (
        skew_join(
            links,
            multi_parent_df.withColumn("kept_id", F.col("appointment_id")),
            join_keys,
            sized_by=targets,
        )
        .groupBy("follow_up_of", "target", "kept_id")
        .count()
    )
    return (
        many_to_many_join(
            materialize(follow_up_counts),
            materialize(sources.distinct()),
            "follow_up_of",
            "inner",
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(
            (
                sum_counts("count", F.isnull("kept_id")) + F.count_distinct("kept_id")
            ).alias("weight")
        )
    )


def compute_referral_pagerank(
    appointments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each doctor's incoming and outgoing referrals and PageRank in the referral graph."""
    ranks = page_rank(build_referral_edges(appointments), iterations, damping)
    return ranks.toDF("doctor_id", "referrals_in", "referrals_out", "score")


def follow_up_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each appointment to the root of its follow-up chain."""
    return resolve_follow_up_chains(
        open_extract(spark, data_dir).silver.values("appointments")
    )


def doctor_referral_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score doctors by PageRank in the follow-up referral graph."""
    return compute_referral_pagerank(
        open_extract(spark, data_dir).silver.values("appointments")
    )

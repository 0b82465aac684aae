"""Graph algorithms built on iterative joins. Each iteration is materialized to shared storage to truncate lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardlake.functions.measures import zero_if_null
from wardlake.operators.frames import union_all
from wardlake.operators.sizing import estimate_task_count
from wardlake.operators.skew import skew_join
from wardlake.scratch import materialize, release_materialized

# Approximate number of edges per salt bucket when a high-degree node's outgoing edges are spread across tasks.
EDGES_PER_SLICE = 20_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its minimum node id. That minimum node is omitted.

    ``edges`` has two columns of node ids. The large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) never add edges, and collapse a long chain in a logarithmic number of iterations.
    """
    src, dst = (F.col(name) for name in edges.columns)
    links = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    links = materialize(links.distinct())
    while not _is_star_forest(links):
        previous_links = links
        large_star_links = materialize(_large_star(links))
        links = materialize(_small_star(large_star_links))
        release_materialized(previous_links, large_star_links)
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return skew_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired = (
        skew_join(edges, min_neighbours, "high")
        .filter(F.col("low") != F.col("least"))
        .select("low", "least")
    )
    return rewired.union(min_neighbours).toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        F.col("high").alias("node"), F.lit(True).alias("is_high")
    ).union(edges.select("low", F.lit(False)))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("is_high") & (F.col("links") > 1)).isEmpty()


def trace_to_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root, given one (``node``, ``parent``) row per non-root node.

    Returns ``node``, ``root`` and ``depth``; the last two are null for nodes that are in a cycle or lead into one.
    Pointer jumping doubles the distance covered in each iteration. As long as an unresolved node can reach a root,
    every iteration resolves at least one, so an iteration that resolves none leaves only the cycles.
    """
    state = materialize(
        parents.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.lit(1).cast("long").alias("depth"),
        )
    ).withColumn("arrived", F.lit(False))
    resolved: list[DataFrame] = []
    unresolved = state
    while True:
        ancestors = union_all([*resolved, unresolved]).toDF(
            "ancestor", "next_ancestor", "next_depth", "next_arrived"
        )
        progress = Observation()
        next_state = skew_join(unresolved, ancestors, "ancestor").select(
            "node",
            F.coalesce("next_ancestor", "ancestor").alias("ancestor"),
            (F.col("depth") + zero_if_null("next_depth")).alias("depth"),
            F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
        )
        counts = [F.count_if("arrived").alias("arrived"), F.count("*").alias("all")]
        state = materialize(next_state.observe(progress, *counts))
        resolved.append(state.filter("arrived"))
        unresolved = state.filter(~F.col("arrived"))
        if progress.get["arrived"] in (0, progress.get["all"]):
            break
    is_resolved = F.col("arrived")
    return union_all([*resolved, unresolved]).select(
        "node",
        F.when(is_resolved, F.col("ancestor")).alias("root"),
        F.when(is_resolved, F.col("depth")).alias("depth"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct (``source``, ``target``, ``weight``) edges.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. Dangling nodes distribute their score across all
    nodes. Scores always sum to 1, so any rank mass not propagated along an edge is redistributed uniformly.

    Edges are partitioned by source once and cached, so each iteration shuffles only scores. If an executor is lost,
    its partitions are recomputed from the materialized edges.
    """
    edges = materialize(edges)
    zero = F.lit(0).cast(edges.schema["weight"].dataType)
    endpoints = edges.select("target", "weight", zero, F.lit(0)).union(
        edges.select("source", zero, "weight", F.lit(1))
    )
    nodes = materialize(
        endpoints.toDF("node", "weight_in", "weight_out", "edges_out")
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
            F.ceil(F.sum("edges_out") / EDGES_PER_SLICE).alias("slices"),
        )
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.drop("slices").withColumn("score", F.lit(0.0))
    salted_edges = materialize(
        skew_join(edges.withColumnRenamed("source", "node"), nodes, "node").select(
            "node",
            F.pmod(F.xxhash64("target"), "slices").alias("slice"),
            "target",
            (damping * F.col("weight") / F.col("weight_out")).alias("share"),
        )
    )
    keys = ["node", "slice"]
    cached_edges = (
        salted_edges.repartition(estimate_task_count(salted_edges), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    salted_sources = nodes.filter("slices > 0").select(
        "node", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )

    contribs = materialize(nodes.select("node", F.lit(0.0).alias("received")))
    base_score = 1 / node_count
    for _ in range(iterations):
        previous_contribs = contribs
        observation = Observation()
        scores = salted_sources.toDF(*keys).join(previous_contribs, "node", "left")
        by_target = cached_edges.join(scores, keys, "left").groupBy(
            F.col("target").alias("node")
        )
        next_contribs = by_target.agg(
            F.sum(F.col("share") * (zero_if_null("received") + base_score)).alias(
                "received"
            )
        )
        contribs = materialize(
            next_contribs.observe(observation, F.sum("received").alias("total"))
        )
        base_score = (1 - observation.get["total"]) / node_count
        release_materialized(previous_contribs)
    cached_edges.unpersist()
    release_materialized(edges, salted_edges)
    score = zero_if_null("received") + base_score
    return nodes.join(contribs, "node", "left").select(
        "node", "weight_in", "weight_out", score.alias("score")
    )

"""Test the skew, ordering, graph and similarity operators against native or brute-force implementations."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_results_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from wardlake.operators import similarity
from wardlake.operators.aggregates import (
    count_distinct_ids,
    duplicate_item_links,
    compute_overcounts,
)
from wardlake.operators.frames import min_row_per_key, create_small_df
from wardlake.operators.graph import connected_components, page_rank, trace_to_roots
from wardlake.operators.ordering import OrderedGroups, exact_quantiles, number_rows
from wardlake.operators.sizing import is_small
from wardlake.operators.skew import many_to_many_join, find_hot_keys, skew_join
from wardlake.session import temporary_settings


def largest_task_share(df):
    sizes = Counter(
        partition_id
        for partition_id, *_ in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(sizes.values()) / sum(sizes.values())


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where 50% of rows have key 0 and 10% have a null key."""
    key = F.when(F.col("id") < 1500, 0).when(F.col("id") >= 1800, F.col("id"))
    return spark.range(3000, numPartitions=12).select(key.alias("key"), "id")


@pytest.fixture
def parents(spark):
    rows = [(0, "a"), (0, "b"), (None, "c"), *((key, "d") for key in range(2000, 3500))]
    return create_small_df(spark, rows, "key long, tag string")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_native_join_and_distributes_hot_keys(
    facts, parents, how, as_if_large
):
    joined = skew_join(facts, parents, "key", how)
    assert_results_equal(joined, facts.join(parents, "key", how))
    assert (
        largest_task_share(joined)
        < 0.3
        < 0.55
        < largest_task_share(facts.join(parents, "key", how))
    )


def test_skew_join_distributes_duplicate_rows(facts, parents, as_if_large):
    joined = skew_join(facts.select("key"), parents, "key")
    assert_results_equal(joined, facts.select("key").join(parents, "key", "left"))
    assert largest_task_share(joined) < 0.3


def test_skew_join_skips_salting_without_hot_keys(facts, parents, as_if_large):
    uniform_df = facts.filter("key > 0")
    assert find_hot_keys(uniform_df, ["key"]) == {}
    assert "explode" not in get_physical_plan(skew_join(uniform_df, parents, "key"))


def test_hot_key_count_is_capped_at_shuffle_partition_count(spark, as_if_large):
    assert (
        len(
            find_hot_keys(
                spark.range(1000).select((F.col("id") % 50).alias("key")), ["key"]
            )
        )
        == 8
    )


@pytest.mark.parametrize("keys, hot", [(3, 3), (12, 0)])
def test_default_hot_key_threshold_is_average_partition_size(spark, keys, hot):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            len(
                find_hot_keys(
                    spark.range(3_000_000).select((F.col("id") % keys).alias("key")),
                    ["key"],
                )
            )
            == hot
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_prefilters_large_parent_table_with_broadcast_semi_join(
    spark, facts, how
):
    large_parents = spark.range(2_000_000).select(
        (F.col("id") * 2).alias("key"), F.lit("even").alias("tag")
    )
    joined = skew_join(facts, large_parents, "key", how)
    assert re.search("BroadcastHashJoin.*LeftSemi", get_physical_plan(joined))
    assert_results_equal(
        joined, facts.join(large_parents.filter("key < 3000"), "key", how)
    )


def test_skew_join_salts_when_widened_input_exceeds_broadcast_threshold(spark, facts):
    widened = spark.range(3000).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("tag")
    )
    large_facts = facts.union(facts)
    with temporary_settings(
        spark, LARGE_INPUT_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": 30_000}
    ):
        assert is_small(widened) and "explode" in get_physical_plan(
            skew_join(large_facts, widened, "key")
        )
        assert "explode" not in get_physical_plan(
            skew_join(large_facts, widened.drop("tag"), "key")
        )


def test_skew_join_rejects_full_join_and_mismatched_key_types(facts, parents):
    with pytest.raises(ValueError):
        skew_join(facts, parents, "key", "full")
    with pytest.raises(TypeError):
        skew_join(facts, parents.withColumn("key", F.col("key").cast("int")), "key")


def test_number_rows_distributes_duplicate_rows(facts, as_if_large):
    numbered = number_rows(facts.select("key"), [F.desc("key")], "position")
    keys = sorted(
        (key for (key,) in collect_sorted_rows(facts, "key")),
        key=lambda key: -1 if key is None else key,
        reverse=True,
    )
    assert collect_sorted_rows(numbered, "position", "key") == list(
        enumerate(keys, start=1)
    )
    assert largest_task_share(numbered) < 0.3


@pytest.mark.parametrize("block_rows", [1, 7, 10_000])
def test_ordered_groups_match_native_window(facts, block_rows, as_if_large):
    def build_window_columns(window):
        return {
            "last_three": F.sum("id").over(window.rowsBetween(-3, -1)),
            "next": F.lead("id").over(window),
        }

    window = Window.partitionBy("key").orderBy("id")
    predicate = F.col("id") % 3 > 0
    groups = OrderedGroups.of(facts, ["key"], ["id"], block_rows)
    assert groups.hot.count() == 1800
    assert_results_equal(
        groups.sliding(3, build_window_columns)
        .where(predicate)
        .numbered("number")
        .rows(),
        facts.withColumns(build_window_columns(window))
        .filter(predicate)
        .withColumn("number", F.row_number().over(window)),
    )


def test_exact_quantiles(spark):
    rng = Random(3)
    groups = {
        size: sorted(
            rng.choice([1, 1000, 1001, rng.randint(1, 10**12)]) for _ in range(size)
        )
        for size in range(1, 40)
    }
    df = create_small_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value long",
    )
    expected = [
        (n, values[math.ceil(n / 4) - 1], values[math.ceil(n * 9 / 10) - 1])
        for n, values in groups.items()
    ]
    assert (
        collect_sorted_rows(
            exact_quantiles(df, ["key"], "value", {"low": (1, 4), "high": (9, 10)})
        )
        == expected
    )


def test_min_row_per_key_sorts_nulls_last(spark):
    rows = [(1, "a", None), (1, "a", 5), (1, None, 0), (2, None, None)]
    df = create_small_df(spark, rows, "key int, text string, number int")
    assert collect_sorted_rows(min_row_per_key(df, ["key"], ["text", "number"])) == [
        (1, "a", 5),
        (2, None, None),
    ]


def test_count_distinct_ids_skips_null_ids(spark):
    rows = [(1, "a", True), (1, "a", False), (1, "b", None), (1, None, True)]
    df = create_small_df(spark, rows, "key int, id string, done boolean")
    assert collect_sorted_rows(
        count_distinct_ids(df, ["key"], "id", "ids", {"finished": F.col("done")})
    ) == [(1, 2, 1)]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("narrow_link_owners", [1, 4, 100])
def test_overcounts_equal_summed_counts_minus_distinct_counts(
    spark, seed, narrow_link_owners, monkeypatch
):
    monkeypatch.setattr(
        "wardlake.operators.aggregates.NARROW_LINK_OWNERS", narrow_link_owners
    )
    rng = Random(seed)
    item_links = [
        (rng.randrange(25), rng.choice([0, 0, 1, rng.randrange(15)])) for _ in range(70)
    ]
    link_owners = [
        (rng.choice([0, 1, rng.randrange(18)]), rng.randrange(12)) for _ in range(40)
    ]
    items_by_owner = defaultdict(list)
    for item, link in set(item_links):
        for owner in {owner for owner_link, owner in link_owners if owner_link == link}:
            items_by_owner[owner].append(item)
    duplicate_links = duplicate_item_links(
        create_small_df(spark, item_links, "item int, link int"), "item", "link"
    )
    link_owners_df = create_small_df(spark, link_owners, "link int, owner int")
    overcounts = dict(
        collect_sorted_rows(
            compute_overcounts(duplicate_links, link_owners_df, "item", "link", "owner")
        )
    )
    assert Counter(overcounts) == Counter(
        {owner: len(items) - len(set(items)) for owner, items in items_by_owner.items()}
    )


@pytest.mark.parametrize(
    "how, facts, parents", [("left", 300, 300), ("inner", 1, 30_000)]
)
def test_many_to_many_join_distributes_small_inputs_with_high_fan_out(
    spark, how, facts, parents
):
    def make_join_input(num_hot_rows, name):
        key = F.when(F.col("id") < num_hot_rows, 0).when(
            F.col("id") % 2 == 0, F.col("id") - num_hot_rows + len(name)
        )
        return spark.range(num_hot_rows + 400, numPartitions=1).select(
            key.alias("key"), F.col("id").alias(name)
        )

    left = make_join_input(facts, "fact")
    right = make_join_input(parents, "parent")
    joined = many_to_many_join(left, right, "key", how)
    assert_results_equal(joined, left.join(right, "key", how))
    assert largest_task_share(joined) < 0.5


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((399, node) for node in range(300, 399)),
        (1000, 1000),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_small_df(spark, edges, "one int, other int"))
        )
        == expected
    )


def test_trace_to_roots_handles_long_chains_and_cycles(spark):
    chain = {node: node - 1 for node in range(1, 600)}
    cycle_with_tail = {node: node - 1 for node in range(1001, 1100)} | {1000: 1007}
    parents = chain | {700: 256} | cycle_with_tail | {2000: 2000}
    rootless_rows = [(node, None, None) for node in [*range(1000, 1100), 2000]]
    expected = [*((node, 0, node) for node in chain), (700, 0, 257), *rootless_rows]
    assert (
        collect_sorted_rows(
            trace_to_roots(
                create_small_df(spark, parents.items(), "node int, parent int")
            )
        )
        == expected
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 1), (3, 2, 5), (2, 4, 1)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[4] = 1
    scores = np.full(5, 0.2)
    for _ in range(7):
        scores = 0.15 / 5 + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranked = page_rank(
        create_small_df(spark, edges, "source int, target int, weight long"),
        iterations=7,
        damping=0.85,
    )
    assert [
        score for _, score in collect_sorted_rows(ranked, "node", "score")
    ] == pytest.approx(scores, rel=1e-12)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.mark.parametrize("segments", [2, 4, 6, 8])
def test_find_similar_pairs_matches_brute_force(spark, monkeypatch, segments):
    monkeypatch.setattr(similarity, "SEGMENTS_BY_BLOCK_SIZE", ())
    monkeypatch.setattr(similarity, "SEGMENTS_IN_LARGER_BLOCKS", segments)
    rng, alphabet = Random(segments), "abcé𝔸 "
    texts = {""}
    for length in (1, 3, 5, 8, 13, 21):
        original = "".join(rng.choices(alphabet, k=length))
        for _ in range(35):
            text = original
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(text))
                text = (
                    text[:pos]
                    + rng.choice(["", rng.choice(alphabet)])
                    + text[pos + rng.randint(0, 1) :]
                )
            texts.add(text)
    distances = {pair: edit_distance(*pair) for pair in combinations(sorted(texts), 2)}
    df = create_small_df(
        spark, [*((1, text) for text in texts), (2, "a")], "block int, text string"
    )
    expected = [
        (1, *pair, distance) for pair, distance in distances.items() if distance <= 2
    ]
    assert (
        collect_sorted_rows(similarity.find_similar_pairs(df, "block", "text"))
        == expected
    )

"""Unsupervised probabilistic record linkage (Fellegi and Sunter, 1969).

Pairs of registrations are compared field by field. Agreement rates among non-matches (u probabilities) are estimated
from random pairs; agreement rates among matches (m probabilities) and the match prior are learned by expectation
maximisation. Exact matches get a term frequency adjustment, so placeholders carry almost no weight and need no special
handling. Spark counts each agreement pattern, and the model is fitted on that bounded set of counts alone.

A *frequent value* is an address or contact value shared by very many ids. Nearly all pairs that share one are
non-matches, so they are searched rather than enumerated, without missing any pair that meets the probability threshold.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import PLACEHOLDER_BIRTH_DATE
from wardlake.functions.measures import added, zero_if_null
from wardlake.functions.text import is_known
from wardlake.identity.master_index import CONTACT_COLUMNS
from wardlake.identity.name_matches import find_similar_registrations
from wardlake.operators.graph import connected_components
from wardlake.operators.similarity import MAX_EDITS, find_similar_pairs
from wardlake.operators.skew import many_to_many_join, skew_join
from wardlake.scratch import materialize
from wardlake.sources.extract import open_extract

log = logging.getLogger(__name__)

PAIR_KEYS = ["patient_id_a", "patient_id_b"]
NAME_FIELDS = ("first_name", "last_name")
PERSONAL_FIELDS = (*NAME_FIELDS, "date_of_birth")
SHARED_FIELDS = (*CONTACT_COLUMNS, "address")
FIELDS = (*PERSONAL_FIELDS, *SHARED_FIELDS)

# Comparison outcomes for a single field. NOT_COMPARABLE carries no weight for or against a match.
DIFFERENT, SIMILAR, EQUAL, NOT_COMPARABLE = range(4)

# Values shared by more ids than this are treated as frequent. The limit allows for even a large care home.
MAX_HOUSEHOLD_SIZE = 500


@dataclass(frozen=True)
class LinkageModel:
    """Prior log odds of a match, and the match weight for each field and comparison outcome."""

    prior: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        random_pairs: DataFrame,
        n_ids: int,
        iterations: int = 50,
    ) -> LinkageModel:
        """Fit the model from compared candidate pairs, compared random pairs and the number of patient ids."""
        patterns, counts, rarities = _count_agreement_patterns(candidates)
        # Care home residents can share an address, phone and email, and such pairs can outnumber true duplicates.
        # Estimate the m probabilities only from pairs that also agree on a name or the birth date.
        counts = counts * patterns[:, : len(PERSONAL_FIELDS), [SIMILAR, EQUAL]].any(
            axis=(1, 2)
        )
        u_probs = _estimate_outcome_probabilities(
            *_count_agreement_patterns(random_pairs)[:2]
        )
        # The u probability of an exact match depends on the value, so it is applied through the rarity term.
        u_probs[:, EQUAL] = 1
        m_probs = np.tile([0.1, 0.1, 0.8], (len(FIELDS), 1))
        total_pairs = n_ids * (n_ids - 1) / 2
        match_counts = counts / 2
        for _ in range(iterations):
            prior = math.log(
                (match_counts.sum() + 0.5) / (total_pairs - match_counts.sum() + 0.5)
            )
            weights = np.log(m_probs / u_probs)
            log_odds = prior + rarities + np.einsum("pfo,fo->p", patterns, weights)
            match_counts = counts * np.exp(-np.logaddexp(0, -log_odds))
            m_probs = _estimate_outcome_probabilities(patterns, match_counts)
        log.info(
            "expecting %.0f true matches among %d pairs alike in name or birth date",
            match_counts.sum(),
            counts.sum(),
        )
        return cls(
            prior, {name: [*row, 0.0] for name, row in zip(FIELDS, weights.tolist())}
        )

    def log_odds(self) -> Column:
        """Return the log odds that a compared pair is a match."""
        total_weight = added(
            F.get(F.lit(weights), F.col(name)) for name, weights in self.weights.items()
        )
        return self.prior + total_weight + F.col("rarity")

    def probability(self) -> Column:
        """Return the probability that a compared pair is a match."""
        return _sigmoid(self.log_odds())

    def gain(self, outcome: int) -> Column:
        """Return the log odds gain of ``outcome`` over ``DIFFERENT`` for each row's ``field``, excluding rarity."""
        gains = {
            name: weights[outcome] - weights[DIFFERENT]
            for name, weights in self.weights.items()
        }
        return F.coalesce(
            *(F.when(F.col("field") == name, gain) for name, gain in gains.items())
        )


class FrequentValueMatcher:
    """Finds candidate pairs among ids that share a frequent value, given the output of ``compute_value_rarity``."""

    def __init__(self, values: DataFrame, is_frequent: Column):
        self._members = values.filter(is_frequent).select(
            "patient_id", F.xxhash64("field", "value").alias("crowd")
        )
        member_values = skew_join(
            values,
            materialize(self._members.select("patient_id").distinct()),
            "patient_id",
            "left_semi",
        )
        self._values = materialize(member_values.withColumn("is_crowded", is_frequent))
        self._names = self._values.filter(F.col("field").isin(*NAME_FIELDS))
        names = materialize(self._names.select("field", "value").distinct())
        similar_pairs = find_similar_pairs(names, "field", "value").drop("distance")
        symmetric_pairs = similar_pairs.union(
            similar_pairs.select("field", "text_b", "text_a")
        )
        self._spellings = materialize(
            names.withColumn("spelling", F.col("value")).union(symmetric_pairs)
        )

    def alike_pairs(self) -> DataFrame:
        """Return pairs sharing a frequent value that have the same birth date, or both names equal or similar."""

        def join_field(ids: DataFrame, name: str) -> DataFrame:
            field_values = self._values.filter(F.col("field") == name).select(
                "patient_id", F.col("value").alias(name)
            )
            return materialize(
                many_to_many_join(ids, field_values, "patient_id", "inner")
            )

        member_names = join_field(join_field(self._members, "first_name"), "last_name")

        def build_variant_keys(name: str) -> DataFrame:
            spellings = self._spellings.filter(F.col("field") == name).select(
                F.col("value").alias(name), "spelling"
            )
            variants = many_to_many_join(
                member_names, spellings, name, "inner"
            ).withColumn(name, F.col("spelling"))
            return _build_blocking_keys(variants, "crowd", *NAME_FIELDS)

        dob_keys = _build_blocking_keys(
            join_field(self._members, "date_of_birth"), "crowd", "date_of_birth"
        )
        # Expand one name per side, so rows per id grow with the sum of its spelling variants, not their product.
        return _generate_block_pairs(
            dob_keys.union(build_variant_keys("first_name")),
            dob_keys.union(build_variant_keys("last_name")),
        )

    def likely_pairs(self, model: LinkageModel, min_probability: float) -> DataFrame:
        """Return a superset of the pairs that reach ``min_probability`` on frequent values and at most one name.

        Ids with the same frequent values and populated fields share a profile (``kind``). Two profiles determine the
        log odds of all their pairs that agree on nothing else, so each id only needs to look up its names in the
        profiles where a name match would reach the threshold.
        """
        frequent_value = F.when(
            F.col("is_crowded"), F.struct("field", "value", "rarity")
        )
        attributes = self._values.groupBy("patient_id").agg(
            F.sort_array(F.collect_set("field")).alias("filled"),
            F.sort_array(F.collect_set(frequent_value)).alias("crowded"),
        )
        profiles = materialize(
            attributes.withColumn("kind", F.xxhash64("filled", "crowded"))
        )
        names = skew_join(
            self._names, profiles.select("patient_id", "kind"), "patient_id"
        )
        evidence_columns = ["patient_id", "kind", "field", "value"]
        evidence = materialize(
            profiles.select(
                "patient_id", "kind", F.lit(""), F.lit(""), F.lit(True), F.lit(0.0)
            )
            .union(
                names.select(
                    *evidence_columns, F.lit(True), model.gain(EQUAL) + F.col("rarity")
                )
            )
            .union(names.select(*evidence_columns, F.lit(False), model.gain(SIMILAR)))
            .toDF(*evidence_columns, "is_equal", "gain")
        )
        profile_odds = materialize(
            _compare_kinds(profiles).select(
                "kind", "other_kind", model.log_odds().alias("log_odds")
            )
        )
        # Allow for floating-point error, since a pair's final log odds are summed in a different order.
        meets_threshold = (
            _sigmoid(F.col("log_odds") + F.col("gain") + 1e-9) >= min_probability
        )
        probes = materialize(
            many_to_many_join(evidence, profile_odds, "kind", "inner")
            .filter(meets_threshold)
            .drop("kind", "gain", "log_odds")
        )
        fuzzy_probes = many_to_many_join(
            probes.filter(~F.col("is_equal")),
            self._spellings,
            ["field", "value"],
            "inner",
        )
        exact_probes = probes.filter("is_equal").withColumn("spelling", F.col("value"))
        return _generate_block_pairs(
            _build_blocking_keys(
                exact_probes.unionByName(fuzzy_probes),
                "other_kind",
                "field",
                "spelling",
            ),
            _build_blocking_keys(evidence.filter("is_equal"), "kind", "field", "value"),
        )


def normalize_linkage_fields(patients: DataFrame) -> DataFrame:
    """Drop rows without an id, lowercase each field, and set unknown values and placeholder birth dates to null."""

    def normalize_field(name: str) -> Column:
        if name == "date_of_birth":
            return F.when(
                F.col(name) > PLACEHOLDER_BIRTH_DATE, F.col(name).cast("string")
            )
        return F.when(is_known(name), F.lower(name))

    return patients.filter(is_known("patient_id")).select(
        "patient_id", *(normalize_field(name).alias(name) for name in FIELDS)
    )


def compute_value_rarity(registrations: DataFrame, n_ids: int) -> DataFrame:
    """Return each distinct ``field`` and ``value`` per id, with its ``rarity``: log(total ids / ids with the value)."""
    patient_values = materialize(
        registrations.unpivot("patient_id", list(FIELDS), "field", "value")
        .dropna()
        .distinct()
    )
    rarities = patient_values.groupBy("field", "value").agg(
        F.log(n_ids / F.count("*")).alias("rarity")
    )
    return skew_join(patient_values, rarities, ["field", "value"]).select(
        "patient_id", "field", "value", "rarity"
    )


def generate_candidate_pairs(patients: DataFrame, values: DataFrame) -> DataFrame:
    """Return pairs that have the same birth date and a similar name, or that share an address or contact value.

    All ids sharing a value are paired, even in a care home, because a duplicate can differ in any other field. The cost
    is quadratic in the number of ids per value, so frequent values should go through ``FrequentValueMatcher`` instead.
    """
    join_keys = ["field", "value"]
    contacts = values.filter(F.col("field").isin(*SHARED_FIELDS)).select(
        "patient_id", *join_keys
    )
    return (
        many_to_many_join(
            contacts.toDF(PAIR_KEYS[0], *join_keys),
            contacts.toDF(PAIR_KEYS[1], *join_keys),
            join_keys,
            "inner",
        )
        .filter(F.col(PAIR_KEYS[0]) < F.col(PAIR_KEYS[1]))
        .select(*PAIR_KEYS)
        .union(find_similar_registrations(patients).select(*PAIR_KEYS))
        .distinct()
    )


def sample_random_pairs(registrations: DataFrame, n_ids: int) -> DataFrame:
    """Sample pseudo-random pairs by hashing ids into small buckets and pairing the first and last id of each."""
    sort_key = F.struct(F.xxhash64("patient_id").alias("draw"), "patient_id")
    return (
        registrations.groupBy(F.pmod(F.hash("patient_id"), F.lit(n_ids // 3 + 1)))
        .agg(F.min(sort_key).alias("a"), F.max(sort_key).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .select("a.patient_id", "b.patient_id")
        .toDF(*PAIR_KEYS)
    )


def compare_pairs(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Return each pair's best outcome per field across all its values, and the total ``rarity`` of exact matches."""
    pairs = materialize(pairs)
    left_values = many_to_many_join(
        pairs, values.toDF(PAIR_KEYS[0], "field", "a", "rarity"), PAIR_KEYS[0]
    )
    value_pairs = many_to_many_join(
        materialize(left_values),
        values.drop("rarity").toDF(PAIR_KEYS[1], "field", "b"),
        [PAIR_KEYS[1], "field"],
    )
    a, b = F.col("a"), F.col("b")
    is_similar = F.col("field").isin(*NAME_FIELDS) & (
        F.levenshtein(a, b, MAX_EDITS) > 0
    )
    outcome = F.when(a == b, EQUAL).when(is_similar, SIMILAR).when(a != b, DIFFERENT)

    def get_field_max(name: str, value: Column, default: float) -> Column:
        return F.coalesce(F.max(F.when(F.col("field") == name, value)), F.lit(default))

    rarity = added(
        get_field_max(name, F.when(a == b, F.col("rarity")), 0.0) for name in FIELDS
    )
    outcomes = (
        get_field_max(name, outcome, NOT_COMPARABLE).alias(name) for name in FIELDS
    )
    return value_pairs.groupBy(*PAIR_KEYS).agg(*outcomes, rarity.alias("rarity"))


def link_registrations(
    patients: DataFrame,
    merge_threshold: float = 0.95,
    review_threshold: float = 0.01,
    max_household_size: int = MAX_HOUSEHOLD_SIZE,
) -> DataFrame:
    """Return candidate pairs with their ``match_probability`` and the fields they agree on.

    Pairs at or above ``merge_threshold`` are clustered transitively and assigned the ``master_id`` they should be
    merged under. The remaining pairs are left for manual review.

    A pair that shares an address or contact value is omitted only if every value it shares belongs to more than
    ``max_household_size`` ids and its probability is below both ``review_threshold`` and ``merge_threshold``.
    """
    registrations = materialize(normalize_linkage_fields(patients).distinct())
    n_ids = registrations.select("patient_id").distinct().count()
    values = materialize(compute_value_rarity(registrations, n_ids))
    ids_per_value = F.rint(n_ids * F.exp(-F.col("rarity")))
    is_frequent = F.col("field").isin(*SHARED_FIELDS) & (
        ids_per_value > max_household_size
    )
    matcher = (
        None
        if values.filter(is_frequent).isEmpty()
        else FrequentValueMatcher(values, is_frequent)
    )
    pairs = generate_candidate_pairs(patients, values.filter(~is_frequent))
    comparisons = materialize(
        compare_pairs(
            pairs.union(matcher.alike_pairs()).distinct() if matcher else pairs, values
        )
    )
    model = LinkageModel.fit(
        comparisons,
        compare_pairs(sample_random_pairs(registrations, n_ids), values),
        n_ids,
    )
    if matcher:
        extra_pairs = (
            matcher.likely_pairs(model, min(review_threshold, merge_threshold))
            .distinct()
            .join(comparisons, PAIR_KEYS, "left_anti")
        )
        comparisons = comparisons.union(materialize(compare_pairs(extra_pairs, values)))

    agreeing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isin(SIMILAR, EQUAL), name) for name in FIELDS)
    )
    scored = comparisons.select(
        *PAIR_KEYS,
        model.probability().alias("match_probability"),
        agreeing_fields.alias("agreeing_fields"),
    )
    is_match = F.col("match_probability") >= merge_threshold
    master_ids = connected_components(
        scored.filter(is_match).select("patient_id_a", "patient_id_b")
    )
    with_master_id = skew_join(
        scored, master_ids.toDF("patient_id_b", "master_id"), "patient_id_b"
    )
    return with_master_id.select(
        *scored.columns, F.when(is_match, F.col("master_id")).alias("master_id")
    )


def patient_linkage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learned match probabilities for registration pairs, with a ``master_id`` for high-confidence matches."""
    return link_registrations(open_extract(spark, data_dir).silver.values("patients"))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _build_blocking_keys(ids: DataFrame, *keys: str) -> DataFrame:
    """Hash ``keys`` into a blocking key for each row and materialize the result. Collisions only add candidates."""
    return materialize(ids.select("patient_id", F.xxhash64(*keys).alias("block")))


def _generate_block_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = many_to_many_join(
        left.toDF(PAIR_KEYS[0], "block"),
        right.toDF(PAIR_KEYS[1], "block"),
        "block",
        "inner",
    )
    return joined.filter(F.col(PAIR_KEYS[0]) < F.col(PAIR_KEYS[1])).select(*PAIR_KEYS)


def _compare_kinds(patient_profiles: DataFrame) -> DataFrame:
    """Compare profiles that share a frequent value, as ``compare_pairs`` would if only frequent values agreed."""
    profiles = materialize(
        patient_profiles.select("kind", "filled", "crowded")
        .distinct()
        .withColumn("crowd", F.explode("crowded"))
    )
    profiles = profiles.withColumn("crowd", F.xxhash64("crowd"))
    pairs = many_to_many_join(
        profiles,
        profiles.toDF("other_kind", "other_filled", "other_crowded", "crowd"),
        "crowd",
        "inner",
    )
    pairs = pairs.withColumns(
        {
            name: F.array_intersect(name, f"other_{name}")
            for name in ("filled", "crowded")
        }
    )

    def get_rarity(name: str) -> Column:
        return F.array_max(
            F.filter("crowded", lambda entry: entry["field"] == name)["rarity"]
        )

    def get_outcome(name: str) -> Column:
        is_populated = F.array_contains("filled", name)
        return (
            F.when(get_rarity(name).isNotNull(), EQUAL)
            .when(is_populated, DIFFERENT)
            .otherwise(NOT_COMPARABLE)
        )

    total_rarity = added(
        zero_if_null(get_rarity(name)) for name in SHARED_FIELDS
    ).alias("rarity")
    return pairs.select(
        "kind",
        "other_kind",
        *(get_outcome(name).alias(name) for name in FIELDS),
        total_rarity,
    ).distinct()


def _count_agreement_patterns(
    comparisons: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the observed patterns (one-hot by field and informative outcome), their counts and rounded rarities."""
    pattern_counts = comparisons.groupBy(*FIELDS, F.rint("rarity")).count().collect()
    table = np.array(sorted(pattern_counts), dtype=float).reshape(-1, len(FIELDS) + 2)
    return (
        (table[:, :-2, None] == np.arange(NOT_COMPARABLE)).astype(float),
        table[:, -1],
        table[:, -2],
    )


def _estimate_outcome_probabilities(
    patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability of each informative outcome per field, with a pseudocount of 0.5 to avoid zeros."""
    totals = np.einsum("pfo,p->fo", patterns, counts) + 0.5
    return totals / totals.sum(axis=1, keepdims=True)

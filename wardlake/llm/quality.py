"""Document quality rules using built-in Spark functions: base counts and divergence from a per-language reference.

Each document has two histograms: character counts by class, and word counts over its language's most common words.
Each is compared with the language's reference histogram by Jensen-Shannon distance. References are computed from the
corpus as medians over documents, so they are robust to low-quality text as long as it is a minority of the language.
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.corpus import top_items_per_group, checkpoint_to_storage, select_texts
from wardlake.llm.expressions import WORD_PATTERN, bind_once, extract_words
from wardlake.operators.skew import skew_join

SYMBOLS = r"[#*$%&|<>]"

# Character classes within words. Histogram bins are ordered: whitespace, these classes, then all other characters.
CHARACTER_CLASSES = {
    "small or caseless letters": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "clause marks": r"[.,;:'’、。，-]",
    "capitals": r"[\p{Lu}\p{Lt}]",
    "symbols": SYMBOLS,
    "digits": r"\p{N}",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds used by ``evaluate_quality``."""

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_character_distance: float = 0.2
    max_word_distance: float = 0.25
    # Minimum sample sizes: histograms and references built from less data are too noisy to be reliable.
    min_histogram_characters: int = 200
    min_histogram_words: int = 80
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules on each row's ``text`` and ``lang``, including duplicate rows and null ids.

    Returns ``doc_id``, ``text_hash``, the base counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, then ``base_failed`` (too few words, or too many in repeated trigrams), ``kept``,
    ``character_distance`` and ``word_distance``. An empty text fails the base rules.

    After correcting for sampling noise, a document is rejected if either distance exceeds its threshold or both are
    close to theirs. A distance is null, and ignored, if the document is too short or there is no reference. A null or
    rare language has no word reference, and falls back to the corpus-wide character reference.
    """
    return _evaluate_rules(docs, rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, with all their columns.

    Each row is stored alongside its metrics, which avoids joining the results back and shuffling the text.
    """
    return (
        _evaluate_rules(docs, rules, row=F.struct("*")).filter("kept").select("row.*")
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two histograms with the same bins, or null if either is null or all zero."""

    def normalize(histogram: Column) -> Column:
        return bind_once(
            _sum_array(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                F.when(prob == 0, 0.0).otherwise(prob * F.log2(2 * prob / (p + q)))
                for prob in (p, q)
            )
            / 2
        )

    return F.sqrt(
        F.abs(_sum_array(F.zip_with(normalize(left), normalize(right), divergence)))
    )


def _evaluate_rules(
    docs: DataFrame, rules: QualityRules, **extra_cols: Column
) -> DataFrame:
    """Return the ``evaluate_quality`` columns, followed by any ``extra_cols`` evaluated on ``docs``."""
    texts = select_texts(
        docs,
        F.col("lang").cast("string"),
        *(value.alias(name) for name, value in extra_cols.items()),
    )
    metrics = checkpoint_to_storage(
        _measure(
            skew_join(texts, _find_common_words(texts, rules.common_words), "lang"),
            rules,
            *extra_cols,
        )
    )
    references = _compute_reference_histograms(metrics, rules.min_reference_documents)
    # The corpus-wide reference is a single small row, so it is safe to collect to the driver.
    overall = references.filter("is_overall").first()
    fallback = F.lit(overall.usual_characters if overall else None).cast(
        "array<double>"
    )
    by_language = references.filter(~F.col("is_overall")).drop("is_overall")

    characters = F.col("characters")
    words = F.col("words")
    distances = {
        "character_distance": F.when(
            _sum_array(characters) >= max(rules.min_histogram_characters, 1),
            jensen_shannon_distance(
                characters, F.coalesce("usual_characters", fallback)
            ),
        ),
        "word_distance": F.when(
            F.col("n_words") >= max(rules.min_histogram_words, 1),
            jensen_shannon_distance(words, F.col("usual_words")),
        ),
    }
    anomaly_score = _excess_divergence_ratio(
        F.col("character_distance"), rules.max_character_distance, characters
    )
    anomaly_score += _excess_divergence_ratio(
        F.col("word_distance"), rules.max_word_distance, words
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return (
        skew_join(metrics, by_language, "lang")
        .withColumns(distances)
        .withColumn("kept", ~F.col("base_failed") & (anomaly_score <= 1))
        .select(
            "doc_id",
            "text_hash",
            *count_cols,
            "base_failed",
            "kept",
            *distances,
            *extra_cols,
        )
    )


def _excess_divergence_ratio(
    distance: Column, threshold: float, histogram: Column
) -> Column:
    """Return the divergence in excess of twice the expected sampling noise, relative to the squared threshold."""
    noise = F.try_divide(F.size(histogram) - 1, 8 * math.log(2) * F.col("n_words"))
    return F.greatest(distance**2 - 2 * noise, F.lit(0)) / threshold**2


def _sum_array(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), operator.add)


def _find_common_words(texts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` words by document frequency for each ``lang``, as the array ``common``."""
    doc_words = texts.dropna(subset="lang").select(
        "lang", F.explode(F.array_distinct(extract_words("text"))).alias("word")
    )
    return checkpoint_to_storage(
        top_items_per_group(
            doc_words.groupBy("lang", "word").count(), "lang", "word", top_n
        ).toDF("lang", "common")
    )


def _measure(texts: DataFrame, rules: QualityRules, *extra_cols: str) -> DataFrame:
    """Compute each document's base counts and both histograms in one pass, without a shuffle.

    Spark interprets expressions inside higher-order functions instead of generating code for them. Words are therefore
    hashed once, and the hashes are sorted and counted in separate columns, where codegen applies.
    """
    words = F.col("words")
    hashes = F.col("hashes")
    characters = F.col("characters")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length("text") - characters[0],
        "n_symbols": characters[1 + list(CHARACTER_CLASSES).index("symbols")],
        "n_dup_lines": bind_once(
            lines,
            lambda nonblank: F.size(nonblank) - F.size(F.array_distinct(nonblank)),
        ),
        "n_repeat_words": _count_repeated_words(words, F.col("window_keys")),
    }
    n_other_words = F.size(words) - _sum_array(F.col("common_counts")).cast("int")
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        texts.withColumn("words", extract_words("text"))
        .withColumn("hashes", F.transform(words, _word_hash))
        .withColumn("window_keys", _window_keys(hashes))
        .withColumn(
            "common_counts",
            _count_common_words(hashes, F.col("common"), rules.common_words),
        )
        .withColumn("characters", _character_histogram(F.col("text"), words))
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            "lang",
            *(count.cast("long").alias(name) for name, count in counts.items()),
            "characters",
            F.concat("common_counts", F.array(n_other_words)).alias("words"),
            *extra_cols,
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    )


def _character_histogram(text: Column, words: Column) -> Column:
    """Count characters per class by stripping each class in turn, largest first, and taking the length difference."""

    def count_classes(before: Column, after: Column, patterns: list[str]) -> Column:
        def build_counts(remaining: Column) -> Column:
            removed_count = F.array(F.length(before) - F.length(remaining))
            if not patterns:
                return F.concat(removed_count, F.array(F.length(remaining)))
            return F.concat(
                removed_count,
                count_classes(
                    remaining,
                    F.regexp_replace(remaining, f"{patterns[0]}+", ""),
                    patterns[1:],
                ),
            )

        return bind_once(after, build_counts)

    return count_classes(
        text, F.array_join(words, ""), list(CHARACTER_CLASSES.values())
    )


def _word_hash(word: Column) -> Column:
    """Hash a word to 32 bits. Inside a lambda, CRC-32 is much faster than Spark's hash functions."""
    return F.crc32(word.cast("binary"))


def _count_common_words(hashes: Column, common_words: Column, top_n: int) -> Column:
    """Count occurrences in ``hashes`` of each of up to ``top_n`` common words. Null if ``common_words`` is null."""
    counts = (
        F.size(hashes)
        - F.size(F.array_remove(hashes, _word_hash(F.get(common_words, rank))))
        for rank in range(top_n)
    )
    return F.slice(F.array(*counts).cast("array<int>"), 1, F.array_size(common_words))


def _window_keys(hashes: Column) -> Column:
    """Return one key per trigram (hash in the high bits, start in the low bits), sorted to group equal hashes."""

    def pack_key(first_hash: Column, start: Column) -> Column:
        trigram_hash = first_hash.bitwiseXOR(
            F.shiftleft(hashes[start + 1], 1)
        ).bitwiseXOR(F.shiftleft(hashes[start + 2], 2))
        # Spark uses a primitive array sort only if the elements are non-nullable.
        return F.coalesce(F.shiftleft(trigram_hash, 32).bitwiseOR(start), F.lit(0))

    return F.sort_array(
        F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), pack_key
        )
    )


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by trigrams that occur more than once, given the keys from ``_window_keys``.

    Integers sort much faster than strings, so only trigrams with a duplicate hash are sorted and compared as text.
    """

    def matches_previous_hash(index: Column) -> Column:
        return F.shiftright(keys[index].bitwiseXOR(keys[index - 1]), 32) == 0

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_trigrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _sum_array(
            F.transform(
                starts,
                lambda start, index: F.least(
                    start - F.get(starts, index - 1), F.lit(3)
                ),
            )
        )

    def build_trigram(start: Column) -> Column:
        trigram_text = F.concat_ws(" ", *(words[start + offset] for offset in range(3)))
        return F.struct(trigram_text.alias("words"), start.alias("start"))

    match_indices = F.filter(
        F.sequence(F.lit(1), F.size(keys) - 1), matches_previous_hash
    )
    candidate_keys = F.array_distinct(
        F.flatten(
            F.transform(
                match_indices, lambda index: F.array(keys[index - 1], keys[index])
            )
        )
    )
    trigrams = F.transform(
        candidate_keys, lambda key: build_trigram(key.bitwiseAND(2**31 - 1).cast("int"))
    )
    return F.when(
        F.size(words) > 3,
        bind_once(
            bind_once(F.sort_array(trigrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _compute_reference_histograms(metrics: DataFrame, min_documents: int) -> DataFrame:
    """Compute each bin's median share, by ``lang`` and overall, over the distinct texts that pass the base rules."""
    valid_docs = (
        metrics.filter(~F.col("base_failed"))
        .select("lang", "text_hash", "characters", "words")
        .distinct()
    )
    histograms = valid_docs.unpivot(
        "lang", ["characters", "words"], "histogram", "counts"
    )
    bins = histograms.select(
        "lang", "histogram", _sum_array(F.col("counts")).alias("total"), "counts"
    ).select("lang", "histogram", "total", F.posexplode("counts").alias("bin", "count"))
    # Rounding limits shares to 1,001 distinct values, which keeps an exact median cheap and its memory use bounded.
    median_share = F.median(F.rint(1000 * F.try_divide("count", "total"))).alias(
        "share"
    )
    medians = (
        bins.groupingSets(
            [["lang", "histogram", "bin"], ["histogram", "bin"]],
            "lang",
            "histogram",
            "bin",
        )
        .agg(
            (F.grouping("lang") == 1).alias("is_overall"),
            median_share,
            F.count("*").alias("documents"),
        )
        .filter(F.col("documents") >= min_documents)
    )

    def build_reference(histogram: str) -> Column:
        shares = F.collect_list(
            F.when(F.col("histogram") == histogram, F.struct("bin", "share"))
        )
        return F.sort_array(shares)["share"].alias(f"usual_{histogram}")

    return checkpoint_to_storage(
        medians.groupBy("lang", "is_overall").agg(
            build_reference("characters"), build_reference("words")
        )
    )

"""Detect and redact PII using built-in Spark functions, in a single pass with no shuffle.

For each PII type, a regex finds non-overlapping candidate spans from left to right. A validator, such as the Luhn or
mod-97 checksum, checks each candidate; rejected matches are dropped and their substrings are not retried. Context words
just before and after a span then raise or lower its confidence score.

The card and phone patterns accept any digit grouping, so they can also consume an adjacent number, such as an expiry
date, causing the whole match to fail validation. Two additional recognizers match the common formats in those cases.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.corpus import select_texts, text_or_empty
from wardlake.llm.expressions import bind_once, running

CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT_BONUS, DOUBT_PENALTY = 0.35, 0.2

# Context words suggesting that a nearby number or code is not PII.
NEGATIVE_CONTEXT_WORDS = "version|build|release|order|invoice|serial|sku|isbn|part|example|sample|dummy|checksum|commit"

_SPANS_SCHEMA = (
    "array<struct<start: long, rank: int, end: long, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type. ``score`` is the base confidence of a valid span with no context words."""

    kind: str
    pattern: str
    score: float
    supporting_words: str
    confirms: Callable[[Column], Column] = F.isnotnull


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            operator.add,
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid ISO 7064 check digits in positions 3 and 4."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    return F.when(
        F.length(_extract_digits(match)).between(14, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = F.translate(match, " ", "")
    return F.when(F.length(account).between(15, 34), passes_mod_97(account))


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _is_secret(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


# Quantifiers are possessive, and a match can start only at the beginning of a character run or at the end of the
# previous match. This finds the same spans as the naive patterns, in linear time and without recursion on very long runs.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

_CARD_CONTEXT_WORDS = "card|credit|debit|visa|karte|carte|tarjeta"
_PHONE_CONTEXT_WORDS = "phone|tel|call|mobile|fax|telefon"

# Common card number formats. Four 4-digit groups adjacent to a fifth are treated as a table row and not matched.
_CARD_PATTERN = (
    r"(?:[0-9]{14,19}|[0-9]{4}(?:-[0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"
    r"|(?<!(?<!\S)[0-9]{4} )[0-9]{4}(?: [0-9]{4}){3}(?! [0-9]{4}\b))(?![.-]?[0-9])"
)
_ADJACENT_CARD_PATTERN = (
    rf"(?=[0-9])(?<![0-9][.-]?)(?:(?<=[0-9] ){_CARD_PATTERN}|{_CARD_PATTERN}(?= [0-9]))"
)
_ADJACENT_PHONE_PATTERN = r"\+(?:[0-9]{10,15}|[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{4})(?=[ ().-]++[0-9])"

# These four recognizers meet the default score threshold regardless of context.
BASE_RECOGNIZERS = (
    Recognizer("email", _EMAIL_PATTERN, 0.9, "e?mail|contact"),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        "ip|address|host|server|client",
        _is_ip,
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, _is_card),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)",
        0.8,
        "iban|account|bank|transfer|konto|compte|cuenta",
        _is_iban,
    ),
    Recognizer(
        "adjoining_card", _ADJACENT_CARD_PATTERN, 0.6, _CARD_CONTEXT_WORDS, _is_card
    ),
    Recognizer(
        "adjoining_phone", _ADJACENT_PHONE_PATTERN, 0.6, _PHONE_CONTEXT_WORDS, _is_phone
    ),
    # The patterns below are prone to false positives, so they need a supporting context word to be reported.
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        "ssn|social security",
        _is_ssn,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        0.3,
        "token|secret|password|passwd|key|bearer",
        _is_secret,
    ),
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return the validated PII spans scoring at least ``min_score``, sorted by start offset, then recognizer order.

    Each span has ``kind``, ``start``, exclusive ``end`` (zero-based code point offsets) and ``score``. Spans of
    different kinds may overlap.
    """
    spans = F.concat(
        *(
            _find_validated_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    return F.transform(
        F.sort_array(F.filter(spans, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end", "score"))
        ),
    )


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` (see ``detect_pii_spans``) for every row, including duplicates and null ids."""
    return select_texts(docs).select(
        "doc_id", detect_pii_spans(F.col("text"), recognizers, min_score).alias("spans")
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """
    text = F.col("text").cast("string")
    spans = detect_pii_spans(text_or_empty(), recognizers, min_score)
    redacted = bind_once(
        spans,
        lambda detected: F.when(
            F.size(detected) > 0, _redact(text, detected)
        ).otherwise(text),
    )
    return docs.withColumn("text", redacted)


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's spans, with null for each invalid match, or an empty array if none is valid.

    Offsets are derived by splitting the text on the pattern and summing the lengths of the gaps and matches.
    """

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(match: Column, index: Column, ends: Column) -> Column:
            left_context = F.substring(gaps[index], -CONTEXT_BEFORE, CONTEXT_BEFORE)
            context = F.concat_ws(
                " ", left_context, F.substring(gaps[index + 1], 1, CONTEXT_AFTER)
            )
            end = ends[index + 1]
            score = _compute_confidence(recognizer, context)
            span = F.struct(
                end - F.length(match), F.lit(rank), end, F.lit(recognizer.kind), score
            )
            return F.when(recognizer.confirms(match), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        offsets = running(segment_lengths, operator.add)
        return bind_once(
            offsets,
            lambda ends: F.transform(
                matches, lambda match, index: build_span(match, index, ends)
            ),
        )

    def to_spans(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        ).cast(_SPANS_SCHEMA)
        return F.when(
            F.exists(matches, lambda match: recognizer.confirms(match)), spans
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_spans)


def _compute_confidence(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = SUPPORT_BONUS * contains_any(
        recognizer.supporting_words
    ) - DOUBT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.least(F.round(recognizer.score + adjustment, 2), F.lit(1.0))


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as fixed-width UTF-32 for constant-time access by offset."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
            segment = utf32.substr(
                (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(slice_text(max_ends[index], span["start"]), placeholder),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), tail)

    max_ends = running(spans["end"], F.greatest)
    return bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: bind_once(
            max_ends, lambda ends: build_redacted_text(utf32, ends)
        ),
    )

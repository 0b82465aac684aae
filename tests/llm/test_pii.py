"""Test PII detection against reference regexes, and redaction. All addresses, numbers and credentials are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    to_row_multiset,
    documents,
    make_edge_case_rows,
    sha256,
    stored_rows,
)
from tests.support import get_physical_plan
from wardlake.llm.pii import BASE_RECOGNIZERS, find_pii, redact_pii
from wardlake.llm.reports import personal_data_spans


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_luhn_valid(card_digits):
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and is_luhn_valid(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}


def expected_base_spans(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return ",".join(label for *_, label in sorted(spans))


def redact_texts(spark, texts):
    return [
        row.text
        for row in redact_pii(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_base_spans_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [*" .-_+@()\n😀é07", "a@b.c", "x.y", "1.2.3.4", "255", "256", "0001"]
    fragments += ["4111111111111111", "+1 (202) 555-0100"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(3000)
    ] + make_edge_case_rows()
    labels = F.transform(
        "spans", lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    actual_df = find_pii(documents(spark, rows), BASE_RECOGNIZERS).withColumn(
        "spans", F.array_join(labels, ",")
    )
    assert to_row_multiset(actual_df) == Counter(
        (doc_id, expected_base_spans(text)) for doc_id, text in rows
    )


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
        "DE89370400440532013000": "<IBAN>",
        "DE88370400440532013000": None,
        "4111-1111-1111-1111": "<CARD>",
        "4111-1111-1111-1112": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "SSN: 666-45-6789": None,
        "123-45-6789": None,
        "sample SSN 123-45-6789": None,
        "call (202) 555-0100.": "call <LOCAL_PHONE>.",
        "call +1 (202) 555-0100.": "call <PHONE>.",
        'api_key = "0123456789abcdefghijABCD"': 'api_key = "<SECRET>"',
        "commit 0123456789abcdefghijABCD": None,
        "version 1.2.3.4": "version <IP>",
    }
    assert redact_texts(spark, cases) == [
        expected or text for text, expected in cases.items()
    ]


def test_context_adjusts_confidence_score(spark):
    docs = documents(
        spark, enumerate(["version 10.0.0.1", "10.0.0.1", "10.0.0.1 is the host"])
    )
    assert [
        row.spans[0].score for row in find_pii(docs).orderBy("doc_id").collect()
    ] == [0.55, 0.75, 1.0]


def test_redaction_preserves_other_text_and_merges_overlapping_spans(spark):
    texts = [
        None,
        "",
        "\ufeff😀 a@b.example\ufeff é 1.2.3.4",
        "x 1.2.3.4@b.example y",
        "+1 202 555 1.2.3.4 z",
    ]
    assert redact_texts(spark, texts) == [
        None,
        "",
        "\ufeff😀 <EMAIL>\ufeff é <IP>",
        "x <EMAIL> y",
        "<PHONE> z",
    ]


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    non_pii_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1 " * 150_000,
        "+1" + "(" * 300_000,
    ]
    assert redact_texts(
        spark, [*non_pii_texts, "a@b" + ".c" * 100_000, "é a@b.example " * 5000]
    ) == [
        *non_pii_texts,
        "<EMAIL>",
        "é <EMAIL> " * 5000,
    ]


def test_report_matches_reference(spark, medium_dir):
    actual_df = personal_data_spans(spark, medium_dir)
    base_spans_by_doc = {
        doc_id: expected_base_spans(text)
        for doc_id, text in stored_rows(medium_dir, "documents", "doc_id", "text")
    }
    expected = Counter(
        (doc_id, *map(spans.count, REFERENCE_RULES), sha256(spans))
        for doc_id, spans in base_spans_by_doc.items()
    )
    assert to_row_multiset(actual_df.drop("spans")) == expected
    for doc_id, all_spans in to_row_multiset(actual_df, "doc_id", "spans"):
        assert set(base_spans_by_doc[doc_id].split(",")) <= {"", *all_spans.split(",")}
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(actual_df))


def test_redacts_cards_and_phones_adjacent_to_other_numbers(spark):
    # All numbers are synthetic test data.
    expected = {
        "pay 4111 1111 1111 1111 12/29": "pay <ADJOINING_CARD> 12/29",
        "1234567890123456 4111111111111111 7": "1234567890123456 <ADJOINING_CARD> 7",
        "4111-1111-1111-1111 3782 822463 10005": "<ADJOINING_CARD> <ADJOINING_CARD>",
        "+1 (202) 555-0143 4111 1111 1111 1111": "<ADJOINING_PHONE> <ADJOINING_CARD>",
        "+44 20 7946 0958. 1234567890123456": "<ADJOINING_PHONE>. 1234567890123456",
    }
    unchanged = [
        "4111 1111 1111 1112 12/29",
        "1000 4111 1111 1111 1111 2000",
        "serial 4111111111111111 2024",
    ]
    expected |= {text: text for text in unchanged}
    redacted_df = redact_pii(documents(spark, enumerate(expected)))
    assert sorted(to_row_multiset(redacted_df, "doc_id", "text")) == list(
        enumerate(expected.values())
    )

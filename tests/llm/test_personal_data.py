"""All names, numbers and addresses in these tests are synthetic or published examples."""

from __future__ import annotations

import random
import re

import pytest

from cardpulse.llm.personal_data import find_personal_data, mask_personal_data
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts):
    spans_df = find_personal_data(make_documents_df(spark, enumerate(texts))).select(
        "doc_id", "spans"
    )
    return [spans for _, spans in sorted(spans_df.collect())]


def test_always_reported_pii_types_match_reference_regexes(spark):
    rng = random.Random(14)
    fragments = [
        *".. @@-+(1a\U0001f600",
        "255",
        "256",
        "0000000000007",
        "a@b.c",
        "1.2.3.4",
    ]
    fragments += ["4111 1111 1111 1111", "+49 30 12"]
    texts = [
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)),
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
    ]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert sorted(span[:3] for span in spans if span.kind in PLAIN) == sorted(
            plain_spans(text)
        ), text


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 0.9)],
        "IBAN BE68539007547034 BIC": [("iban", 1.0)],
        "pay DE88 3704 0044 0532 0130 00 now": [],
        "4111111111111112": [],
        "Visa 4111111111111111": [("card", 1.0)],
        "serial 4111111111111111": [("card", 0.4)],
        "my SSN is 219-09-9999": [("ssn", 0.7)],
        "lot 219-09-9999": [],
        "SSN 666-09-9999": [],
        "12345678Z, not 12345678A": [("dni", 0.6)],
        "order 12345678Z": [],
        "routing 123456780, routing 123456789": [("routing", 0.6)],
        "(202) 555-0143 is my TÉLÉPHONE": [("local_phone", 0.6)],
        "hotel (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 0.9)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_context_keyword_applies_within_forty_characters_across_other_numbers(spark):
    padding = "\U0001f600" * 24
    cases = {
        "SSN 219-09-9999, 078-05-1120": "SSN [SSN], [SSN]",
        "phone 202-555-0143 or 202-555-0144": "phone [LOCAL_PHONE] or [LOCAL_PHONE]",
        "123456780 and 123456780 (routing)": "[ROUTING] and [ROUTING] (routing)",
        f"SSN 219-09-9999 {padding}078-05-1120": f"SSN [SSN] {padding}[SSN]",
        f"SSN 219-09-9999 {padding} 078-05-1120": f"SSN [SSN] {padding} 078-05-1120",
        f"219-09-9999{padding} 078-05-1120 SSN": f"[SSN]{padding} [SSN] SSN",
        f"219-09-9999 {padding} 078-05-1120 SSN": f"219-09-9999 {padding} [SSN] SSN",
    }
    masked_df = mask_personal_data(make_documents_df(spark, enumerate(cases)))
    assert_rows_equal(
        to_sorted_rows(masked_df, "doc_id", "text"), list(enumerate(cases.values()))
    )


def test_long_inputs_and_many_matches_do_not_overflow_stack_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + " @",
        "a@" + "b." * 200_000 + "c",
        "é a@b.c " * 30_000,
    ]
    assert [len(spans) for spans in collect_spans(spark, texts)] == [0, 0, 0, 1, 30_000]
    assert (
        mask_personal_data(make_documents_df(spark, [(1, texts[-1])])).first().text
        == "é [EMAIL] " * 30_000
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_masking_replaces_only_detected_spans(spark, copies):
    cases = {
        "\U0001f600 jo@example.com\ufeff, 10.0.0.1": "\U0001f600 [EMAIL]\ufeff, [IP]",
        "root@10.0.0.1 or +1 202 555 0143@example.com!": "[EMAIL] or [PHONE]!",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = make_documents_df(spark, [(None, text) for text in cases] * copies)
    masked_df = mask_personal_data(docs_df)
    assert to_sorted_rows(masked_df.drop("text")) == to_sorted_rows(
        docs_df.drop("text")
    )
    assert_rows_equal(
        to_sorted_rows(masked_df, "text"), [(text,) for text in cases.values()] * copies
    )

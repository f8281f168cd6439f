"""Finding and masking personal data with built-in functions alone.

A regular expression proposes spans, a validator confirms them, and words nearby raise or lower their score.
The patterns are possessive and start only where a run of characters starts, so they take linear time and no
stack even on megabytes of digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm import checksums
from cardpulse.llm.columns import let, sanitized_text
from cardpulse.llm.spans import mask_spans, find_matches, prefix_max_ends, sort_spans

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Words that announce a number which is not about a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "version",
    "build",
)

# The countries whose IBANs have each length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT",
}

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A confirmed match has ``score`` before its context is weighed.

    Texts without a match of the cheap pattern ``needs`` are not searched. A kind that is ``always`` reported
    is so whatever its score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    always: bool = False
    needs: str = "[0-9]"


def _has_digits(least: int, most: int) -> Callable[[Column], Column]:
    return lambda value: F.length(checksums.extract_digits(value)).between(least, most)


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    return F.when(_has_digits(13, 19)(value), checksums.passes_luhn(value)).otherwise(
        False
    )


_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.8,
        ("email", "mail", "contact", "write", "correo", "courriel"),
        always=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ipv4_address,
        0.6,
        ("ip", "address", "host", "server", "client", "login"),
        always=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.7,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        always=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_digits(9, 15),
        0.6,
        _PHONE_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z][A-Z][0-9])(?:{_IBAN})(?![A-Za-z0-9])",
        checksums.passes_mod_97,
        0.9,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
        0.4,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "dni",
        r"(?<![A-Za-z0-9])[0-9]{8}-?[A-Z](?![A-Za-z0-9])",
        checksums.passes_mod_23,
        0.6,
        ("dni", "nif", "documento", "identidad"),
    ),
    Recognizer(
        "routing",
        r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
        checksums.passes_routing_check,
        0.3,
        ("routing", "aba", "wire"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![A-Za-z0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3}+(?![0-9])",
        _has_digits(9, 12),
        0.3,
        _PHONE_WORDS,
    ),
)


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The spans of ``kind``, ``start``, ``end`` and ``score`` in a text, in order of their start.

    Unless its kind is always reported, a span needs ``min_score`` and must not lie within another.
    """
    always = [recognizer.kind for recognizer in recognizers if recognizer.always]

    def proposed(whole: Column) -> Column:
        groups = []
        for needs in dict.fromkeys(recognizer.needs for recognizer in recognizers):
            found = [
                _score_matches(whole, recognizer)
                for recognizer in recognizers
                if recognizer.needs == needs
            ]
            groups.append(
                F.when(whole.rlike(needs), F.concat(*found)).otherwise(F.array())
            )
        return F.filter(
            F.concat(*groups),
            lambda span: span.kind.isin(always) | (span.score >= min_score),
        )

    def outermost(spans: Column) -> Column:
        return let(
            prefix_max_ends(spans),
            lambda reach: F.filter(
                spans, lambda span, at: span.kind.isin(always) | (span.end > reach[at])
            ),
        )

    return let(
        sort_spans(let(text, proposed), lambda span: [span.start, -span.end]), outermost
    )


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add, or replace, the column ``spans`` with :func:`personal_spans` of the whole ``text``.

    Every row stays, whatever else it holds or repeats. A null or empty text has no spans.
    """
    return documents.withColumn(
        "spans", personal_data_spans(sanitized_text(), recognizers, min_score)
    )


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Replace personal data in ``text`` by its kind. Other texts, null included, and all else stay as they are."""

    def mask(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, mask_spans(sanitized_text(), spans)).otherwise(
            F.col("text")
        )

    return documents.withColumn(
        "text", let(personal_data_spans(sanitized_text(), recognizers, min_score), mask)
    )


def _score_matches(text: Column, recognizer: Recognizer) -> Column:
    def span(match: Column) -> Column:
        support = _contains_any_word(
            match.nearby, recognizer.context
        ) - _contains_any_word(match.nearby, NEGATIVE_CONTEXT_WORDS)
        score = F.greatest(
            F.least(
                F.round(recognizer.score + CONTEXT_WEIGHT * support, 6), F.lit(1.0)
            ),
            F.lit(0.0),
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            score.alias("score"),
        )

    proposed = find_matches(text, recognizer.pattern, CONTEXT_CHARACTERS)
    return F.transform(
        F.filter(proposed, lambda match: recognizer.confirm(match.value)), span
    )


def _contains_any_word(nearby: Column, words: Sequence[str]) -> Column:
    """1 if any of the words is there, in either case, else 0."""
    if not words:
        return F.lit(0)
    return nearby.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, words))})(?!\p{{L}})"
    ).cast("int")

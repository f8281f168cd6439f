"""Secret detection and masking.

Plaintext patterns match credential assignments, access key ids and long hex strings. Encoded data is common and
mostly harmless, so it is reported only if it decodes and parses as a key or a signed token. All regex matching
runs in Spark; only the few encoded candidates are sent to a Python UDF.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardpulse.llm.columns import sanitized_text
from cardpulse.llm.key_formats import detect_secret_format
from cardpulse.llm.spans import mask_spans, find_matches, sort_spans

PLAINTEXT_PATTERNS = {
    "assign": r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARACTERS = 6

_BASE64 = "[A-Za-z0-9+/_-]"
_URL_SAFE = "[A-Za-z0-9_-]"
_PEM_KEY_PATTERN = r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++(?:-----END [A-Z0-9 ]{0,20}PRIVATE KEY-----)?"
_JWT_PATTERN = rf"(?<!{_URL_SAFE})e[wy]{_URL_SAFE}{{8,}}+\.{_URL_SAFE}*+\.{_URL_SAFE}++"
# Either a key's last line or the first word after it; only parsing can tell. A PEM header starts a new candidate.
_SHORT_LINE = rf"\r?\n(?:(?!-----BEGIN ){_BASE64}){{1,63}}+"
# The shortest key is 64 characters long. Longer keys are often wrapped at 64 or 76 characters.
_BARE_BASE64_PATTERN = rf"(?<!{_BASE64}){_BASE64}{{64,}}+(?:\r?\n{_BASE64}{{64,}}+)*+(?:{_SHORT_LINE})?={{0,2}}"


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add or replace the ``spans`` column with each secret's ``kind``, ``start`` and ``end``, sorted by start.

    ``kind`` is a key of :data:`PLAINTEXT_PATTERNS` or a validated format, such as ``rsa_key`` or ``signed_token``.
    Spans of different kinds may overlap. All rows are preserved, including duplicates. Null or empty text
    produces no spans.
    """
    text = sanitized_text()
    encoded_matches = F.concat(
        *(
            find_matches(text, pattern)
            for pattern in (f"{_PEM_KEY_PATTERN}|{_BARE_BASE64_PATTERN}", _JWT_PATTERN)
        )
    )
    plaintext_spans = F.concat(
        *(_plaintext_spans(text, kind) for kind in PLAINTEXT_PATTERNS)
    )
    # Use a generator so the matches are evaluated once; a projection would be inlined into the Python UDF call.
    matches_df = documents.select(
        F.struct("*").alias("row"),
        F.inline(
            F.array(
                F.struct(
                    plaintext_spans.alias("plain"), encoded_matches.alias("encoded")
                )
            )
        ),
    )
    formats = F.arrow_udf(_detect_formats, "array<struct<kind string, length int>>")(
        "encoded.value"
    )
    classified_df = matches_df.select("*", formats.alias("formats"))
    parsed_spans = F.zip_with(
        "formats",
        "encoded",
        lambda fmt, match: _span(fmt.kind, match.start, match.start + fmt.length),
    )
    confirmed_spans = F.filter(parsed_spans, lambda span: span.kind.isNotNull())
    spans = sort_spans(F.concat("plain", confirmed_spans), lambda span: [span.start])
    return classified_df.select(
        F.col("row").withField("spans", spans).alias("row")
    ).select("row.*")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace each secret in ``text`` with its kind. Null text, text without secrets and other columns are unchanged."""
    spans_df = find_secrets(documents.select(F.struct("*").alias("original"), "text"))
    masked_text = F.when(
        F.size("spans") > 0, mask_spans(sanitized_text(), F.col("spans"))
    ).otherwise(F.col("text"))
    return spans_df.select(
        F.col("original").withField("text", masked_text).alias("row")
    ).select("row.*")


def _span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _plaintext_spans(text: Column, kind: str) -> Column:
    pattern = PLAINTEXT_PATTERNS[kind]
    matches = find_matches(text, pattern)
    if kind == "assign":
        matches = F.filter(
            matches,
            lambda match: F.length(F.regexp_extract(match.value, pattern, 1))
            >= MIN_ASSIGNED_CHARACTERS,
        )
    return F.transform(
        matches, lambda match: _span(F.lit(kind), match.start, match.end)
    )


def _detect_formats(candidates: pa.Array) -> pa.Array:
    formats = [
        [_parse_candidate(candidate) for candidate in row]
        for row in candidates.to_pylist()
    ]
    return pa.array(
        formats, pa.list_(pa.struct({"kind": pa.string(), "length": pa.int32()}))
    )


def _parse_candidate(candidate: str) -> tuple[str | None, int]:
    """Return the secret's kind and length, or ``(None, 0)``. Retry without the last line if parsing fails."""
    for variant in (candidate, candidate.rpartition("\n")[0].removesuffix("\r")):
        if variant and (kind := detect_secret_format(variant)):
            return kind, len(variant)
    return None, 0

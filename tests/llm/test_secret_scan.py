"""Secret scanning tests. All credentials are synthetic: the keys have a valid structure and random contents."""

from __future__ import annotations

import base64
import random
import re
import textwrap

import pytest

from cardpulse.llm.key_formats import detect_secret_format
from cardpulse.llm.secret_scan import find_secrets, mask_secrets
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df

PLAIN = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
random_bytes = random.Random(15).randbytes


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_der(tag, *parts):
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_length_prefixed(*parts):
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def wrapped(data, line_break="\n"):
    return line_break.join(textwrap.wrap(base64.b64encode(data).decode(), 64))


def armoured(data, line_break="\n"):
    return line_break.join(
        [
            "-----BEGIN PRIVATE KEY-----",
            wrapped(data, line_break),
            "-----END PRIVATE KEY-----",
        ]
    )


def token(header, signature_length):
    parts = (header, b'{"sub":"nobody"}', random_bytes(signature_length))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        *(encode_der(2, random_bytes(129)) for _ in range(8)),
    ),
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(2, b"\0"),
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(96)),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
}


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_every_encoding_and_rejects_invalid_lengths(kind):
    encoders = (
        armoured,
        wrapped,
        bytes.hex,
        lambda key: wrapped(armoured(key).encode(), ""),
    )
    key = KEYS[kind]
    assert {detect_secret_format(encode(key)) for encode in encoders} == {kind}
    assert {
        detect_secret_format(encode(malformed))
        for encode in encoders
        for malformed in (key[:-1], key + b"\1")
    } == {None}


def test_ignores_encoded_data_that_is_not_a_secret():
    public_key = encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2b\x65\x70")),
        encode_der(3, random_bytes(33)),
    )
    non_secrets = [
        armoured(public_key),
        wrapped(b"plain words " * 9),
        wrapped(b" " * 60),
        token(b"[" * 100_000, 32),
    ]
    non_secrets += [
        token(b'{"alg":"HS256"}', 31),
        token(b'{"alg":"none"}', 32),
        token(b'{"alg":[]}', 32),
    ]
    assert {
        detect_secret_format(text)
        for text in [
            *non_secrets,
            *(wrapped(b"\x30" + random_bytes(60)) for _ in range(3000)),
        ]
    } == {None}


def test_pattern_based_secrets_match_reference_regexes(spark):
    rng = random.Random(16)
    parts = [
        *" :=\"'\U0001f600",
        "Token",
        "api_KEY",
        "ſecret",
        "passwd=",
        "AKIA",
        "ABCDEFG8",
        "0123456789ab",
        "xyz",
    ]
    texts = [
        *("".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)),
        *EDGE_CASE_TEXTS,
    ]
    texts += ["a" * 500_000, "token=abcdef " * 20_000, ("A" * 64 + "\n") * 10_000]
    for row in find_secrets(make_documents_df(spark, enumerate(texts))).collect():
        assert sorted(map(tuple, row.spans)) == sorted(plain_spans(row.text))


def test_masks_exact_span_of_unarmoured_keys_regardless_of_length_or_suffix(spark):
    keys = [
        encode_der(0x30, encode_der(2, b"\1"), encode_der(4, random_bytes(size)))
        for size in range(41, 200)
    ]
    suffixes = ["", " and", ", and", ".", ":", "\nand", "\nand so on", "\r\nname=value"]
    expected_by_input = {
        f"é {wrapped(key, line_break)}{suffix}": f"é [EC_KEY]{suffix}"
        for key in keys
        for line_break in ("\n", "\r\n")
        for suffix in suffixes
    }
    expected_by_input |= {
        f"{wrapped(key)}\n{armoured(KEYS['dsa_key'])}": "[EC_KEY]\n[DSA_KEY]"
        for key in keys
    }
    masked_df = mask_secrets(make_documents_df(spark, enumerate(expected_by_input)))
    assert_rows_equal(
        to_sorted_rows(masked_df, "doc_id", "text"),
        list(enumerate(expected_by_input.values())),
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_masks_only_confirmed_secrets(spark, copies):
    escaped_key = armoured(KEYS["ec_key"], "\\n")
    expected_by_input = {
        f"é\n{armoured(KEYS['rsa_key'])}\nbye": "é\n[RSA_KEY]\nbye",
        f'{{"key": "{escaped_key}"}}': '{"key": "[EC_KEY]"}',
        f"see {wrapped(KEYS['openssh_key'])}\nand so on": "see [OPENSSH_KEY]\nand so on",
        f"Bearer {token(b'{"alg":"RS256"}', 256)}.": "Bearer [SIGNED_TOKEN].",
        f"password = {random_bytes(16).hex()}!": "[ASSIGN]!",
        **{
            text: text
            for text in (
                *EDGE_CASE_TEXTS,
                armoured(random_bytes(200)),
                wrapped(random_bytes(300)),
            )
        },
    }
    documents_df = make_documents_df(
        spark, [(None, text) for text in expected_by_input] * copies
    )
    masked_df = mask_secrets(documents_df)
    assert to_sorted_rows(masked_df.drop("text")) == to_sorted_rows(
        documents_df.drop("text")
    )
    assert_rows_equal(
        to_sorted_rows(masked_df, "text"),
        [(text,) for text in expected_by_input.values()] * copies,
    )

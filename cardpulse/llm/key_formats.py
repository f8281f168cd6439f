"""Structural checks that distinguish private keys and signed tokens from other encoded data."""

from __future__ import annotations

import base64
import json
import re

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# Encoded OID prefixes of the password-based encryption schemes: 1.2.840.113549.1.5 and .12.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Valid JSON Web Signature (JWS) sizes in bytes for each algorithm.
_RSA_SIZES = (128, 256, 384, 512, 1024)
_SIGNATURE_SIZES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), _RSA_SIZES),
}

_PEM_PATTERN = re.compile(r"-----BEGIN [A-Z0-9 ]+-----([A-Za-z0-9+/=\s\\]+)")
_LINE_BREAKS = re.compile(r"\s|\\[nr]|\\")


def detect_secret_format(candidate: str) -> str | None:
    """Return the type of secret that ``candidate`` encodes, or None if it matches no known format."""
    try:
        if pem_match := _PEM_PATTERN.search(candidate):
            return _detect_key_format(_from_base64(pem_match[1]))
        if candidate.count(".") == 2:
            return "signed_token" if _is_signed_jwt(candidate) else None
        data = (
            bytes.fromhex(candidate)
            if re.fullmatch(r"[0-9A-Fa-f\s]+", candidate)
            else _from_base64(candidate)
        )
        # Configuration files often add another layer of encoding to a key or token that is already text.
        return (
            detect_secret_format(data.decode().strip())
            if re.fullmatch(rb"[\t-~]+", data)
            else _detect_key_format(data)
        )
    except (ValueError, IndexError, RecursionError):
        return None


def _from_base64(text: str) -> bytes:
    unpadded = _LINE_BREAKS.sub("", text).rstrip("=")
    return base64.b64decode(
        unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
    )


def _is_signed_jwt(token: str) -> bool:
    header, _, signature = map(_from_base64, token.split("."))
    fields = json.loads(header)
    return isinstance(fields, dict) and len(signature) in _SIGNATURE_SIZES.get(
        str(fields.get("alg")), ()
    )


def _detect_key_format(data: bytes) -> str | None:
    if data.startswith(_OPENSSH_MAGIC):
        return (
            "openssh_key"
            if _is_openssh_key(data.removeprefix(_OPENSSH_MAGIC))
            else None
        )
    [(tag, body)] = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(body if tag == _SEQUENCE else b""))
    if tags == (_INTEGER,) * 9 and values[0] == b"\0":
        return "rsa_key"
    if tags == (_INTEGER,) * 6 and values[0] == b"\0":
        return "dsa_key"
    if tags[:2] == (_INTEGER, _OCTETS) and values[0] == b"\1" and len(values[1]) >= 20:
        return "ec_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and values[0] in (b"\0", b"\1"):
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    return None


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse consecutive DER elements into (tag, contents) pairs. The elements must span ``data`` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag = data[offset]
        length = data[offset + 1]
        offset = offset + 2
        if length >= 0x80:
            width = length - 0x80
            length = int.from_bytes(data[offset : offset + width])
            offset = offset + width
        if offset + length > len(data):
            raise ValueError("An element is longer than what holds it")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    tag, oid = _parse_der_elements(identifier)[0]
    return oid if tag == _OBJECT_ID else b""


def _is_openssh_key(data: bytes) -> bool:
    """Check for a cipher, KDF, KDF options, key count of 1, public and private sections, and no trailing bytes."""

    def skip_fields(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_fields(0, 3)
    return int.from_bytes(data[offset : offset + 4]) == 1 and skip_fields(
        offset + 4, 2
    ) == len(data)

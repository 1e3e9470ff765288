"""Structural validation of private keys and signed JSON Web Tokens."""

from __future__ import annotations

import base64
import json

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OID = 0x06
_SEQUENCE = 0x30
# OID prefixes for password-based encryption: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PASSWORD_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c")
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Signature length in bytes per JSON Web Signature algorithm; for RSA it depends on the key size.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **{
        f"{rsa}{bits}": range(128, 1025, 64)
        for rsa in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not; return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return b""


def is_private_key(data: bytes) -> bool:
    """Return whether ``data`` is exactly one PKCS#1, PKCS#8, SEC1, DSA or OpenSSH private key."""
    try:
        return (
            _is_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _is_der_key(data)
        )
    except ValueError:
        return False


def is_signed_jwt(token: str) -> bool:
    """Return whether a three-part token's signature length matches the algorithm in its header."""
    header, payload, signature = map(decode_base64, token.split("."))
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(header)["alg"]]
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
    return bool(payload) and len(signature) in valid_lengths


def _is_der_key(data: bytes) -> bool:
    ((outer_tag, body),) = _parse_der_elements(data)
    tags, values = zip(*_parse_der_elements(body))
    if outer_tag != _SEQUENCE:
        return False
    if tags == (_SEQUENCE, _OCTETS):
        (tag, scheme), *_ = _parse_der_elements(values[0])
        return tag == _OID and scheme.startswith(_PASSWORD_SCHEMES)
    if tags[0] != _INTEGER or values[0] not in (b"\0", b"\1"):
        return False
    if tags[1:3] == (_SEQUENCE, _OCTETS):
        (tag, _), *_ = _parse_der_elements(values[1])
        return tag == _OID and len(_parse_der_elements(values[2])) == 1
    if tags[1:2] == (_OCTETS,):
        return values[0] == b"\1" and 20 <= len(values[1]) <= 66
    integers = [int.from_bytes(value) for value in values]
    if tags[:9] == (_INTEGER,) * 9:
        modulus = integers[1]
        prime_product = integers[4] * integers[5]
        return prime_product > 1 and modulus % prime_product == 0
    return (
        tags == (_INTEGER,) * 6 and integers[2] > 1 and integers[1] % integers[2] == 1
    )


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER elements into (tag, value) pairs; they must span ``data`` exactly."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length > 127:
            n_length_bytes = length - 128
            length = int.from_bytes(data[offset : offset + n_length_bytes])
            offset += n_length_bytes
        elements.append((tag, data[offset : offset + length]))
        offset += length
    if offset > len(data):
        raise ValueError("a length runs past the end")
    return elements


def _is_openssh_key(data: bytes) -> bool:
    """Check the OpenSSH layout: cipher, KDF and options, key count of 1, public and private key."""
    (cipher, _, _), rest = _read_length_prefixed(data[len(_OPENSSH_MAGIC) :], 3)
    (public, private), _ = _read_length_prefixed(rest[4:], 2)
    (key_type,), _ = _read_length_prefixed(public, 1)
    checkints_ok = cipher != b"none" or private[:4] == private[4:8]
    return (
        int.from_bytes(rest[:4]) == 1
        and bool(key_type)
        and len(private) > 8
        and checkints_ok
    )


def _read_length_prefixed(data: bytes, count: int) -> tuple[list[bytes], bytes]:
    fields = []
    for _ in range(count):
        stop = 4 + int.from_bytes(data[:4])
        if stop > len(data):
            raise ValueError("a length runs past the end")
        fields.append(data[4:stop])
        data = data[stop:]
    return fields, data

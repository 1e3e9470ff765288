"""Tests for secret patterns and structural validation. All keys, tokens and passwords are fake."""

import base64
import json
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_corpus
from tillwatch.llm.key_formats import is_private_key
from tillwatch.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets


def encode_der(tag, *parts):
    body = b"".join(parts)
    length = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2)
    return bytes([tag]) + length + body


def integers(*numbers):
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def encode_pem(data, label="PRIVATE KEY"):
    return f"-----BEGIN {label}-----\n{textwrap.fill(b64(data), 64)}\n-----END {label}-----"


def make_jwt(header, signature_bytes):
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


# Dummy keys for testing: structurally valid, but not real credentials.
P, Q = 2**521 - 1, 2**607 - 1
RSA_ALGORITHM_ID = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
RSA_KEY = encode_der(0x30, integers(0, P * Q, 65537, 5, P, Q, 7, 11, 13))
VALID_KEYS = [
    RSA_KEY,
    encode_der(0x30, integers(0), RSA_ALGORITHM_ID, encode_der(4, RSA_KEY)),
    encode_der(0x30, integers(1), encode_der(4, bytes(range(32)))),
    encode_der(0x30, integers(0, 2 * P + 1, P, 3, 5, 7)),
    encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(64)),
    ),
    b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + (1).to_bytes(4)
    + encode_length_prefixed(
        encode_length_prefixed(b"ssh-ed25519", bytes(32)), b"abcdabcd" + bytes(64)
    ),
]
INVALID_KEYS = [
    RSA_KEY[:-1],
    RSA_KEY + b"\0\0",
    encode_der(0x30, integers(0, P * Q + 2, 65537, 5, P, Q, 7, 11, 13)),
    encode_der(
        0x30,
        RSA_ALGORITHM_ID,
        encode_der(3, b"\0", encode_der(0x30, integers(P * Q, 65537))),
    ),
    VALID_KEYS[-1][:-9],
    bytes(range(200)),
]


def collect_validated_secrets(spark, texts):
    findings_by_id = collect_by_id(find_secrets(make_corpus(spark, texts)), "findings")
    return [
        [
            (kind, text[start:end])
            for kind, start, end in findings_by_id[doc_id]
            if kind not in PATTERN_KINDS
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_findings_match_brute_force(spark):
    texts = EDGE_CASE_TEXTS + [
        "\U0001f600é API_KEY' : \"" + "ab12" * 8 + '" apikey=short secret=token=abc',
        "token=AKIA" + "X" * 16 + " AKIA" + "X" * 15 + " " + "f" * 23 + "g" + "0" * 24,
        "pa\u017f\u017fword=abcdefgh to\u212aen=abcdefgh passwd\t=abcdefgh token=token: abcdefgh",
    ]
    actual = collect_by_id(find_secrets(make_corpus(spark, texts)), "findings")
    assert actual == dict(enumerate(map(brute_force.find_pattern_secrets, texts)))


@pytest.mark.parametrize(
    "kind, encode",
    [("private_key", encode_pem), ("base64_secret", b64), ("hex_secret", bytes.hex)],
)
def test_only_well_formed_keys_are_reported(spark, kind, encode):
    actual = collect_validated_secrets(
        spark, [f"é {encode(data)} rest" for data in VALID_KEYS + INVALID_KEYS]
    )
    for data, findings in zip(VALID_KEYS, actual):
        assert (kind, encode(data)) in findings
    assert actual[len(VALID_KEYS) :] == [[]] * len(INVALID_KEYS)


def test_jwt_algorithm_must_match_signature_length(spark):
    valid_jwts = [
        make_jwt({"alg": "HS256"}, 32),
        make_jwt({"typ": "JWT", "alg": "RS256"}, 256),
    ]
    invalid_jwts = [
        make_jwt({"alg": "HS256"}, 31),
        make_jwt({"alg": ["none"]}, 32),
        make_jwt({"typ": "JWT"}, 32),
    ]
    assert (
        collect_validated_secrets(spark, valid_jwts + invalid_jwts)
        == [[("signed_token", text)] for text in valid_jwts] + [[]] * 3
    )


def test_detects_base64_encoded_credentials(spark):
    login = b64(b"nobody:made-up")
    double_encoded = b64(b64(b"db_password = made-up-value").encode())
    texts = [
        f"Authorization: Basic {login}",
        double_encoded,
        "Basic training",
        b64(b"only a harmless note"),
    ]
    assert collect_validated_secrets(spark, texts) == [
        [("basic_login", login)],
        [("base64_secret", double_encoded)],
        [],
        [],
    ]


def test_redaction_merges_overlapping_findings(spark):
    texts = [
        "é token=" + "a1" * 12 + "zz, " + "b" * 24,
        "c" * 24 + "!",
        "nothing",
        None,
    ]
    findings_df = find_secrets(make_corpus(spark, texts))
    redacted_df = findings_df.withColumn(
        "text", redact_secrets(col("text"), col("findings"))
    )
    expected = ["é token=[secret], [secret]", "[secret]!", "nothing", None]
    assert collect_by_id(redacted_df, "text") == dict(enumerate(expected))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sampled_from(VALID_KEYS),
    st.integers(0, 60),
    st.binary(max_size=4),
    st.booleans(),
)
def test_parser_does_not_raise_on_corrupted_keys(key, offset, noise, truncate):
    assert is_private_key(
        key[:offset] + noise + (b"" if truncate else key[offset + len(noise) :])
    ) in (0, 1)

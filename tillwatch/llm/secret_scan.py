"""Scan texts for credentials using pattern matching and structural validation.

Three patterns are reported without decoding. Other candidates that look encoded are decoded and
reported only if they parse as a private key, a signed token or a credential, which avoids false
positives on checksums, certificates and images. The scan is a single pass with no shuffle. A
vectorised regex prefilter selects the few texts that contain a candidate.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    struct,
    substr,
    when,
)

from tillwatch.functions.arrow import to_list_array
from tillwatch.llm.key_formats import decode_base64, is_private_key, is_signed_jwt

PATTERN_KINDS = ("assign", "access", "hex")

_FINDING_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class Detector:
    """A regex detector that reports capture ``group`` of each leftmost, non-overlapping match.

    A match is reported only if the ``confirms`` validator accepts its group 1. ``hint`` is an RE2
    pattern used to prefilter texts, so every match must contain it.
    """

    kind: str
    hint: str
    pattern: str
    confirms: Callable[[str], bool] = bool
    group: int = 1

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the spans of the validated matches in ``text``."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [match.span(self.group) for match in matches if self.confirms(match[1])]


_SECRET_NAME_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT_DETECTOR = Detector(
    "assign",
    _SECRET_NAME_PATTERN,
    _SECRET_NAME_PATTERN + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    lambda value: len(value) >= 6,
)
_ACCESS_KEY_DETECTOR = Detector("access", "AKIA", "(AKIA[A-Z0-9]{16,})")
_HEX_DETECTOR = Detector("hex", "[0-9a-f]{24}", "([0-9a-f]{24,})")


def _is_pem_private_key(block: str) -> bool:
    body = block.split("-----")[2]
    return is_private_key(decode_base64(re.sub(r"\s|\\[nr]", "", body)))


def _is_basic_auth(value: str) -> bool:
    return re.fullmatch(rb"[!-9;-~]+:[ -~]{4,}", decode_base64(value)) is not None


def _contains_secret(data: bytes) -> bool:
    """Return whether ``data`` is a private key or ASCII text containing a secret.

    The recursion terminates because each decoding step shrinks the input.
    """
    detectors = (detector for detector in DETECTORS if detector.kind != "hex")
    return (
        is_private_key(data)
        or data.isascii()
        and any(d.spans(data.decode()) for d in detectors)
    )


DETECTORS = (
    _ASSIGNMENT_DETECTOR,
    _ACCESS_KEY_DETECTOR,
    _HEX_DETECTOR,
    Detector(
        "private_key",
        "-----BEGIN ",
        r"(-----BEGIN [A-Z ]+-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]+-----)",
        _is_pem_private_key,
    ),
    Detector(
        "signed_token",
        r"e[wy][\w-]{12,}\.[\w-]+\.",
        r"(?<![\w-])(e[wy][\w-]{12,}\.[\w-]+\.[\w-]+)",
        is_signed_jwt,
    ),
    Detector(
        "basic_login",
        "(?i:basic) ",
        r"\b(?i:basic) +([A-Za-z0-9+/]{8,}={0,2})",
        _is_basic_auth,
    ),
    Detector(
        "base64_secret",
        r"[\w+/-]{20}",
        r"(?<![\w+/-])([\w+/-]{20,}={0,2})",
        lambda value: _contains_secret(decode_base64(value)),
    ),
    Detector(
        "hex_secret",
        "[0-9A-Fa-f]{30}",
        "([0-9A-Fa-f]{30,})",
        lambda value: len(value) % 2 == 0 and _contains_secret(bytes.fromhex(value)),
    ),
)


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Add ``findings`` to every row: the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are zero-based code points, with ``end`` exclusive. Findings are sorted by start, then
    by ``DETECTORS`` order, and different kinds may overlap. Null text has no findings.

    An ``assign`` finding covers only the value to be redacted. ``with_names`` extends it to the
    whole assignment, starting at the name (``password``, ``token`` and so on).
    """
    detectors = [
        replace(d, group=0) if with_names and d is _ASSIGNMENT_DETECTOR else d
        for d in DETECTORS
    ]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return _scan_texts(texts, detectors)

    scan_udf = arrow_udf(
        scan_batch, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("findings", scan_udf(col("text").cast("string")))


def redact_secrets(
    text: Column, findings: Column, placeholder: str = "[secret]"
) -> Column:
    """Replace each finding, or run of overlapping findings, in ``text`` with ``placeholder``."""

    def make_state(redacted: Column, position: Column) -> Column:
        return struct(redacted.alias("done"), position.alias("position"))

    def redact_finding(acc: Column, finding: Column) -> Column:
        gap = finding["start"] - acc["position"]
        chunk = when(
            gap >= 0, concat(substr(text, acc["position"] + 1, gap), lit(placeholder))
        )
        end = greatest(acc["position"], finding["end"])
        return make_state(concat(acc["done"], chunk.otherwise("")), end)

    def append_remainder(acc: Column) -> Column:
        return concat(acc["done"], substr(text, acc["position"] + 1))

    return aggregate(
        findings, make_state(lit(""), lit(0)), redact_finding, append_remainder
    )


def _scan_texts(texts: pa.Array, detectors: Sequence[Detector]) -> pa.Array:
    matches = []
    for detector_index, detector in enumerate(detectors):
        candidate_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, detector.hint)
        )
        for row in candidate_rows.to_pylist():
            matches += [
                (row, start, detector_index, end)
                for start, end in detector.spans(texts[row].as_py())
            ]
    matches.sort()
    findings = [
        (detectors[detector_index].kind, start, end)
        for _, start, detector_index, end in matches
    ]
    return to_list_array(
        np.array([row for row, *_ in matches]),
        pa.array(findings, _FINDING_TYPE),
        len(texts),
    )

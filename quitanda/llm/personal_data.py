"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the original text, and again after ``deobfuscation`` if that changes it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quitanda.llm.deobfuscation import deobfuscate
from quitanda.llm.frames import text_or_empty
from quitanda.llm.spans import masked, with_masked_text
from quitanda.llm.tasks import sliced_udf

KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int32(),
    "end": pa.int32(),
    "disguised": pa.bool_(),
}

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
# The lookbehind anchors matches to the start of a digit run, keeping long numbers linear-time.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``spans`` column of PII matches, sorted by ``kind``, ``start``, ``end``, ``disguised``.

    Offsets are end-exclusive code point positions in the full original text. For each kind, the
    leftmost non-overlapping matches are found and then validated. A ``disguised`` span is one
    detected only after deobfuscation; it never replaces a span found in the original text.

    Null or empty text has no spans. Rows are scanned independently, so null ids, duplicate rows
    and empty input need no special handling. An existing ``spans`` column is overwritten.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(scan(texts)), pa.list_(pa.struct(_SPAN_FIELDS)))

    spans_udf = sliced_udf(docs_df.sparkSession, find_spans, _SPANS_SCHEMA)
    return docs_df.withColumn("spans", spans_udf(text_or_empty(text_column)))


def redact_personal_data(docs_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the spans detected by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    Adds a ``redacted`` column that flags changed text, overwriting any column of that name. All
    other text, including nulls, is left unchanged.
    """

    def redact(texts: pa.Array) -> pa.Array:
        masks = (
            [(s, e, f"[{kind.upper()}]") for kind, s, e, _ in spans]
            for spans in scan(texts)
        )
        return pa.array(map(masked, texts.to_pylist(), masks), pa.string())

    redact_udf = sliced_udf(docs_df.sparkSession, redact, "string")
    return with_masked_text(
        docs_df, text_column, redact_udf(text_or_empty(text_column))
    )


def scan(texts: pa.Array) -> Iterator[list[tuple[str, int, int, bool]]]:
    """Yield the list of PII spans for each text."""
    raw_texts = texts.to_pylist()
    candidate_flags = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    for raw_text, is_candidate, deobfuscated in zip(
        raw_texts, candidate_flags, deobfuscate(raw_texts)
    ):
        obfuscated_by_span = dict.fromkeys(
            _find_identifiers(raw_text) if is_candidate else (), False
        )
        for kind, start, end in (
            _find_identifiers(deobfuscated.text) if deobfuscated.history else ()
        ):
            obfuscated_by_span.setdefault(
                (kind, *deobfuscated.source_span(start, end)), True
            )
        sorted_spans = sorted(
            obfuscated_by_span, key=lambda span: (KINDS.index(span[0]), span)
        )
        yield [(*span, obfuscated_by_span[span]) for span in sorted_spans]


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Find emails by scanning outwards from each ``@``; a full regex is quadratic in word length."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        is_address = start < domain.start() and domain[0] != "@"
        if is_address:
            yield "email", start, domain.end()
        cursor = domain.end() if is_address else domain.start()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15

"""Transducers that reverse common identifier obfuscations and track the offsets of each edit.

They run in order: homoglyphs, spelled-out digits, then spelled-out "at", "dot" and "plus". A span
found in the final text is mapped back through the edits to its offsets in the source text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

Replacement = tuple[int, int, str]

# Cyrillic and Greek letters, each followed by the Latin letter it resembles.
_HOMOGLYPHS = """
    АA ВB ЕE КK МM НH ОO РP СC ТT ХX ЅS ІI ЈJ аa еe оo рp сc уy хx ѕs іi јj һh ԁd ԛq ԝw
    ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX αa ιi κk νv οo ρp υu
"""
# Characters that resemble a period.
_DOTS = "·•∙⋅。｡"

# The digits 0 to 9 in English, German, French, Spanish and Portuguese.
_DIGIT_NAMES = """
    zero one two three four five six seven eight nine
    null eins zwei drei vier fünf sechs sieben acht neun
    zéro un deux trois quatre cinq six sept huit neuf
    cero uno dos tres cuatro cinco seis siete ocho nueve
    zero um dois três quatro cinco seis sete oito nove
"""
_DIGITS = {name: str(i % 10) for i, name in enumerate(_DIGIT_NAMES.split())}
# Digit names that are also common words, so they are converted only next to another digit name.
_AMBIGUOUS_DIGIT_NAMES = {"un", "um", "dos", "null"}
_DIGIT_NAME = re.compile(rf"\b(?:{'|'.join(_DIGITS)})\b", re.IGNORECASE)

# The words for "@", "." and "+" in the same languages.
_AT = "at|arobase|arroba"
_DOT = "dot|punkt|point|punto|ponto"
_PLUS = "plus|más|mais"
_SPELLED_SYMBOL = re.compile(
    rf"""
      (?P<at> [ ]?[\[({{<][ ]?(?:{_AT}|@)[ ]?[\])}}>][ ]? | [ ]@[ ] | (?P<a>[_-])(?:{_AT})(?P=a) )
    | (?P<dot> [ ]?[\[({{<][ ]?(?:{_DOT}|\.)[ ]?[\])}}>][ ]? | [ ]\.[ ]
             | (?P<d>[ _-])(?:{_DOT})(?P=d) )
    | (?P<plus> \b(?:{_PLUS})[ ](?=[0-9]) )
    | (?P<bare_at> [ ](?:{_AT})[ ] )
    """,
    re.IGNORECASE | re.VERBOSE,
)
_SYMBOLS = {"at": "@", "bare_at": "@", "dot": ".", "plus": "+"}
_DOMAIN_LABELS = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)*", re.IGNORECASE)
_LOCAL_PART_SUFFIX = re.compile(
    r"(?:[a-z][._]?[0-9]+|[a-z0-9][._][a-z0-9]+)$", re.IGNORECASE
)
_COMMON_TLD = re.compile(
    r"\.(?:com|org|net|edu|gov|info|io|br|de|es|fr|uk)$", re.IGNORECASE
)
_MAX_LOCAL_PART_LENGTH = 64


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class RewrittenText:
    """A text with the history of edits that each transducer made to it."""

    text: str
    history: tuple[list[_Edit], ...] = ()

    def apply(self, replacements: Iterable[Replacement]) -> RewrittenText:
        """Apply sorted, non-overlapping (start, end, new text) replacements."""
        parts, edits, cursor, output_length = [], [], 0, 0
        for start, end, new_text in replacements:
            parts += [self.text[cursor:start], new_text]
            output_length += start - cursor + len(new_text)
            edits.append(
                _Edit(output_length - len(new_text), output_length, start, end)
            )
            cursor = end
        if not edits:
            return self
        return RewrittenText(
            "".join([*parts, self.text[cursor:]]), (*self.history, edits)
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this text back to its span in the source text."""
        for edits in reversed(self.history):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map the character at ``position`` to its span before the edits."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else _Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


@cache
def _normalize_character(character: str) -> str:
    """Return a character's ASCII equivalent (empty if invisible), or the character if it has none."""
    category = unicodedata.category(character)
    normalized = unicodedata.normalize("NFKC", character)
    if category == "Nd":
        return str(unicodedata.digit(character))
    if character in _DOTS:
        return "."
    replacement = {"Cf": "", "Pd": "-", "Zs": " "}.get(category, normalized)
    replacement = dict(_HOMOGLYPHS.split()).get(replacement, replacement)
    return replacement if replacement.isascii() else character


def _find_homoglyphs(text: str) -> Iterator[Replacement]:
    for match in re.finditer(r"[^\x00-\x7fÀ-ÿ]", text):
        if (normalized := _normalize_character(match[0])) != match[0]:
            yield *match.span(), normalized


def _find_spelled_digits(text: str) -> Iterator[Replacement]:
    """Yield replacements that convert digit names to digits and drop separators between them."""
    matches = [m for m in _DIGIT_NAME.finditer(text) if m[0].lower() in _DIGITS]
    is_adjacent = [
        text[a.end() : b.start()] in (" ", "-", ", ")
        for a, b in zip(matches, matches[1:])
    ]
    for i, (match, has_prev, has_next) in enumerate(
        zip(matches, [False, *is_adjacent], [*is_adjacent, False])
    ):
        if has_prev:
            yield matches[i - 1].end(), match.start(), ""
        if has_prev or has_next or match[0].lower() not in _AMBIGUOUS_DIGIT_NAMES:
            yield *match.span(), _DIGITS[match[0].lower()]


def _find_spelled_symbols(text: str) -> Iterator[Replacement]:
    for match in _SPELLED_SYMBOL.finditer(text):
        if match.lastgroup != "bare_at" or _is_in_email_address(text, *match.span()):
            yield *match.span(), _SYMBOLS[match.lastgroup]


def _is_in_email_address(text: str, start: int, end: int) -> bool:
    """Return whether a bare "at" has email-like context, unlike in "look at example.com"."""
    domain = _DOMAIN_LABELS.match(text, end)
    if not domain:
        return False
    next_symbol = _SPELLED_SYMBOL.match(text, domain.end())
    if next_symbol and next_symbol.lastgroup == "dot":
        # Avoid a false positive on "at some point later".
        return next_symbol[0].lower() != " point " or text[start:end].lower() != " at "
    if not _COMMON_TLD.search(domain[0]):
        return False
    is_distinctive_at = text[start:end] != " at " and domain[0].islower()
    return is_distinctive_at or bool(
        _LOCAL_PART_SUFFIX.search(text, max(start - _MAX_LOCAL_PART_LENGTH, 0), start)
    )


# Maps each transducer to a prefilter pattern, evaluated in Arrow to skip texts it would not change.
_TRANSDUCERS: dict[Callable[[str], Iterator[Replacement]], str] = {
    _find_homoglyphs: r"[^\x00-\x7fÀ-ÿ]",
    _find_spelled_digits: f"(?i){_DIGIT_NAME.pattern}",
    _find_spelled_symbols: (
        rf"(?i)[\[({{<_-] ?(?:{_AT}|@|\.)| [@.] |[\[({{< _-](?:{_DOT})[\])}}> _-]"
        rf"|(?:{_PLUS}) [0-9]| (?:{_AT}) [a-z0-9-]+\.[a-z0-9-]"
    ),
}


def deobfuscate(texts: list[str]) -> list[RewrittenText]:
    """Apply all transducers, in order, to each text."""
    rewritten = [RewrittenText(text) for text in texts]
    for transducer, prefilter in _TRANSDUCERS.items():
        current_texts = pa.array([item.text for item in rewritten], pa.large_string())
        for i in pc.indices_nonzero(
            pc.match_substring_regex(current_texts, prefilter)
        ).to_pylist():
            rewritten[i] = rewritten[i].apply(transducer(rewritten[i].text))
    return rewritten

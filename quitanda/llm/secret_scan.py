"""Detect and redact secrets using three regex patterns and a compression-based novelty score.

A candidate is a long string that closely follows a sensitive keyword. Zstandard is primed with a
dictionary of identifiers and the candidate's context, and the candidate is scored by the bytes it
adds to the compressed size. Names, paths and placeholders compress well against the dictionary
and context; generated keys do not, and are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.llm.frames import text_or_empty
from quitanda.llm.spans import masked, with_masked_text
from quitanda.llm.tasks import sliced_udf

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "novel")
MASK = "[SECRET]"

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int, novelty: double>>"
_SPAN_FIELDS = {
    "kind": pa.string(),
    **dict.fromkeys(("start", "end", "value_start"), pa.int32()),
}
_SPAN_FIELDS["novelty"] = pa.float64()

# Maps each kind to (regex, minimum secret length). The last capture group is the secret value.
_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}

# Context that precedes a secret: a sensitive keyword or the username in a URL.
_SENSITIVE_PATTERN = (
    r"passw|passphrase|pwd|senha|secret|token|key|auth(?:[^o]|oriz)|bearer|credential|signature"
    r"|session|cookie|://[^/\s:@]+:"
)
_SENSITIVE_REGEX = re.compile(_SENSITIVE_PATTERN, re.IGNORECASE)
# The lookbehind anchors a candidate to the start of its run, so long runs of dots take linear time.
_CANDIDATE = re.compile(
    r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{15,}[A-Za-z0-9+/_-]={0,2}"
)
# Arrow prefilter that skips texts that cannot contain a pattern match or a candidate.
_PREFILTER_PATTERN = rf"AKIA|[0-9a-f]{{16}}|(?is:{_SENSITIVE_PATTERN})(?s:.*)(?:[:=]|[A-Za-z0-9+/_.-]{{16}})"

# A multi-word identifier in snake, kebab or camel case. Generated keys do not match, so they stay
# out of the dictionary even when duplicated across the corpus.
_IDENTIFIER = r"(?<![\w-])[A-Za-z][a-z]{1,15}+(?:[_-][a-z]{2,15}+|[A-Z][a-z]{2,15}+){1,5}+(?![\w-])"

# Words commonly used in identifiers and secret placeholders.
_CODE_WORDS = """
    access account address admin api application auth authentication authorization base bearer cache
    callback certificate change client code config configuration connection content context cookie
    create credentials current data database default development directory dummy encoded encryption
    endpoint environment error example expired factory field file from generate get handler hash
    header here host identifier index insert instance internal invalid key length load local login
    manager message missing name number object options parameter password path placeholder private
    process production project provider public random read redacted refresh replace request required
    resource response result sample secret security server service session settings signature
    storage store string system test this token type update user username validate value variable
    with your
""".split()


class Secret(NamedTuple):
    """A detected span, in code points. The value begins at ``value_start``, after any key name.

    ``novelty`` is not computed for pattern matches, since they are always reported.
    """

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float | None = None


def find_common_identifiers(
    docs: DataFrame, size: int = 2048, text_column: str = "text"
) -> list[str]:
    """Return the top ``size`` identifiers by document frequency, for use by ``SecretScanner``."""
    identifiers = F.regexp_extract_all(
        text_or_empty(text_column), F.lit(_IDENTIFIER), 0
    )
    doc_counts = (
        docs.select(F.explode(F.array_distinct(identifiers)).alias("name"))
        .groupBy("name")
        .count()
    )
    top_rows = (
        doc_counts.where(F.col("count") > 1).orderBy(F.desc("count"), "name").take(size)
    )
    return [row["name"] for row in top_rows]


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets by pattern (``assign``, ``access``, ``hex``) or by novelty (``novel``).

    ``novelty`` is the number of compressed bytes a string adds per character. A candidate has at
    least 16 characters and is not a plain word. It is reported if it scores at least
    ``min_novelty``, follows a sensitive keyword within ``reach`` characters, and is not fully
    covered by pattern matches. The compressor is primed with ``identifiers`` and with
    ``surroundings`` characters of context on each side.

    Texts are scanned in full, and null or empty texts yield no secrets. Rows are processed
    independently, so null ids, duplicate rows and empty tables need no special handling.
    """

    identifiers: Sequence[str] = ()
    min_novelty: float = 0.75
    reach: int = 48
    surroundings: int = 512

    def find(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace a ``spans`` column containing each row's ``Secret`` records."""

        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(list(self.scan(texts)), pa.list_(pa.struct(_SPAN_FIELDS)))

        spans_udf = sliced_udf(docs.sparkSession, find_spans, _SPANS_SCHEMA)
        return docs.withColumn("spans", spans_udf(text_or_empty(text_column)))

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace secret values with ``MASK``, preserving their key names.

        Adds or replaces a ``redacted`` column indicating whether the text changed. Texts without
        secrets, including nulls, are left unchanged.
        """

        def redact_texts(texts: pa.Array) -> pa.Array:
            masks = (
                [(s.value_start, s.end, MASK) for s in spans]
                for spans in self.scan(texts)
            )
            return pa.array(map(masked, texts.to_pylist(), masks), pa.string())

        redact_udf = sliced_udf(docs.sparkSession, redact_texts, "string")
        return with_masked_text(
            docs, text_column, redact_udf(text_or_empty(text_column))
        )

    def scan(self, texts: pa.Array) -> Iterator[list[Secret]]:
        """Yield the secrets in each text, sorted by start offset and then by ``KINDS`` order."""
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        for text, needs_scan in zip(texts, prefilter_mask):
            secrets = self._secrets(text.as_py()) if needs_scan else ()
            yield sorted(
                secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind))
            )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character that a span adds to the compressed size of its context."""
        value = text[start:end]
        window = text[max(start - self.surroundings, 0) : end + self.surroundings]
        # Remove all occurrences so that a repeated secret cannot compress against itself.
        context = window.replace(value, "").encode()
        compress = _build_compressor(tuple(self.identifiers)).compress

        def compressed_size(suffix: str) -> int:
            # Padding lets the compressor search for matches up to the end of the suffix.
            return len(compress(b"\n".join([context, suffix.encode(), bytes(16)])))

        return max(compressed_size(value) - compressed_size(""), 0) / len(value)

    def _secrets(self, text: str) -> Iterator[Secret]:
        covered = bytearray(len(text))
        for kind, (pattern, min_length) in _PATTERNS.items():
            for match in re.finditer(pattern, text):
                start, end = match.span(1)
                if end - start >= min_length:
                    covered[start:end] = b"\1" * (end - start)
                    yield Secret(kind, match.start(), end, start)

        for match in _CANDIDATE.finditer(text):
            start, end = match.span()
            if all(covered[start:end]) or (
                match[0].isalpha() and match[0][1:].islower()
            ):
                continue
            if _SENSITIVE_REGEX.search(text, max(start - self.reach, 0), start):
                novelty = self.novelty(text, start, end)
                if novelty >= self.min_novelty:
                    yield Secret("novel", start, end, start, novelty)


@lru_cache(maxsize=1)
def _build_compressor(identifiers: tuple[str, ...]) -> zstandard.ZstdCompressor:
    """Prime a compressor with code words in each case style, then identifiers, most common last."""
    snake = "_".join(_CODE_WORDS)
    camel = "".join(word.title() for word in _CODE_WORDS)
    content = " ".join(
        [snake.upper(), snake.replace("_", "-"), camel, snake, *identifiers[::-1]]
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.encode(), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=17, dict_data=dictionary, write_content_size=False
    )

"""Helpers for masking and summarising text spans detected by a scanner."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quitanda.llm.frames import temp_column_name


def masked(text: str, spans: Iterable[tuple[int, int, str]]) -> str | None:
    """Return the text with each (start, end, mask) applied, or None if there are no spans.

    Overlapping spans are merged and replaced with the first span's mask.
    """
    parts, cursor = [], 0
    for start, end, mask in sorted(spans):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if parts else None


def with_masked_text(
    docs: DataFrame, text_column: str, replacement: Column
) -> DataFrame:
    """Overwrite the text where ``replacement`` is not null and flag those rows as ``redacted``."""
    temp_column = temp_column_name()
    updates = {
        text_column: F.coalesce(temp_column, text_column),
        "redacted": F.col(temp_column).isNotNull(),
    }
    return (
        docs.withColumn(temp_column, replacement).withColumns(updates).drop(temp_column)
    )


def summarize_spans(
    spans: str, kinds: Iterable[str], is_base: Callable[[Column], Column]
) -> list[Column]:
    """Return ``n_KIND`` and ``base_sha256`` for base matches, plus all ``spans`` as a string."""
    base_spans = F.filter(spans, is_base)

    def count_kind(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(column: Column | str) -> Column:
        labels = F.transform(
            column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    counts = [count_kind(kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]

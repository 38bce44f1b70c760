"""Text matching and tokenization. Input text is never truncated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quitanda.config import ComplaintRule
from quitanda.functions import ColumnOrName, any_of, as_column, null_to_false

# Portuguese accented letters and their ASCII equivalents.
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuuc"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether a regex matches anywhere in the text. False for null text.

    Matching is case-insensitive (including accented letters) but accent-sensitive.
    """
    return null_to_false(as_column(text).rlike(f"(?iU){pattern}"))


def first_matching_reason(
    lowercase_text: ColumnOrName, rules: Sequence[ComplaintRule], default: str
) -> Column:
    """Return the reason of the first rule with a keyword in the lowercase text, or ``default``."""
    text = as_column(lowercase_text)
    reasons = [
        F.when(
            any_of(text.contains(keyword.lower()) for keyword in rule.keywords),
            rule.reason,
        )
        for rule in rules
    ]
    return F.coalesce(*reasons, F.lit(default))


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenize text into lowercase words, defined as runs of letters and combining marks."""
    pattern = rf"[\p{{L}}\p{{M}}]{{{min_length},}}"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def strip_accents(text: ColumnOrName) -> Column:
    """Lowercase text and strip accents, so that 'NÃO' normalizes to 'nao'."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )

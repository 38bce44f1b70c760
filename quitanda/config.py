"""Business rule configuration shared by all jobs."""

from __future__ import annotations

import calendar
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from quitanda.schemas import TIME_COLUMNS


@dataclass(frozen=True)
class ComplaintRule:
    """A reason assigned to complaints that contain any of the keywords (case-insensitive)."""

    reason: str
    keywords: tuple[str, ...]


# Complaint reasons and their Portuguese keywords. The first matching rule takes precedence.
COMPLAINT_RULES = (
    ComplaintRule(
        "Atendimento do Vendedor",
        ("não respondeu", "vendedor", "atendimento", "suporte", "ignorou"),
    ),
    ComplaintRule(
        "Produto com Defeito",
        ("quebrado", "defeito", "danificado", "parou", "não funciona", "estragado"),
    ),
    ComplaintRule(
        "Produto Incorreto / Divergente",
        ("diferente", "errado", "não era", "anúncio", "descrição", "falso"),
    ),
    ComplaintRule(
        "Problemas Logísticos",
        ("não recebi", "não chegou", "entrega", "atras", "demorou", "prazo"),
    ),
)

# Row labels used in reports.
LATE_LABEL = "Atrasado"
ON_TIME_LABEL = "No Prazo"
IN_INSTALMENTS_LABEL = "Parcelado (>1x)"
SINGLE_PAYMENT_LABEL = "À Vista (1x)"


@dataclass(frozen=True)
class Rules:
    """Configurable codes, placeholders and thresholds. Defaults produce the standard reports."""

    # Codes from the source exports, matched exactly.
    delivered_status: str = "delivered"
    abandoned_statuses: tuple[str, ...] = ("canceled", "unavailable")
    card_type: str = "credit_card"

    # Placeholders for missing values.
    missing_title: str = "Sem título"
    missing_message: str = "Sem comentário"
    missing_category: str = "sem_categoria"
    untranslated_category: str = "uncategorized"
    unexplained_reason: str = "Outros / Sem detalhe suficiente"

    # Spark datetime pattern that overrides yyyy-MM-dd HH:mm:ss, globally or per column.
    time_format: str | Mapping[str, str] | None = None

    # Reporting period (inclusive).
    first_month: str = "2017-01"
    last_month: str = "2018-08"

    # Minimum freight-to-price ratio that counts as high freight.
    high_freight_ratio: float = 0.75
    # A delivery is late if it misses its estimate by more than this many whole days.
    grace_days: int = 0
    # Card payments with at least this many instalments are long receivables.
    long_instalments: int = 4
    # Number of categories in each top-N ranking.
    top_categories: int = 10

    complaint_score: int = 1
    complaint_rules: tuple[ComplaintRule, ...] = COMPLAINT_RULES

    def __post_init__(self) -> None:
        for month in (self.first_month, self.last_month):
            if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"A month is written yyyy-MM, not {month!r}")
        if self.first_month > self.last_month:
            raise ValueError(
                f"The period {self.first_month} to {self.last_month} is empty"
            )
        for column in self.time_format if isinstance(self.time_format, Mapping) else ():
            if column not in TIME_COLUMNS:
                raise ValueError(
                    f"{column} is none of the time columns {', '.join(TIME_COLUMNS)}"
                )

    def format_of(self, column: str) -> str | None:
        """Return the column's datetime pattern, or None for the default format."""
        formats = self.time_format
        return formats.get(column) if isinstance(formats, Mapping) else formats

    @classmethod
    def from_mapping(cls, overrides: Mapping) -> Rules:
        """Build rules by applying overrides parsed from JSON to the defaults.

        ``complaint_rules`` maps each reason to its keywords, highest priority first.
        """
        kwargs = {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in overrides.items()
        }
        if "complaint_rules" in kwargs:
            reasons = dict(kwargs["complaint_rules"]).items()
            if any(isinstance(keywords, str) for _, keywords in reasons):
                raise ValueError(
                    "The keywords of a complaint rule are a list, not one text"
                )
            kwargs["complaint_rules"] = tuple(
                ComplaintRule(r, tuple(k)) for r, k in reasons
            )
        return cls(**kwargs)

    @property
    def first_day(self) -> date:
        """The first day of the reporting period."""
        return date.fromisoformat(f"{self.first_month}-01")

    @property
    def last_day(self) -> date:
        """The last day of the reporting period."""
        start = date.fromisoformat(f"{self.last_month}-01")
        return start.replace(day=calendar.monthrange(start.year, start.month)[1])

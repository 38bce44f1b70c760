"""Dirty marketplace test data: nulls, duplicates, orphan and skewed keys, and invalid timestamps.

All rows are synthetic, including the malformed timestamps and text.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from quitanda import schemas

INVALID_TIMESTAMPS = (
    "",
    "N/A",
    "sem data",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2018-02-30 10:00:00",
    "2018-03-01 25:00:00",
    "01/03/2018 10:00",
    "2018-03-01",
    "2018-03-01T10:00:00",
    "2018-3-1 10:00:00",
    "2018-03-01 10:00:00 ",
    "2018-03-01 10:00:0Z",
    "2018-03-01 10:00:00.5",
)
MESSAGES = (
    None,
    "",
    " ",
    "NA",
    "null",
    "Sem comentário",
    "sem comentário",
    "NÃO RECEBI o pedido",
    "nao recebi, que horror, que horror",
    "na\u0303o chegou ate\u0301 hoje, pe\u0301ssimo",
    "ficou para trás, atrás de tudo",
    "entrega atrasou,\r\nveio QUEBRADO",
    'produto "errado" e o vendedor\nignorou',
    "minha vizinha comparou\\",
    "Diferente do ANÚNCIO 😡",
    "\tmaterial\u00a0fraco, fraco demais ",
    "ótimo, valeu cada centavo",
    "bla " * 4000 + "defeito",
)
OTHER_STATUSES = ("Delivered", "delivered ", "shipped", "canceled", "unavailable", None)
STATES = ("SP", "SP", "SP", "RJ", "MG", "sp", "SP ", "NA", "", None)
CATEGORIES = (
    *(f"categoria_{n}" for n in range(14)),
    "Categoria_1",
    "sem_traducao",
    "",
    None,
)
PAYMENT_TYPES = ("credit_card",) * 4 + (
    "boleto",
    "voucher",
    "Credit_Card",
    'a, "b"',
    "null",
    None,
)

# Reporting period boundaries, plus local times skipped or repeated by DST changes in São Paulo.
_BOUNDARY_TIMESTAMPS = (
    datetime(2016, 12, 31, 23, 59, 59),
    datetime(2017, 1, 1),
    datetime(2017, 10, 15, 0, 30),
    datetime(2018, 2, 17, 23, 30),
    datetime(2018, 8, 31, 23, 59, 59),
    datetime(2018, 9, 1),
)
_SECONDS_PER_DAY = 86_400


class _RandomDataGenerator(random.Random):
    def key(self, prefix: str, num_keys: int) -> str | None:
        """Return a skewed foreign key: about a third are key 0, and some are null or unmatched."""
        if self.random() < 1 / 3:
            return f"{prefix}0"
        return self.sometimes_null(
            f"{prefix}{self.randrange(num_keys + num_keys // 10)}"
        )

    def sometimes_null(self, value):
        return None if self.random() < 0.06 else value

    def money(self) -> float | None:
        amount = self.randrange(1, 30_000) / 100
        return self.choice((amount,) * 8 + (0.0, 0.1, 75.0, 100.0, -12.34, None))

    def moment(self) -> datetime:
        timestamp = datetime(2016, 12, 1) + timedelta(
            seconds=self.randrange(660 * _SECONDS_PER_DAY)
        )
        return self.choice(_BOUNDARY_TIMESTAMPS) if self.random() < 0.15 else timestamp

    def text(self, timestamp: datetime) -> str | None:
        if self.random() < 0.06:
            return self.choice(INVALID_TIMESTAMPS)
        return self.sometimes_null(str(timestamp))

    def order(self, order_id: str | None) -> tuple:
        purchased_at = self.moment()
        approved_at = purchased_at + timedelta(
            seconds=self.randrange(-3600, 2 * _SECONDS_PER_DAY)
        )
        shipped_at = approved_at + timedelta(
            seconds=self.randrange(-3600, 4 * _SECONDS_PER_DAY)
        )
        estimated_delivery = purchased_at.replace(
            hour=0, minute=0, second=0
        ) + timedelta(self.randrange(-1, 30))
        delay = self.choice(
            (
                -1,
                0,
                _SECONDS_PER_DAY - 1,
                _SECONDS_PER_DAY,
                *self.sample(range(-20 * _SECONDS_PER_DAY, 8 * _SECONDS_PER_DAY), 4),
            )
        )
        timestamps = (
            purchased_at,
            approved_at,
            shipped_at,
            estimated_delivery + timedelta(seconds=delay),
            estimated_delivery,
        )
        status = self.choice(("delivered",) * 9 + OTHER_STATUSES)
        return (order_id, self.key("c", 200), status, *map(self.text, timestamps))

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
        )
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for all nine raw tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    maybe_null = rng.sometimes_null

    def make_item() -> tuple:
        ids = (
            rng.key("o", 300),
            maybe_null(rng.randrange(4)),
            rng.key("p", 120),
            rng.key("s", 20),
        )
        return (*ids, rng.text(rng.moment()), rng.money(), rng.money())

    def make_payment() -> tuple:
        installments = rng.choice((None, -1, 0, 1, 1, 2, 3, 4, 10, 24))
        return (
            rng.key("o", 300),
            maybe_null(1),
            rng.choice(PAYMENT_TYPES),
            installments,
            rng.money(),
        )

    def make_review(index: int) -> tuple:
        score = rng.choice((1, 1, 1, 1, 2, 3, 4, 5, 5, 0, 10, None))
        texts = rng.choice((None, "", "Defeito")), rng.choice(MESSAGES)
        timestamps = rng.text(rng.moment()), rng.text(rng.moment())
        return (f"r{index // 2}", rng.key("o", 300), score, *texts, *timestamps)

    def make_update(update_id: int) -> tuple:
        updated_at = datetime(2018, 6, 1) + timedelta(hours=rng.randrange(40))
        return (update_id, updated_at, *rng.order(rng.key("o", 330)))

    def make_product(index: int) -> tuple:
        measures = (
            maybe_null(float(rng.randrange(60))) for _ in schemas.PRODUCT_MEASURES
        )
        return (f"p{index}", rng.choice(CATEGORIES), *measures)

    translations = [(f"categoria_{n}", f"category_{max(n, 1)}") for n in range(14)]
    translations += [
        ("categoria_2", None),
        ("categoria_3", 'Tents, "Décor"'),
        (None, "unnamed"),
    ]
    return {
        schemas.ORDERS: [rng.order(f"o{n}") for n in range(300)],
        schemas.ITEMS: rng.with_repeats([make_item() for _ in range(900)]),
        schemas.PAYMENTS: rng.with_repeats([make_payment() for _ in range(500)]),
        schemas.REVIEWS: rng.with_repeats([make_review(n) for n in range(400)]),
        schemas.CUSTOMERS: [
            (
                (
                    f"c{n}",
                    rng.key("u", 150),
                    maybe_null("01234"),
                    maybe_null("são paulo"),
                    rng.choice(STATES),
                )
                if n
                else ("c0", "u0", "00001", "recife", "PE")
            )
            for n in range(200)
        ],
        schemas.PRODUCTS: [make_product(n) for n in range(120)],
        schemas.SELLERS: rng.with_repeats(
            [
                (f"s{n}", maybe_null("04321"), maybe_null("rio"), rng.choice(STATES))
                for n in (*range(20), 99)
            ]
        ),
        schemas.TRANSLATION: [
            (line_number, *names) for line_number, names in enumerate(translations, 1)
        ][::-1],
        schemas.UPDATES: rng.with_repeats([make_update(n) for n in range(200)]),
    }

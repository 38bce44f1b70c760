"""Test column expressions against plain Python. Malformed timestamps and text are synthetic."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from fractions import Fraction

from quitanda.config import COMPLAINT_RULES, ComplaintRule
from quitanda.functions import numbers, text, times
from tests.odd_rows import INVALID_TIMESTAMPS
from tests.support import collect_rows


def evaluate(spark, rows, schema, *columns) -> list:
    results = collect_rows(spark.createDataFrame(rows, schema).select(*columns))
    return results if len(columns) > 1 else [value for (value,) in results]


def parse_timestamp_strictly(value: str) -> datetime | None:
    if not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value
    ):
        return None
    try:
        return datetime(*map(int, re.findall("[0-9]+", value)))
    except ValueError:
        return None


def test_parse_time_accepts_only_exact_format(spark):
    rng = random.Random(0)
    values = ["0001-01-01 00:00:00", "9999-12-31 23:59:59", "2017-10-15 00:30:00"]
    values += INVALID_TIMESTAMPS
    for _ in range(100_000):
        chars = list(rng.choice(("2016-02-29 23:59:59", "2011-11-01 01:01:01")))
        for _ in range(rng.randrange(1, 4)):
            index = rng.randrange(len(chars))
            del chars[index]
            index = rng.choice((index, rng.randrange(len(chars) + 1)))
            chars.insert(index, rng.choice("0016 -:.+TZ\t\n/٣"))
        values.append("".join(chars))
    actual = evaluate(
        spark, [(value,) for value in values], "t string", times.parse_time("t")
    )
    assert [
        v for v, parsed in zip(values, actual) if parsed != parse_timestamp_strictly(v)
    ] == []
    assert sum(parsed is not None for parsed in actual) > 1000


def test_elapsed_time_ignores_dst_and_floors_days(spark):
    start = datetime(2017, 10, 14, 0, 30)
    deltas = [
        timedelta(days=d, microseconds=m)
        for d in (-400, -1, 0, 1, 127)
        for m in (-1, 0, 1)
    ]
    actual = evaluate(
        spark,
        [(start, start + delta) for delta in deltas],
        "a timestamp_ntz, b timestamp_ntz",
        times.elapsed_days("a", "b"),
        times.elapsed_seconds("a", "b"),
        times.add_hours("a", times.elapsed_hours("a", "b")),
        times.month_of("b"),
    )
    assert actual == [
        (d.days, d.total_seconds(), start + d, f"{start + d:%Y-%m}") for d in deltas
    ]


def test_ratios_round_half_to_even_exactly(spark):
    pairs = [
        (n, d) for n in (*range(-210, 210), 10**15 + 1) for d in (-8, 3, 8, 200, 20_000)
    ]
    actual = evaluate(
        spark,
        [*pairs, (1, 0)],
        "n long, d long",
        numbers.rounded_ratio("n", "d"),
        numbers.rounded_percent("n", "d"),
        numbers.mean_amount("n", "d"),
    )
    exact = [Fraction(*pair) for pair in pairs]
    expected = [
        (float(round(x, 2)), float(round(100 * x, 2)), round(x) / 100) for x in exact
    ]
    assert actual == [*expected, (None, None, None)]


def test_sum_cents_preserves_precision(spark):
    amounts = [(1e12,), *[(0.07,), (0.29,), (-0.35,), (None,)] * 5000, (-1e12,)]
    assert evaluate(spark, amounts, "x double", numbers.sum_cents("x")) == [5000]
    assert evaluate(spark, [(None,)], "x double", numbers.sum_cents("x")) == [0]


def test_matching_is_case_insensitive_and_accent_sensitive(spark):
    cases = {
        "oi\nNÃO RECEBI": True,
        "nao recebi": False,
        "na\u0303o recebi": False,
        None: False,
    }
    actual = evaluate(
        spark, [(t,) for t in cases], "t string", text.matches("t", "não recebi|zzz")
    )
    assert actual == list(cases.values())


def test_highest_priority_rule_applies_regardless_of_keyword_position(spark):
    cases = {
        "vendedor errado, prazo": "Atendimento do Vendedor",
        "prazo errado, quebrado": "Produto com Defeito",
        "ela comparou": "Produto com Defeito",
        "entrega falso": "Produto Incorreto / Divergente",
        "atrasou": "Problemas Logísticos",
        "custa r$ 5 (caro)": "Preço",
        "atrás": "none",
    }
    rules = (
        *COMPLAINT_RULES,
        ComplaintRule("Preço", ("R$ 5 (",)),
        ComplaintRule("Nunca", ()),
    )
    reason = text.first_matching_reason("t", rules, "none")
    assert evaluate(spark, [(t,) for t in cases], "t string", reason) == list(
        cases.values()
    )


def test_tokenizes_sequences_of_letters_and_combining_marks(spark):
    rows = [("PÉSSIMO!!na\u0303o não abc1defg_hijk😡",)]
    columns = text.words("t", min_length=4), text.strip_accents("t")
    assert evaluate(spark, rows, "t string", *columns) == [
        (["péssimo", "na\u0303o", "defg", "hijk"], "pessimo!!nao nao abc1defg_hijk😡")
    ]

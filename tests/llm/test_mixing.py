"""Test source mixing for exact targets, bounded error, unbiased sampling and determinism."""

from __future__ import annotations

import random
import re

import pytest

from quitanda.llm.mixing import Mixer
from quitanda.session import settings
from tests.llm.support import (
    LARGE_CORPUS_CONF,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Allocate words by weight, capping each source at three epochs and redistributing the excess."""
    capped: dict[int, float] = {}
    while True:
        uncapped = [n for n in range(len(sizes)) if n not in capped]
        scale = (sum(sizes) - sum(capped.values())) / sum(weights[n] for n in uncapped)
        newly_capped = {
            n: 3.0 * sizes[n] for n in uncapped if scale * weights[n] > 3 * sizes[n]
        }
        if not newly_capped:
            return [capped.get(n, scale * weight) for n, weight in enumerate(weights)]
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"": 40, "B": 3, "a": 1500, "é": 230, "￿": 400, "😡": 0, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w w\t" * rng.randrange(40), source) for n, source in enumerate(sources)
    ]
    docs = table(spark, [*rows, (-1, " ", "😡")], SOURCE_DOCUMENT_SCHEMA)
    mixer = Mixer((1, 2, 3), fan_in=8)
    plan = mixer.plan(docs)
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(plan))

    actual = plan.toPandas()
    actual["source"] = [
        list(counts).index(sources[n] if n >= 0 else "😡") for n in actual.doc_id
    ]
    groups = actual.groupby("source")
    sizes = list(groups["size"].sum())
    assert sum(sizes) == sum(text.count("\t") for _, text, _ in rows)
    assert list(groups.source_size.first()) == sizes
    assert list(groups.target.first()) == pytest.approx(
        reference_targets(sizes, [1, 2, 3] * 2 + [1])
    )
    assert (
        abs(groups.taken.sum() - groups.target.first()) <= groups["size"].max() / 2
    ).all()
    non_empty = actual[actual["size"] > 0]
    assert (abs(non_empty.copies - non_empty.target / non_empty.source_size) < 1).all()
    assert (
        actual.taken == actual["size"] * actual.copies
    ).all() and actual.copies.max() == 3

    with settings(spark, LARGE_CORPUS_CONF):
        assert_same_rows(
            collect_rows(mixer.plan(docs.repartition(7))), collect_rows(plan)
        )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = spark.range(12_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(pow(8, id % 3))) AS text", "'only' AS source"
    )
    plans = [
        Mixer({"only": 1}, total_share=0.3, seed=seed).plan(docs) for seed in (0, 1)
    ]
    sampling_rates = dict(collect_rows(plans[0].groupBy("size").avg("copies")))
    assert sampling_rates == pytest.approx({1: 0.3, 8: 0.3, 64: 0.3}, abs=0.025)
    first_ids, second_ids = (
        set(collect_rows(plan.where("copies = 1").select("doc_id"))) for plan in plans
    )
    assert len(first_ids & second_ids) / 12_000 == pytest.approx(0.3 * 0.3, abs=0.02)


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [(*row, None) for row in make_edge_case_documents("w " * 200_000)]
    rows += [(n, "a few words", ("kept", "unlisted")[n % 2]) for n in range(10, 20)]
    docs = with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    mixer = Mixer({None: 1, "kept": 1}, 1.5)
    planned_copies = collect_rows(mixer.plan(docs).select("doc_id", "copies"))
    assert len(planned_copies) == len(rows)
    assert all(dict(planned_copies)[n] == (3, 0)[n % 2] for n in range(10, 20))

    mixed_df = mixer.mix(docs)
    assert mixed_df.columns == docs.columns
    expected = [(n, "extra") for n, copies in planned_copies for _ in range(copies)]
    assert_same_rows(collect_rows(mixed_df.select("doc_id", "copies")), expected)


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_plans_zero_copies_for_corpus_without_words(spark, rows):
    actual = collect_rows(
        Mixer((1, 2, 3)).plan(table(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    )
    assert sorted(actual) == [(row[0], 0, 0, 0.0, 0, 0) for row in rows]

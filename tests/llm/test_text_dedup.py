"""Test near-duplicate text detection against brute-force pairwise alignment."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quitanda.llm.alignment import is_within_edit_distance
from quitanda.llm.components import EDGES_PER_TASK, find_component_roots
from quitanda.llm.order_minhash import OrderMinHash
from quitanda.llm.text_dedup import drop_near_duplicates, find_near_duplicate_clusters
from quitanda.session import settings
from tests.llm.support import (
    LARGE_CORPUS_CONF,
    generate_prose,
    reference_component_ids,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def edit_distance(first: np.ndarray, second: np.ndarray) -> int:
    offsets = row = np.arange(len(second) + 1)
    for item in first:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != item))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def kmers(text: str) -> np.ndarray:
    words = text.lower().split()
    return np.array(
        [hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1))]
    )


def are_near_duplicates(first: np.ndarray, second: np.ndarray) -> bool:
    if 5 * len({*first} & {*second}) < 4 * len({*first, *second}):
        return False
    return 5 * edit_distance(first, second) <= max(len(first), len(second))


def reference_duplicate_clusters(texts: list[str]) -> dict[int, int]:
    sequences = list(map(kmers, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if are_near_duplicates(sequences[a], sequences[b])
    ]
    return reference_component_ids(ids, edges)


def apply_random_edits(rng: random.Random, items: list, num_edits: int) -> list:
    items = list(items)
    for _ in range(num_edits):
        position = rng.randrange(len(items) + 1)
        items[position : position + rng.randrange(2)] = [
            rng.randrange(9)
        ] * rng.randrange(2)
    return items


def corpus() -> list[str]:
    """Build texts with near-duplicates, chained edits, shared passages, filler and reordering."""
    rng = random.Random(1)

    def make_variant(text: str, num_edits: int) -> str:
        return " ".join(map(str, apply_random_edits(rng, text.split(), num_edits)))

    original = generate_prose(rng, 160)
    passage = generate_prose(rng, 40)
    chain = [generate_prose(rng, 120)]
    for _ in range(7):
        chain.append(make_variant(chain[-1], 2))
    texts = [make_variant(original, rng.randrange(8)) for _ in range(30)] + chain
    texts += [
        f"{passage} {generate_prose(rng, num_words)}"
        for num_words in (2, 5, 9, 10, 30, 30, 60)
    ]
    first = generate_prose(rng, 60)
    second = generate_prose(rng, 60)
    texts += [
        f"{first} {second}",
        f"{second} {first}",
        original.upper().replace(" ", "\n "),
    ]
    texts += [
        "spam " * 100,
        "spam " * 90,
        "spam " * 40,
        "one two",
        "one three",
        "One  two",
    ]
    texts += [
        f"{generate_prose(rng, num_words)} {'of the ' * 150}"
        for num_words in (0, 20, 20)
    ]
    rng.shuffle(texts)
    return texts


def test_banded_alignment_matches_full_edit_distance():
    rng = random.Random(0)
    for _ in range(150):
        first = rng.choices(
            range(rng.choice((2, 50))), k=rng.choice((0, 1, 9, 130, 700))
        )
        shift = rng.choice((0, 0, 90))
        second = apply_random_edits(
            rng, first[shift:] + [7] * shift, rng.choice((0, 3, 60))
        )
        first, second = np.array(first), np.array(second)
        distance = edit_distance(first, second)
        assert is_within_edit_distance(
            first, second, distance
        ) and is_within_edit_distance(second, first, distance)
        assert not is_within_edit_distance(first, second, distance - 1)


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    rng = random.Random(0)
    minhash = OrderMinHash(hashes=400)
    first = generate_prose(rng, 500)
    second = generate_prose(rng, 500)
    texts = pa.array(
        [f"{first} {second}", f"{second} {first}", "ab " * 404, "ab " * 204]
    )
    sketches = minhash.sketch(texts).to_pylist()
    assert sketches == [
        minhash.sketch(texts[n : n + 1])[0].as_py() for n in range(len(texts))
    ]
    # Three sampled k-mers keep their relative order only if they all come from the same half.
    collision_rate = np.equal(sketches[0]["buckets"], sketches[1]["buckets"]).mean()
    assert collision_rate == pytest.approx(0.25, rel=0.3)
    # Repeated k-mers are indexed by occurrence, so content and filler are sampled proportionally.
    padded_sketch = minhash.sketch(pa.array([f"{first} {'ab ' * 500}"]))[0].as_py()
    collision_rate = np.equal(padded_sketch["buckets"], sketches[2]["buckets"]).mean()
    assert collision_rate == pytest.approx(0.5**3, rel=0.4)


@pytest.mark.parametrize(
    "block_size, changes",
    [(512, {}), (2, {**LARGE_CORPUS_CONF, EDGES_PER_TASK: "9999"})],
)
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, block_size, changes
):
    texts = corpus()
    expected = reference_duplicate_clusters(texts)
    with settings(spark, changes):
        actual = find_near_duplicate_clusters(
            table(spark, enumerate(texts)), block_size=block_size
        )
        assert_same_rows(
            collect_rows(actual),
            [(n, root, n == root, 1) for n, root in expected.items()],
        )
    assert 10 < len(set(expected.values())) < len(texts) - 20


def test_finds_duplicates_across_blocks(spark):
    rng = random.Random(2)
    minhash = OrderMinHash(hashes=1)
    texts = [generate_prose(rng, 2000) for _ in range(12)]
    texts += [f"{text} end" for text in texts]
    actual = find_near_duplicate_clusters(
        table(spark, enumerate(texts)), minhash, block_size=1
    )
    assert dict(collect_rows(actual.select("doc_id", "class_id"))) == {
        n: n % 12 for n in range(24)
    }


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = generate_prose(random.Random(0), 100_000)
    same_prefix_text = long_text[: len(long_text) // 2] + generate_prose(
        random.Random(1), 50_000
    )
    expected = [
        (1, None),
        (4, long_text),
        (6, same_prefix_text),
        (7, "twice"),
        (8, "a"),
        (None, "a"),
        (None, "a"),
    ]
    duplicates = [
        (2, ""),
        (3, " \n"),
        (5, f"{long_text} end"),
        (7, "twice"),
        (8, "b"),
        (9, "b"),
    ]
    docs = with_conflicting_columns(table(spark, duplicates + expected))
    actual = drop_near_duplicates(docs)
    assert actual.columns == docs.columns
    assert_same_rows(
        [row[:3] for row in collect_rows(actual)], [(*row, "extra") for row in expected]
    )


def test_empty_table_has_no_duplicates(spark):
    assert collect_rows(drop_near_duplicates(table(spark, []))) == []


@pytest.mark.parametrize("changes", [{}, {EDGES_PER_TASK: "5"}])
def test_component_roots_are_independent_of_edges_per_task(spark, changes):
    rng = random.Random(0)
    edges = [(rng.randrange(-50, 50), rng.randrange(-50, 50)) for _ in range(60)]
    with settings(spark, changes):
        actual = dict(
            collect_rows(find_component_roots(table(spark, edges, "a long, b long")))
        )
    assert actual == reference_component_ids(sum(edges, ()), edges)

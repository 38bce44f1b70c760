"""Test the quality ranker and its quantile threshold on held-out and edge-case documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from quitanda.llm import queries
from quitanda.llm.quality import QualityRanker, fit_pairwise
from quitanda.llm.quality_signals import compute_text_signals
from tests.llm.support import (
    make_edge_case_texts,
    make_edge_case_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows, sample_folder

LABEL_SCHEMA = "doc_id long, quality int"


def generate_noisy_prose(rng: random.Random, noise_rate: float) -> str:
    """Generate synthetic prose, corrupting each word with probability ``noise_rate``."""
    words = generate_prose(rng, 150).split()
    return " ".join(
        f"{word.upper()}###" if rng.random() < noise_rate else word for word in words
    )


@pytest.fixture(scope="module")
def ranker(spark) -> QualityRanker:
    """Return a ranker fitted on synthetic pairs in which the less noisy document is preferred."""
    rng = random.Random(0)
    docs = table(spark, [(n, generate_noisy_prose(rng, n / 100)) for n in range(100)])
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(900)] + [
        (1, None),
        (999, 1),
    ]
    preferences = table(spark, pairs, "winner long, loser long")
    return QualityRanker.from_preferences(
        with_conflicting_columns(docs), preferences, max_pairs=800
    )


def test_pairwise_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    features = rng.normal(size=(500, 3))
    first, second = rng.integers(500, size=(2, 20_000))
    first_wins = (
        rng.logistic(size=len(first)) < (features[first] - features[second]) @ weights
    )
    winners, losers = np.where(first_wins, [first, second], [second, first])
    assert fit_pairwise(features, winners, losers, 1.0) == pytest.approx(
        weights, abs=0.07
    )


def test_signals_are_finite_and_independent_of_batching():
    texts = pa.array(["", " ", "\n\n", *make_edge_case_texts(60)])
    batch_signals = compute_text_signals(texts)
    assert np.isfinite(batch_signals).all()
    assert (
        batch_signals
        == np.vstack([compute_text_signals(texts[n : n + 1]) for n in range(63)])
    ).all()


def test_unseen_documents_are_ranked_and_thresholded_by_quantile(spark, ranker):
    rng = random.Random(1)
    docs = table(spark, [(n, generate_noisy_prose(rng, n / 40)) for n in range(40)])
    predictions = ranker.classify(docs, reject_share=0.25).toPandas()
    assert predictions.score.rank().corr(predictions.doc_id) < -0.95
    assert list(predictions.sort_values("strength").predicted) == [0] * 10 + [1] * 30


def test_edge_cases_are_scored_untruncated_and_ties_get_same_label(spark, ranker):
    rng = random.Random(2)
    prefix = generate_prose(rng, 30_000)
    rows = [*make_edge_case_documents(prefix), (9, prefix + " JUNK###" * 100_000)]
    predictions = ranker.classify(
        with_conflicting_columns(table(spark, rows))
    ).collect()
    scores = {row.text: row.score for row in predictions}
    assert len(predictions) == len(rows) and scores[None] == scores[""]
    assert scores[rows[-1][1]] < scores[prefix]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions
    )
    tied_df = ranker.classify(table(spark, [(1, "same")] * 4), reject_share=0.5)
    assert collect_rows(tied_df.select("score", "predicted")) == [(0.5, 1)] * 4
    assert collect_rows(ranker.classify(table(spark, []))) == []


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 1), (1, None), (None, 0), (77, 0)]]
)
def test_accepts_all_documents_when_a_label_class_is_missing(spark, labels):
    docs = table(spark, make_edge_case_documents("long"))
    predictions = QualityRanker.from_labels(
        docs, table(spark, labels, LABEL_SCHEMA)
    ).classify(docs)
    assert set(collect_rows(predictions.select("score", "predicted"))) == {(0.5, 1)}


def test_held_out_sample_documents_are_classified_correctly(spark):
    folder = sample_folder("sf0.01")
    labels = queries.read_table(spark, folder, "labels")
    predictions = (
        queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    )
    acceptance_rates = dict(
        collect_rows(predictions.groupBy("quality").avg("predicted"))
    )
    assert acceptance_rates[0] < 0.05 and acceptance_rates[1] > 0.95

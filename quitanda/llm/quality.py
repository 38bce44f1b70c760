"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

Each document has a strength, an additive function of its ``quality_signals``. The probability that
one document is preferred to another is the logistic function of their strength difference, so the
weights are fitted by logistic loss on feature differences. Strengths are only defined up to an
additive constant, so the decision threshold is a quantile of the strengths across the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quitanda.llm.arrays import to_padded_matrix
from quitanda.llm.frames import text_or_empty
from quitanda.llm.quality_signals import SIGNALS, signal_lists, compute_text_signals
from quitanda.llm.tasks import sliced_udf, slice_by_size
from quitanda.sources.parquet import materialize

# Each signal is encoded as a piecewise linear function with knots at these quantiles.
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)
_NEWTON_STEPS = 50
_PAIRS_PER_BATCH = 8192
# Strengths are quantised, so their exact histogram has at most 2 * 256 * 256 + 1 rows.
_STEPS_PER_UNIT = 256
_MAX_STRENGTH = 256


@dataclass(frozen=True)
class QualityRanker:
    """A fitted ranking model. ``boundary`` is the strength that best separates winners from losers."""

    knots: np.ndarray
    weights: np.ndarray
    boundary: float = -np.inf

    @classmethod
    def from_preferences(
        cls,
        docs_df: DataFrame,
        preferences_df: DataFrame,
        max_pairs: int = 20_000,
        l2_penalty: float = 1.0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityRanker:
        """Fit on up to ``max_pairs`` (``winner``, ``loser``) pairs sampled from ``preferences_df``.

        Pairs with a null or unknown id are ignored, and duplicate pairs each count. If there are no
        valid pairs, all strengths are 0. ``l2_penalty`` is the L2 regularisation coefficient.
        """
        pairs = _deterministic_sample(
            preferences_df.select("winner", "loser").dropna(), max_pairs
        ).toArrow()
        pairs = np.stack([pairs["winner"].to_numpy(), pairs["loser"].to_numpy()])
        return cls._fit(docs_df, pairs, l2_penalty, id_column, text_column)

    @classmethod
    def from_labels(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        label_column: str = "quality",
        max_labelled: int = 20_000,
        pairs_per_doc: int = 4,
        l2_penalty: float = 1.0,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityRanker:
        """Fit on pairs in which a document labelled 1 is preferred to one labelled 0.

        Samples at most ``max_labelled`` documents, half per class, and pairs each with the opposite
        class at least ``pairs_per_doc`` times. Other labels (including null), duplicate rows and
        unknown ids are ignored. If either class is missing, all strengths are 0.
        """
        labelled_df = labels_df.select(
            id_column, F.col(label_column).cast("int").alias("_label")
        ).distinct()
        labelled_df = labelled_df.join(docs_df.select(id_column), id_column, "semi")
        sample_dfs = [
            _deterministic_sample(
                labelled_df.where(F.col("_label") == label), max_labelled // 2
            )
            for label in (1, 0)
        ]
        sample = sample_dfs[0].union(sample_dfs[1]).toArrow().sort_by(id_column)
        ids_by_class = [
            sample[id_column].to_numpy()[sample["_label"].to_numpy() == label]
            for label in (1, 0)
        ]

        pairs_per_round = max(map(len, ids_by_class)) * all(map(len, ids_by_class))
        rng = np.random.default_rng(0)
        pairings = [
            [np.resize(rng.permutation(ids), pairs_per_round) for ids in ids_by_class]
            for _ in range(pairs_per_doc)
        ]
        return cls._fit(
            docs_df,
            np.concatenate(pairings, axis=1),
            l2_penalty,
            id_column,
            text_column,
        )

    @classmethod
    def _fit(
        cls,
        docs_df: DataFrame,
        pairs: np.ndarray,
        l2_penalty: float,
        id_column: str,
        text_column: str,
    ) -> QualityRanker:
        ids, signals = _collect_signals(
            docs_df, np.unique(pairs), id_column, text_column
        )
        winners, losers = np.searchsorted(
            ids, pairs[:, np.isin(pairs, ids).all(axis=0)]
        )
        if not len(winners):
            return cls(np.zeros((2, len(SIGNALS))), np.zeros(len(SIGNALS)))
        knots = np.quantile(signals, _KNOT_QUANTILES, axis=0)
        weights = fit_pairwise(
            _piecewise_linear_features(signals, knots), winners, losers, l2_penalty
        )
        strengths = cls(knots, weights).strengths(signals)
        winner_strengths = strengths[np.unique(winners)]
        loser_strengths = strengths[np.unique(losers)]
        return cls(
            knots, weights, _find_best_threshold(winner_strengths, loser_strengths)
        )

    def strengths(self, signals: np.ndarray) -> np.ndarray:
        """Compute the quantised strength for each row of signals."""
        steps = np.rint(
            _piecewise_linear_features(signals, self.knots)
            @ self.weights
            * _STEPS_PER_UNIT
        )
        return np.clip(steps / _STEPS_PER_UNIT, -_MAX_STRENGTH, _MAX_STRENGTH)

    def classify(
        self,
        docs_df: DataFrame,
        reject_share: float | None = None,
        text_column: str = "text",
        keep_text: bool = True,
    ) -> DataFrame:
        """Add ``strength``, ``score`` and ``predicted`` (1 if the score is at least 0.5) columns.

        The threshold is the ``reject_share`` quantile of all strengths, defaulting to the fraction
        that best fits the training pairs. ``score`` is the probability of being preferred to a
        document at the threshold. Documents tied at the threshold are all accepted.

        Texts are scored in full, and null text is treated as empty. Duplicate rows each count,
        empty input returns no rows, and existing columns with these three names are overwritten.
        """

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(self.strengths(compute_text_signals(texts)))

        strength = sliced_udf(docs_df.sparkSession, compute_strengths, "double")(
            text_or_empty(text_column)
        )
        scored_df = docs_df.withColumn("strength", strength)
        scored_df = materialize(
            scored_df if keep_text else scored_df.drop(text_column), "strengths"
        )
        histogram = scored_df.groupBy("strength").count().toArrow().sort_by("strength")
        values = histogram["strength"].to_numpy()
        counts = histogram["count"].to_numpy()
        if reject_share is None:
            reject_share = counts[values < self.boundary].sum() / max(counts.sum(), 1)

        score = 1 / (
            1
            + F.exp(
                _quantile_threshold(values, counts, reject_share) - F.col("strength")
            )
        )
        return scored_df.withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )


def fit_pairwise(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised pairwise logistic loss using Newton's method."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        strengths = features @ weights
        return strengths[winners] - strengths[losers]

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -compute_margins(weights)).sum()
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        error_probs = np.exp(-np.logaddexp(0, compute_margins(weights)))
        gradient = l2_penalty * weights
        hessian = l2_penalty * np.eye(len(weights))
        for batch in slice_by_size(np.ones(len(winners), np.int64), _PAIRS_PER_BATCH):
            differences = features[winners[batch]] - features[losers[batch]]
            gradient -= error_probs[batch] @ differences
            differences *= np.sqrt(error_probs[batch] * (1 - error_probs[batch]))[
                :, None
            ]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return weights


def _deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically, regardless of partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(max_rows)


def _collect_signals(
    docs_df: DataFrame, ids: np.ndarray, id_column: str, text_column: str
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sampled ids that exist in ``docs_df``, in ascending order, and their signals."""
    spark = docs_df.sparkSession
    ids_df = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))
    texts_df = docs_df.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    signals = sliced_udf(spark, signal_lists, "array<double>")("text").alias("signals")
    signals_df = texts_df.join(F.broadcast(ids_df), "id", "semi").select("id", signals)
    table = (
        signals_df.groupBy("id")
        .agg(F.min("signals").alias("signals"))
        .toArrow()
        .sort_by("id")
    )
    return table["id"].to_numpy(), to_padded_matrix(table["signals"], len(SIGNALS))


def _piecewise_linear_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each signal as its relative position in each knot interval, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    ramps = (signals[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return np.clip(ramps, 0, 1).reshape(len(signals), -1)


def _find_best_threshold(positives: np.ndarray, negatives: np.ndarray) -> float:
    """Return the midpoint of the widest gap among those that misclassify the fewest documents."""
    values = np.unique(np.concatenate([positives, negatives]))
    if len(values) == 1:
        return -np.inf
    errors = np.searchsorted(np.sort(positives), values[1:]) - np.searchsorted(
        np.sort(negatives), values[1:]
    )
    best_index = np.lexsort((-np.diff(values), errors))[0]
    return float(values[best_index : best_index + 2].mean())


def _quantile_threshold(
    values: np.ndarray, counts: np.ndarray, reject_share: float
) -> float:
    """Return the midpoint of the strengths on either side of the ``reject_share`` quantile."""
    if not 0 <= reject_share <= 1:
        raise ValueError(
            f"The share to reject must lie between 0 and 1, unlike {reject_share}"
        )
    if not len(values):
        return 0.0
    cutoff_index = np.searchsorted(
        np.cumsum(counts), round(reject_share * counts.sum()), side="right"
    )
    padded_values = np.concatenate([values[:1], values, values[-1:] + 1])
    return float(padded_values[cutoff_index : cutoff_index + 2].mean())

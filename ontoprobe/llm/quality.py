"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel. Each partition accumulates
its own normal equations, so all labelled rows are used and only fixed-size matrices leave the executors.
Isotonic regression then maps ridge scores to probabilities. A Gaussian kernel decays far from the training data,
but cosine features are periodic, so outside the training range a Gaussian of the distance scales the probability
towards 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, stddev_pop

from ontoprobe.llm.batches import map_texts, materialize_from_texts
from ontoprobe.llm.corpus import DOCUMENT_KEY, select_keyed_texts, exclude_documents
from ontoprobe.llm.text_statistics import STATISTIC_NAMES, text_statistics
from ontoprobe.operators.scratch import materialize

# Keep a statistic with near-zero variance in the training data from making every other text an outlier.
_LEAST_SPREAD, _MAX_DEVIATIONS = 0.05, 4.0
# Width, in standard deviations, of the Gaussian decay applied to scores outside the training range.
EXTRAPOLATION_DECAY = 2.0
# Calibration uses all examples, with their ridge scores quantised to this many steps between labels 0 and 1.
_SCORE_STEPS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections of the standardised statistics, followed by a constant intercept feature."""

    mean: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def standardised(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            np.column_stack([batch[name].to_numpy() for name in STATISTIC_NAMES])
            - self.mean
        ) / self.spread

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        z_scores = np.clip(self.standardised(batch), -_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(batch))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and a non-decreasing calibration curve defined by ``knots`` and ``probabilities``.

    Scores decay towards 0 when the standardised statistics fall outside ``lowest`` to ``highest``.
    """

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray
    lowest: np.ndarray | float = -np.inf
    highest: np.ndarray | float = np.inf

    def score(self, statistics_df: DataFrame) -> DataFrame:
        """Score the output of ``compute_document_statistics``.

        Returns ``doc_id``, ``text_key`` and ``score``, the probability of label 1.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                score = np.interp(
                    self.features(batch) @ self.weights, self.knots, self.probabilities
                )
                z_scores = self.features.standardised(batch)
                distance = np.linalg.norm(
                    z_scores - z_scores.clip(self.lowest, self.highest), axis=1
                )
                score *= np.exp(-((distance / EXTRAPOLATION_DECAY) ** 2) / 2)
                yield batch.select(DOCUMENT_KEY).append_column(
                    "score", pa.array(score.round(9))
                )

        return statistics_df.mapInArrow(
            score_batches, "doc_id BIGINT, text_key BIGINT, score DOUBLE"
        )


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the documents in ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every input row.

    A score depends only on the full text, so identical texts score the same. Null text is treated as empty, and
    duplicate rows are each scored. Null labels and null ids are excluded from training, and multiple labels for
    one id are averaged. Outliers, typically including empty or blank text or a single huge word, score near 0.
    If there are no negative examples, however, every score is 1.
    """
    statistics_df = materialize_from_texts(compute_document_statistics(documents))
    targets_df = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    return fit_quality_model(
        materialize(statistics_df.join(targets_df, "doc_id").drop(*DOCUMENT_KEY))
    ).score(statistics_df)


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, threshold: float
) -> DataFrame:
    """Return rows scoring at least ``threshold``, with all columns. Duplicate rows are kept or dropped together."""
    rejected_df = score_quality(documents, labels).filter(col("score") < threshold)
    return exclude_documents(documents, materialize(rejected_df.select(*DOCUMENT_KEY)))


def compute_document_statistics(documents: DataFrame) -> DataFrame:
    return map_texts(
        select_keyed_texts(documents),
        text_statistics,
        ", ".join(f"{name} DOUBLE" for name in STATISTIC_NAMES),
    )


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to rows of statistics with a ``label``. The kernel ``bandwidth`` is in standard deviations."""
    aggregates = (
        array(*map(agg_fn, STATISTIC_NAMES))
        for agg_fn in (avg, stddev_pop, F.min, F.max)
    )
    min_label, mean, stddev, min_values, max_values = examples.select(
        F.min("label"), *aggregates
    ).first()
    rng = np.random.default_rng(seed)
    features = FourierFeatures(
        np.nan_to_num(np.array(mean, float)),
        np.fmax(np.array(stddev, float), _LEAST_SPREAD),
        rng.normal(scale=1 / bandwidth, size=(len(STATISTIC_NAMES), n_features)),
        rng.uniform(0, 2 * np.pi, n_features),
    )
    if min_label in (None, 1):
        return QualityModel(features, np.zeros(n_features + 1), np.zeros(1), np.ones(1))
    gram, moments = _normal_equations(examples, features)
    # Avoid np.linalg.inv: OpenBLAS's threaded LU can hang in a process that has forked to start the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    gram_inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = gram_inverse @ moments
    calibration_curve = fit_isotonic_curve(
        _leave_one_out_score_counts(examples, features, weights, gram_inverse)
    )
    min_z, max_z = (
        np.array([min_values, max_values]) - features.mean
    ) / features.spread
    return QualityModel(
        features,
        weights,
        *calibration_curve,
        min_z.clip(max=-_MAX_DEVIATIONS),
        max_z.clip(_MAX_DEVIATIONS),
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    n_weights = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_weights, n_weights + 1))
        for batch in batches:
            design_matrix = features(batch)
            sums += design_matrix.T @ np.column_stack(
                [design_matrix, batch["label"].to_numpy()]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums_df = examples.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    totals_df = partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value"))
    sums = np.reshape(
        totals_df.selectExpr(
            "sort_array(collect_list(struct(cell, value))).value"
        ).first()[0],
        (n_weights, -1),
    )
    return sums[:, :-1], sums[:, -1]


def _leave_one_out_score_counts(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list:
    """Return (ridge score, example count, label sum) rows in ascending score order.

    Each example gets its leave-one-out score, which has a closed form in ridge regression. Calibration therefore
    uses out-of-sample scores without needing a holdout set.
    """

    def compute_leave_one_out_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design_matrix = features(batch)
            label = batch["label"].to_numpy()
            leverage = np.einsum(
                "ij,ij->i", design_matrix @ gram_inverse, design_matrix
            )
            score = np.clip(
                (design_matrix @ weights - leverage * label) / (1 - leverage), -1, 2
            )
            yield pa.record_batch(
                {"score": np.round(score * _SCORE_STEPS) / _SCORE_STEPS, "label": label}
            )

    scores_df = examples.mapInArrow(
        compute_leave_one_out_scores, "score DOUBLE, label DOUBLE"
    )
    return sorted(scores_df.groupBy("score").agg(count("*"), F.sum("label")).collect())


def fit_isotonic_curve(
    score_counts: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores and their non-decreasing mean labels, using the pool adjacent violators algorithm."""
    pools: list[np.ndarray] = []
    for _, n_examples, label_sum in score_counts:
        pool = np.array([1, n_examples, label_sum], float)
        while pools and pools[-1][2] / pools[-1][1] >= pool[2] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    n_scores, n_examples, label_sum = np.array(pools).T
    return np.array([score for score, _, _ in score_counts]), np.repeat(
        label_sum / n_examples, n_scores.astype(int)
    )

"""Document quality classifier using regularised quadratic discriminant analysis (QDA) on text features."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planloom.llm.batches import iter_text_slices, to_utf8_bytes
from planloom.llm.bloom import broadcast_bloom_filter, might_contain
from planloom.llm.documents import has_word
from planloom.session import register_module_by_value
from planloom.storage.scratch import Scratch

register_module_by_value(__name__)

# Each feature is a ratio, smoothed with a (prior mean, pseudocount) pair. The mean is the typical value in prose,
# and the pseudocount keeps short texts from producing extreme values.
PRIORS = {
    "symbols per byte": (0.0, 100),
    "capitals per byte": (0.02, 100),
    "words per byte": (0.2, 100),
    "stops per byte": (0.03, 100),
    "words without letters": (0.0, 20),
    "words of up to three bytes": (0.35, 20),
    "words equal to the one before": (0.0, 20),
    "repeated word triples": (0.0, 20),
}

_SYMBOLS = b"!#$%&*<=>@\\^_`{|}~"
_NOT_LETTERS = (string.punctuation + string.digits).encode()
_CAPITALS = string.ascii_uppercase.encode()
_NUM_FOLDS = 5


class Regularisation(NamedTuple):
    """Shrinks a class covariance towards the pooled one (``pooling``), then a scaled identity (``shrinkage``)."""

    pooling: float
    shrinkage: float


# Full pooling is excluded because it would make the discriminant linear.
REGULARISATION_GRID = tuple(
    Regularisation(p, s) for p in (0.0, 0.25, 0.5, 0.75) for s in (0.01, 0.03, 0.1, 0.3)
)


def _count_ratio_terms(text: bytes) -> list[tuple[int, int]]:
    """Return the numerator and denominator of each ratio in ``PRIORS``."""
    words = text.split()
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int32)
    n_bytes = lengths.sum()
    n_trigrams = max(n_words - 2, 0)
    trigrams = set(zip(words, islice(words, 1, None), islice(words, 2, None)))
    return [
        (len(text) - len(text.translate(None, _SYMBOLS)), n_bytes),
        (len(text) - len(text.translate(None, _CAPITALS)), n_bytes),
        (n_words, n_bytes),
        (len(text) - len(text.translate(None, b".,;:?")), n_bytes),
        (n_words - len(text.translate(None, _NOT_LETTERS).split()), n_words),
        (np.count_nonzero(lengths <= 3), n_words),
        (sum(map(eq, words, islice(words, 1, None))), n_words),
        (n_trigrams - len(trigrams), n_trigrams),
    ]


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of smoothed ratios per text, with an arcsine square root transform to stabilise variance."""
    counts = np.array(
        [
            _count_ratio_terms(text)
            for chunk in iter_text_slices(texts)
            for text in to_utf8_bytes(texts[chunk])
        ],
        np.float64,
    )
    numerators, denominators = counts.reshape(-1, len(PRIORS), 2).transpose(2, 0, 1)
    prior_means, pseudocounts = np.array(list(PRIORS.values())).T
    return np.arcsin(
        np.sqrt(
            (numerators + prior_means * pseudocounts) / (denominators + pseudocounts)
        )
    )


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian. ``whitener`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(np.diag(cholesky)).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: ``log_weight`` minus half the squared Mahalanobis distance."""
        return self.log_weight - 0.5 * np.square(
            np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    regularisation: Regularisation

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, regularisation: Regularisation
    ) -> "QualityModel":
        """Fit a model from moments. ``moments[label]`` is the class's sum of outer products of ``[1, *features]``."""
        counts = moments[:, 0, 0]
        sums = moments[:, 0, 1:]
        products = moments[:, 1:, 1:]
        priors = (counts + 1) / (counts.sum() + 2)
        identity = np.eye(sums.shape[1])
        if not counts.all():
            return cls(
                *(
                    Gaussian.of(np.zeros(len(identity)), identity, prior)
                    for prior in priors
                ),
                regularisation,
            )
        pooling, shrinkage = regularisation
        means = sums / counts[:, None]
        scatters = products - sums[:, :, None] * means[:, None, :]
        gaussians = []
        for mean, scatter, count, prior in zip(means, scatters, counts, priors):
            blended_cov = (1 - pooling) * scatter / count + pooling * scatters.sum(
                axis=0
            ) / counts.sum()
            spherical_cov = identity * np.trace(blended_cov) / len(blended_cov)
            gaussians.append(
                Gaussian.of(
                    mean,
                    (1 - shrinkage) * blended_cov
                    + shrinkage * spherical_cov
                    + 1e-9 * identity,
                    prior,
                )
            )
        return cls(*gaussians, regularisation)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each feature vector."""
        return 0.5 + 0.5 * np.tanh(
            0.5 * (self.good.log_density(features) - self.poor.log_density(features))
        )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``fold, quality, point`` rows. Folds are assigned by text hash so duplicates can't leak across them.

    Only a small fraction of a large corpus is labelled. A Bloom filter on the labelled ids discards most other rows
    before feature extraction and the shuffle, and the join drops the false positives.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    id_hash = F.xxhash64(doc_id).alias("hash")
    fold = F.pmod(F.hash("text"), F.lit(_NUM_FOLDS)).alias("fold")
    valid_labels = labels.filter("quality IN (0, 1)").select(
        doc_id, F.col("quality").cast("int")
    )
    bloom_filter = broadcast_bloom_filter(
        valid_labels.select(id_hash), valid_labels.count()
    )

    def extract_labelled_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(
                might_contain(bloom_filter.value, batch["hash"].to_numpy())
            )
            features = pa.ListArray.from_arrays(
                np.arange(len(rows) + 1) * len(PRIORS),
                extract_features(rows["text"]).ravel(),
            )
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "fold": rows["fold"], "point": features}
            )

    non_blank_docs = docs.filter(has_word(F.col("text"))).select(
        doc_id, id_hash, fold, "text"
    )
    doc_features = non_blank_docs.mapInArrow(
        extract_labelled_features, "doc_id bigint, fold int, point array<double>"
    )
    return doc_features.join(valid_labels.distinct(), "doc_id").drop("doc_id")


def _compute_fold_moments(examples: DataFrame) -> np.ndarray:
    """Compute each fold's moments in the format expected by ``QualityModel.from_moments``."""
    moments = np.zeros((_NUM_FOLDS, 2, len(PRIORS) + 1, len(PRIORS) + 1))
    rows, columns = np.triu_indices(len(PRIORS) + 1)
    sum_exprs = ", ".join(
        f"sum(point[{row}] * point[{column}])" for row, column in zip(rows, columns)
    )
    grouped = examples.withColumn("point", F.array_prepend("point", 1.0)).groupBy(
        "fold", "quality"
    )
    for fold, label, sums in grouped.agg(F.expr(f"array({sum_exprs})")).collect():
        moments[fold, label, rows, columns] = moments[fold, label, columns, rows] = sums
    return moments


def _select_regularisation(
    examples: DataFrame, moments: np.ndarray, candidates: Sequence[Regularisation]
) -> Regularisation:
    """Return the candidate with the fewest cross-validation errors. Ties go to the strongest regularisation."""
    train_moments_by_fold = [
        np.delete(moments, fold, axis=0).sum(axis=0) for fold in range(_NUM_FOLDS)
    ]
    models = [
        [
            QualityModel.from_moments(train_moments, candidate)
            for candidate in candidates
        ]
        for train_moments in train_moments_by_fold
    ]

    def count_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = np.zeros(len(candidates), np.int64)
        for batch in batches:
            for fold, fold_models in enumerate(models):
                rows = batch.filter(batch["fold"].to_numpy() == fold)
                features, labels = (
                    rows["point"].flatten().to_numpy().reshape(-1, len(PRIORS)),
                    rows["quality"].to_numpy(),
                )
                errors += [
                    np.count_nonzero((model.scores(features) >= 0.5) != labels)
                    for model in fold_models
                ]
        yield pa.record_batch({"candidate": np.arange(len(errors)), "errors": errors})

    partition_errors = examples.mapInArrow(
        count_errors, "candidate bigint, errors bigint"
    )
    total_errors = {
        candidates[index]: total
        for index, total in partition_errors.groupBy("candidate")
        .sum("errors")
        .collect()
    }
    return min(
        sorted(candidates, reverse=True),
        key=lambda candidate: total_errors.get(candidate, 0),
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    candidates: Sequence[Regularisation] = REGULARISATION_GRID,
) -> QualityModel:
    """Fit on all rows whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``. Spark aggregates the class moments.

    The regularisation is selected from ``candidates`` by five-fold cross-validation on the same rows. The texts are
    read only once, since every model can be fitted from sums of the per-fold moments.

    Null ids, blank texts and other label values are ignored. Duplicate labels count once, and conflicting labels count
    for both classes. If a class has no examples, the score is the smoothed prior of label 1 (0.5 if neither has any).
    """
    with Scratch(docs.sparkSession, "quality-examples") as scratch:
        examples = scratch.save(_build_training_examples(docs, labels))
        moments = _compute_fold_moments(examples)
        return QualityModel.from_moments(
            moments.sum(axis=0), _select_regularisation(examples, moments, candidates)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (probability of label 1 given only the text) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Null or blank text scores 0.
    """

    @F.arrow_udf("double")
    def quality_score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(extract_features(texts)))

    # Round off floating-point differences caused by the order in which the moments were summed.
    scored = docs.withColumn(
        "score",
        F.when(
            has_word(F.col("text")), F.round(quality_score_udf("text"), 9)
        ).otherwise(0.0),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

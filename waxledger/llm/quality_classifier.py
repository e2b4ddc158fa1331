"""Text quality classifier: a linear SVM over binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

The features follow Wang and Manning, "Baselines and Bigrams" (2012). The solver follows Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waxledger.llm.ngrams import NgramFeatures
from waxledger.llm.sampling import sample_by_label
from waxledger.llm.texts import map_texts, slice_by_bytes

FEATURES = NgramFeatures(byte_widths=(3,), word_widths=(1,), shape_widths=(1, 2, 3))
# Scores are a sigmoid of the margin, scaled so that margins of -1 and +1 score about 0.05 and 0.95.
_SIGMOID_SCALE = 3.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each class's seeded sample is capped at `max_rows` texts and `max_bytes` bytes."""

    features: NgramFeatures = FEATURES
    max_rows: int = 10_000
    max_bytes: int = 10 << 20
    cost: float = 10.0
    smoothing: float = 1.0
    tolerance: float = 0.01
    max_epochs: int = 200
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Linear model whose feature vector is the L2-normalized `ratios` of a text's distinct hash buckets."""

    features: NgramFeatures
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        indicators = self.features.indicators(texts)
        values = self.ratios.take(indicators.values)
        norms = np.sqrt(indicators.sums(values * values, np.float64))
        dot_products = indicators.sums(
            values * self.weights.take(indicators.values), np.float64
        )
        return dot_products / np.where(norms > 0, norms, 1) + self.bias


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train a classifier on the documents whose `doc_id` has a `label` of 1 (good) or 0 (bad) in `labels`.

    Other labels and null ids are ignored, and texts are deduplicated within each label. If only one class is
    present, the model always predicts it. With no training data, every text scores 0.5 and passes.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    sample = sample_by_label(
        docs, valid_labels, config.max_rows, config.max_bytes, config.seed
    )
    return fit_sample(sample, config)


def fit_sample(
    sample: dict[int, tuple[pa.Array, int]], config: TrainingConfig
) -> QualityClassifier:
    """Train on a stratified sample, weighting each class's cost to match its share of the population."""
    features = config.features
    population_size = sum(count for _, count in sample.values())
    sample_size = sum(len(texts) for texts, _ in sample.values())
    rows, signs, costs = [], [], []
    for label, (texts, count) in sorted(sample.items()):
        rows += [
            row
            for chunk in slice_by_bytes(texts)
            for row in features.indicators(texts[chunk]).parts()
        ]
        signs += [1 if label else -1] * len(texts)
        costs += [
            config.cost * count * sample_size / population_size / max(len(texts), 1)
        ] * len(texts)
    ratios = log_count_ratios(rows, signs, features.size, config.smoothing)
    return QualityClassifier(
        features, ratios, *_dual_coordinate_descent(rows, signs, costs, ratios, config)
    )


def log_count_ratios(
    rows: list[np.ndarray], signs: list[int], n_buckets: int, smoothing: float
) -> np.ndarray:
    """Return the log ratio of positive to negative document frequency for each bucket.

    Counts are rescaled to the size of the minority class before smoothing, so unseen buckets get a log ratio of 0.
    """
    counts = {1: np.zeros(n_buckets), -1: np.zeros(n_buckets)}
    for row, sign in zip(rows, signs):
        counts[sign][row] += 1
    minority_size = min(signs.count(sign) for sign in counts)
    positive, negative = (
        freq * minority_size / max(signs.count(sign), 1) + smoothing
        for sign, freq in counts.items()
    )
    return np.log(positive / negative)


def _dual_coordinate_descent(
    rows: list[np.ndarray],
    signs: list[int],
    costs: list[float],
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize L2-regularized hinge loss. The bias is fit as a constant feature."""
    weights = np.zeros(len(ratios))
    bias = 0.0
    alphas = [0.0] * len(rows)
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    rng = np.random.default_rng(config.seed)
    active_indices = all_indices = list(range(len(rows)))
    for _ in range(config.max_epochs):
        max_violation, support_indices = 0.0, []
        for index in rng.permutation(active_indices).tolist():
            row, sign, norm, alpha = (
                rows[index],
                signs[index],
                norms[index],
                alphas[index],
            )
            values = ratios.take(row) / (norm or 1)
            gradient = sign * (float(weights.take(row) @ values) + bias) - 1
            alphas[index] = min(
                max(alpha - gradient / (2 if norm else 1), 0.0), costs[index]
            )
            if step := sign * (alphas[index] - alpha):
                weights[row] += step * values
                bias += step
                max_violation = max(max_violation, abs(gradient))
            if alphas[index]:
                support_indices.append(index)
        if max_violation < config.tolerance and active_indices is all_indices:
            break
        # Shrinking: iterate over only the support vectors until they converge, then verify with a full pass.
        active_indices = (
            all_indices if max_violation < config.tolerance else support_indices
        )
    return weights, bias


def score_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if the score is at least 0.5) for each row of `docs`.

    The score depends only on the full text. Null and empty texts are scored from the bias alone. Duplicate rows and
    null ids are scored like any other row. No shuffle is required.
    """
    scored = docs.select("doc_id", _score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` whose `score_quality` score is at least `min_score`."""
    return docs.filter(_score(docs, model) >= min_score)


def _score(docs: DataFrame, model: QualityClassifier) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    margin = map_texts(
        lambda texts: pa.array(broadcast_model.value.margins(texts)), "text", "double"
    )
    return 1 / (1 + F.exp(-_SIGMOID_SCALE * margin))

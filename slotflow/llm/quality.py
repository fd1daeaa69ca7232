"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Each partition sums its own normal equations, so fitting shuffles only matrices. The
calibration is fitted on leave-one-out scores, which ridge regression gives in closed form.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, posexplode, stddev_pop

from slotflow.llm import folds
from slotflow.llm.ragged import RaggedArray
from slotflow.llm.texts import TokenizedTexts, as_bytes, map_texts
from slotflow.sources.scratch import materialize

THRESHOLD = 0.3

# Character classes. The fraction of a text's bytes in each class is one statistic.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,;:?",
    "exclamations": "!",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "short_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_lines",
    "log_words",
    "log_word_length",
    "log_words_per_line",
)

# Repetition is measured within windows of this many words, since any long text repeats words.
_WINDOW_WORDS = 128

# Calibration bins ridge scores by clipping to this range and rounding to this many decimals.
_SCORE_RANGE, _SCORE_DECIMALS = (-1.0, 2.0), 3

# Standard deviation floor, so a statistic that is near-constant in training does not turn every
# other text into an outlier.
_MIN_SPREAD = 0.1


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute `STATISTICS` for each text. Fractions are square-rooted to stabilize their variance."""
    text_bytes = RaggedArray.from_binary(texts, np.uint8)
    words = TokenizedTexts.of(texts)
    n_words = words.by_text.lengths
    word_ids = words.by_text.values

    def average_per_word(values: RaggedArray) -> np.ndarray:
        return values.reduce(np.add, np.int64) / np.maximum(n_words, 1)

    class_ids = np.full(256, len(_BYTE_CLASSES))
    for class_id, characters in enumerate(_BYTE_CLASSES.values()):
        class_ids[list(characters.encode())] = class_id
    class_counts = [
        np.bincount(class_ids[text_bytes[i]], minlength=class_ids.max() + 1)
        for i in range(len(texts))
    ]
    lines_by_text = [text.splitlines() or [text] for text in as_bytes(texts)]
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    trimmed_words = pc.ascii_trim(words.vocabulary, string.punctuation + string.digits)
    word_positions = np.arange(len(word_ids)) - np.repeat(
        words.by_text.offsets[:-1], n_words
    )
    window_offsets = np.append(
        np.flatnonzero(word_positions % _WINDOW_WORDS == 0), len(word_ids)
    )
    distinct, counts = RaggedArray(word_ids, window_offsets).tally()
    text_window_offsets = np.searchsorted(window_offsets, words.by_text.offsets)
    repeats_previous = word_ids == np.roll(word_ids, 1)
    repeats_previous[words.by_text.offsets[:-1][n_words > 0]] = False
    fractions = [
        *np.array(class_counts).T[:-1] / np.maximum(text_bytes.lengths, 1),
        average_per_word(words.spread(word_lengths <= 3)),
        average_per_word(words.spread(pc.binary_length(trimmed_words).to_numpy() == 0)),
        average_per_word(RaggedArray(distinct.lengths, text_window_offsets)),
        average_per_word(
            RaggedArray(
                distinct.holding(counts - 1).reduce(np.maximum), text_window_offsets
            )
        ),
        average_per_word(words.by_text.holding(repeats_previous)),
        [1 - len(set(lines)) / len(lines) for lines in lines_by_text],
    ]
    sizes = [
        n_words,
        average_per_word(words.spread(word_lengths)),
        n_words / list(map(len, lines_by_text)),
    ]
    return np.vstack([np.sqrt(fractions), np.log1p(sizes)]).T


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel on the statistics."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-sum(((x - y) / bandwidths) ** 2) / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


def fit_isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``totals / counts`` using pool adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] * pool[1] > pool[0] * pools[-1][1]:
            pool = pool + pools.pop()
        pools.append(pool)
    totals, counts, sizes = np.array(pools).T
    return np.repeat(totals / counts, sizes.astype(int))


@dataclass(frozen=True)
class QualityModel:
    """Ridge `coefficients` on `features`, with calibrated P(label = 1) `chances` at `ridge_scores`.

    Kernel models extrapolate poorly, so statistics are clipped to their training range, `limits`.
    """

    limits: np.ndarray
    features: FourierFeatures
    coefficients: np.ndarray
    ridge_scores: np.ndarray
    chances: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is high quality, or 0 if it is null or has no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            stats = compute_text_statistics(texts)
            ridge_scores = (
                0.5 + self.features(stats.clip(*self.limits)) @ self.coefficients
            )
            has_words = stats[:, STATISTICS.index("log_words")] > 0
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.chances) * has_words
            )

        return map_texts(text, score_batch, "double")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least `threshold`, unchanged. Drops empty texts; does not deduplicate."""
    return docs.filter(model.score("text") >= threshold)


def _statistics_column(text: str) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array(list(compute_text_statistics(texts)), pa.list_(pa.float64()))

    return map_texts(text, compute, "array<double>")


def _build_design_matrix(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's feature matrix and its labels, centered to -0.5 and 0.5."""
    stats = batch["point"].flatten().to_numpy().reshape(-1, len(STATISTICS))
    return features(stats), batch["label"].to_numpy() - 0.5


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the augmented matrix ``[Z^T Z | Z^T y]``, summed within and then across partitions."""
    n_features = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        designs = (_build_design_matrix(batch, features) for batch in batches)
        cells = np.ravel(sum((z.T @ np.column_stack([z, y]) for z, y in designs), 0.0))
        yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    cells = np.zeros(n_features * (n_features + 1))
    cells[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return cells.reshape(n_features, n_features + 1)


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    coefficients: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z, y = _build_design_matrix(batch, features)
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            scores = 0.5 + (z @ coefficients - leverage * y) / (1 - leverage)
            binned_scores = scores.clip(*_SCORE_RANGE).round(_SCORE_DECIMALS)
            yield pa.record_batch({"score": binned_scores, "label": batch["label"]})

    scored = examples.mapInArrow(score_leave_one_out, "score double, label int")
    bins = sorted(scored.groupBy("score").agg(F.sum("label"), count("*")).collect())
    scores, positives, counts = np.array(bins or [(0.5, 1, 2)], float).T
    return scores, fit_isotonic(positives, counts)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    n_features: int = 256,
    ridge: float = 0.1,
    max_examples: int = 100_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a sample of at most `max_examples` documents labeled 0 or 1 in `labels`.

    Features come from the text only. Null labels and ids are ignored, and duplicate documents are
    counted each time. With a single class the model predicts that class, and with no examples, 0.5.
    """
    examples = folds.join_texts(
        folds.draw(folds.clean_labels(labels, label_column), max_examples), docs
    )
    examples = examples.select("label", _statistics_column("text").alias("point"))
    examples = materialize(examples.hint("rebalance"))

    by_statistic = examples.select(posexplode("point")).groupBy("pos")
    summary = np.zeros((3, len(STATISTICS)))
    for pos, *aggregates in by_statistic.agg(
        stddev_pop("col"), F.min("col"), F.max("col")
    ).collect():
        summary[:, pos] = aggregates
    stddevs = np.maximum(summary[0], _MIN_SPREAD)
    limits = summary[1:]
    features = FourierFeatures.draw(
        stddevs * np.sqrt(2 * len(STATISTICS)), n_features, seed
    )

    equations = _build_normal_equations(examples, features)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that forked a JVM.
    inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(n_features), hermitian=True
    )
    coefficients = inverse @ equations[:, -1]
    calibration = _calibrate(examples, features, inverse, coefficients)
    return QualityModel(limits, features, coefficients, *calibration)

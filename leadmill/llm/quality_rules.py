"""Quality filtering with length and repetition heuristics and a calibrated logistic regression on hashed n-grams."""

import zlib
from collections import Counter
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.scratch import Scratch
from leadmill.llm.arrays import (
    to_large_binary,
    flatten_bytes,
    hash_ngrams,
    mix64,
    counts_to_offsets,
)
from leadmill.llm.documents import add_text_features, clean_binary_labels, column

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
CHAR_NGRAM_SIZES = (2, 4)
WORD_NGRAM_SIZES = (1, 2)

# ASCII whitespace and UTF-8 continuation bytes.
_SPACE_AND_CONTINUATION_BYTES = bytes([0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)])

# N-grams that run past the end of a text map to slot 0, whose weight is always zero.
_NUM_HASH_SLOTS = 1 << 18
_CALIBRATION_SPLIT_DIVISOR = 4


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5


@dataclass(frozen=True)
class NgramModel:
    """One weight per hash slot, plus the Platt scaling parameters that map a margin to calibrated log-odds."""

    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, texts: pa.Array, words: list[list[bytes]]) -> np.ndarray:
        """Return each text's margin: the mean n-gram weight per n-gram type, summed over all types."""
        margins = np.zeros(len(texts))
        for slots, offsets in _hash_ngrams_to_slots(texts, words):
            counts = np.diff(offsets)
            non_empty = counts > 0
            margins[non_empty] += (
                np.add.reduceat(self.weights.take(slots), offsets[:-1][non_empty])
                / counts[non_empty]
            )
        return margins

    def probabilities(self, texts: pa.Array, words: list[list[bytes]]) -> np.ndarray:
        """Return the calibrated probability that each text is of good quality."""
        return _sigmoid(self.slope * self.margins(texts, words) + self.intercept)


def fit_ngram_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = 6000,
    seed: int = 0,
) -> NgramModel:
    """Fit a binary classifier (1 = good, 0 = poor) on a seeded sample of at most `max_rows` labelled documents.

    Three quarters of the sample are used for training and the rest for Platt scaling of the margins.
    Both steps use the full text. If there are no labelled documents, the model predicts a probability
    of 0.5 for every text.
    """
    sample_key = F.xxhash64(F.lit(seed), "id")
    texts_df = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    labels_df = clean_binary_labels(labels, id_col, label_col).join(
        texts_df.select("id").distinct(), "id", "left_semi"
    )
    with Scratch() as scratch:
        sampled_labels_df = F.broadcast(
            labels_df.orderBy(sample_key, "id").limit(max_rows)
        )
        sample_df = scratch.materialize(
            texts_df.join(sampled_labels_df, "id").select(
                sample_key.alias("draw"), "label", "text"
            )
        )
        is_calibration = F.pmod("draw", F.lit(_CALIBRATION_SPLIT_DIVISOR)) == 0

        train_set = (
            sample_df.where(~is_calibration)
            .orderBy("draw", "text")
            .limit(max_rows)
            .toArrow()
        )
        model = NgramModel(
            _train_sgd(
                to_large_binary(train_set["text"]), train_set["label"].to_numpy(), seed
            )
        )

        def compute_margins(batch: pa.Array) -> list:
            return [model.margins(batch, [text.split() for text in batch.to_pylist()])]

        scored_df = add_text_features(
            sample_df.where(is_calibration),
            F.col("text"),
            "margin DOUBLE",
            compute_margins,
        )
        calibration_set = (
            scored_df.select("draw", "margin", "label")
            .orderBy("draw", "margin")
            .limit(max_rows)
            .toArrow()
        )
    slope, intercept = _fit_platt_scaling(
        calibration_set["margin"].to_numpy(), calibration_set["label"].to_numpy()
    )
    return replace(model, slope=slope, intercept=intercept)


def apply_quality_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add full-text counts, the `probability` of good quality, and the `base_failed` and `kept` flags.

    The counts are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words in five-word windows that occur
    more than once). A text fails the base rules if it is too short or too repetitive; null and empty
    texts count as too short. It is kept if it passes the base rules and meets the minimum probability.

    Rows are evaluated independently, so duplicates get the same result. Existing columns with these
    names are overwritten. Empty input returns no rows.
    """

    def extract_features(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        words = [text.split() for text in texts]
        return [
            *zip(*map(_compute_base_counts, texts, words)),
            model.probabilities(batch, words),
        ]

    schema = "n_words LONG, word_chars LONG, n_symbols LONG, n_dup_lines LONG, n_repeat_words LONG, probability DOUBLE"
    is_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > thresholds.max_repeat_percent * F.col("n_words")
    base_failed = (F.col("n_words") < thresholds.min_words) | is_repetitive
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("probability") >= thresholds.min_probability),
    }
    return add_text_features(
        docs, column(text_col), schema, extract_features
    ).withColumns(flags)


def _compute_base_counts(text: bytes, words: list[bytes]) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    windows = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    occurrences = Counter(windows)
    starts = [start for start, window in enumerate(windows) if occurrences[window] > 1]
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _hash_ngrams_to_slots(
    texts: pa.Array, words: list[list[bytes]]
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, per n-gram type, the hash slot of the n-gram at each position and the offsets delimiting the texts."""
    data, byte_offsets = flatten_bytes(texts)
    word_offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
    word_hashes = np.fromiter(
        map(zlib.crc32, chain.from_iterable(words)), np.uint64, word_offsets[-1]
    )
    hashes_by_type = [
        (hash_ngrams(data, length), length, byte_offsets) for length in CHAR_NGRAM_SIZES
    ]
    for length in WORD_NGRAM_SIZES:
        hashes = mix64(word_hashes)
        for shift in range(1, length):
            hashes = mix64(hashes + np.roll(word_hashes, -shift))
        hashes_by_type.append((hashes, length, word_offsets))

    slots_by_type = []
    for hashes, length, offsets in hashes_by_type:
        slots = hashes.view(np.int64) & (_NUM_HASH_SLOTS - 1)
        for offset_from_end in range(1, length):
            slots[
                (offsets[1:] - offset_from_end)[np.diff(offsets) >= offset_from_end]
            ] = 0
        slots_by_type.append((slots, offsets))
    return slots_by_type


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _vectorize_text(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode one text as a sparse vector (indices, values) whose dot product with the weights is its margin."""
    slots_by_type = [
        slots for slots, _ in _hash_ngrams_to_slots(text, [text[0].as_py().split()])
    ]
    frequencies = np.concatenate(
        [np.full(len(slots), 1 / max(len(slots), 1)) for slots in slots_by_type]
    )
    slots, inverse = np.unique(np.concatenate(slots_by_type), return_inverse=True)
    return slots.astype(np.int32), (
        np.bincount(inverse, frequencies) * (slots > 0)
    ).astype(np.float32)


def _train_sgd(
    texts: pa.Array, labels: np.ndarray, seed: int, epochs: int = 6, lr: float = 8.0
) -> np.ndarray:
    """Minimise log loss using SGD with a decaying learning rate. Early stopping provides the regularisation."""
    examples = [_vectorize_text(texts[row : row + 1]) for row in range(len(texts))]
    rng = np.random.default_rng(seed)
    weights, bias = np.zeros(_NUM_HASH_SLOTS), 0.0
    for epoch in range(1, epochs + 1):
        for row in rng.permutation(len(examples)):
            slots, values = examples[row]
            error = labels[row] - _sigmoid(weights[slots] @ values + bias)
            weights[slots] += lr / epoch * error * values
            bias += 0.1 / epoch * error
    return weights


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, n_iter: int = 50
) -> tuple[float, float]:
    """Fit the Platt (1999) slope and intercept with damped Newton steps. Label smoothing keeps them finite."""
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(n_iter):
        probs = _sigmoid(inputs @ params)
        hessian = (inputs.T * (probs * (1 - probs) + 1e-3)) @ inputs + 1e-6 * np.eye(2)
        params += 0.5 * np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(params[0]), float(params[1])

"""Language identification with a byte-level recurrent network, averaging its predictions over each document."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.core.keyed import skew_aware_join
from leadmill.core.scratch import Scratch
from leadmill.llm.arrays import flatten_bytes, ranges
from leadmill.llm.documents import add_text_features, column
from leadmill.llm.recurrent import PAD_ID, ByteTagger, train_tagger

UNDETERMINED_LANGUAGE = "und"

# Texts are split into consecutive windows of this size and batched, so long texts need no extra time steps.
WINDOW_BYTES = 64

LETTER_PATTERN = r"\p{L}"

_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageModel:
    """The model's languages and trained tagger. `tagger` is None if there was no training data."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return language probabilities averaged over each text's bytes, with shape (texts, languages)."""
        data, offsets = _to_lowercase_bytes(texts)
        starts, stops, text_indices = _window_bounds(offsets)
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(
            0, len(starts) if self.tagger else 0, _WINDOW_BATCH_SIZE
        ):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            probabilities = self.tagger.probabilities(
                _extract_windows(data, starts[batch], stops[batch])
            )
            np.add.at(sums, text_indices[batch], probabilities.sum(axis=1).T)
        return np.minimum(sums / np.maximum(np.diff(offsets), 1)[:, None], 1)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    rows_per_language: int = 1000,
    max_rows: int = 20_000,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train on a seeded, stratified sample of the rows that have a language label and at least one letter.

    The sample has about `rows_per_language` rows per language and at most `max_rows` in total. Texts are
    deduplicated and never truncated. The default network suits a handful of languages; increase
    `hidden_size` and `steps` for dozens.
    """
    text = F.make_valid_utf8(column(text_col))
    labeled_df = docs.select(
        column(lang_col).cast("string").alias("lang"), text.alias("text")
    ).dropna(subset="lang")
    # Estimate each row's rank within its language from a seeded hash, which avoids a sort.
    rank = (F.xxhash64("text", F.lit(seed)) / 2.0**64 + 0.5) * F.col("count")
    with Scratch() as scratch:
        ranked_df = skew_aware_join(
            labeled_df,
            scratch.materialize(labeled_df.groupBy("lang").count()),
            ["lang"],
        ).withColumn("rank", rank)
        sampled_df = ranked_df.where(
            (F.col("rank") <= rows_per_language) & F.col("text").rlike(LETTER_PATTERN)
        )
        sample = sampled_df.distinct().orderBy("rank", "lang").limit(max_rows).toArrow()
    if sample.num_rows == 0:
        return LanguageModel((), None)

    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = _to_lowercase_bytes(sample["text"])
    starts, stops, text_indices = _window_bounds(offsets)
    tagger = train_tagger(
        _extract_windows(data, starts, stops),
        labels[text_indices],
        hidden_size,
        steps,
        seed,
    )
    return LanguageModel(tuple(languages), tagger)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `lang_shares`, the scores for all of the model's languages.

    Predictions use the full text and no other column. Texts that are null or have no letters get `und` with
    score 0, as do all texts if the model has no languages. Ties go to the language that sorts first.
    Rows are scored independently, so duplicates get the same result. Existing columns with these names are
    replaced. Empty input produces empty output.
    """
    labels = np.array([*model.languages, UNDETERMINED_LANGUAGE], object)

    def predict_batch(texts: pa.Array) -> list:
        has_letter = pc.match_substring_regex(
            texts.view(pa.large_string()), LETTER_PATTERN
        ).to_numpy(zero_copy_only=False)
        scores = model.shares(texts) * has_letter[:, None]
        best_indices = np.column_stack([scores, ~scores.any(axis=1)]).argmax(axis=1)
        return [labels[best_indices], scores.max(axis=1, initial=0), list(scores)]

    schema = "lang_pred STRING, score DOUBLE, lang_shares ARRAY<DOUBLE>"
    return add_text_features(
        docs,
        F.make_valid_utf8(column(text_col)),
        schema,
        predict_batch,
        slice_bytes=1 << 20,
    )


def _to_lowercase_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return flatten_bytes(pc.utf8_lower(texts.cast(pa.large_string())))


def _window_bounds(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the texts into windows and return each window's start offset, text end offset and text index."""
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    return (
        ranges(offsets[:-1], window_counts, WINDOW_BYTES),
        offsets[1:][text_indices],
        text_indices,
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    windows = np.empty((WINDOW_BYTES, len(starts)), np.int16)
    for step, symbols in enumerate(windows):
        symbols[:] = data.take(starts + step, mode="clip")
    windows[np.arange(WINDOW_BYTES)[:, None] >= stops - starts] = PAD_ID
    return windows

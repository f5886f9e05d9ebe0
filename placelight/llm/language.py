"""Language identification with a string kernel (based on Ionescu, Popescu and Cahill, 2014).

The kernel of two texts is the number of distinct character n-grams they share, over all lengths
up to a limit, divided by the geometric mean of their n-gram counts. One ridge regression per
language is fitted on the kernel values against a few landmark texts (the Nystroem approximation).
N-grams are hashed to 22 bits, which bounds the features per text and therefore the model size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placelight.llm.batches import run_starts, split_batches, sorted_distinct
from placelight.llm.words import sanitize_utf8
from placelight.operators.array_sums import sum_arrays
from placelight.operators.bounded import collect_at_most, create_local_dataframe
from placelight.operators.skew import repartition_for_parallelism
from placelight.sources.scratch import materialize, temporary_tables

UNDETERMINED = "und"

_HASH_BITS = 22
# A text's index within its batch and an n-gram's hash are packed into 32 bits.
_TEXTS_PER_BATCH = 1 << (32 - _HASH_BITS)
_CHARACTERS_PER_STEP = 1 << 18
_GRAMS_PER_PRODUCT = 4096


class NgramFeatures(NamedTuple):
    """The distinct n-grams of a batch of texts, ordered by text, and the count per text."""

    rows: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Fitted regressions, with landmark coefficients expanded to one row of weights per n-gram."""

    languages: tuple[str, ...]
    max_gram: int
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        max_examples_per_language: int = 1000,
        n_landmarks: int = 512,
        max_gram: int = 4,
        ridge: float = 0.1,
        max_languages: int = 1000,
        text: str = "text",
        label: str = "lang",
    ) -> "LanguageModel":
        """Fit on labelled rows that contain at least one letter; duplicate texts count once.

        Args:
            max_examples_per_language: Maximum number of training texts per language. Texts are
                sampled by hash and used in full.
            n_landmarks: Number of sampled texts used as landmarks, split evenly across languages.
        """
        with temporary_tables():
            labelled = examples.select(
                F.col(label).cast("string").alias("label"),
                sanitize_utf8(text).alias("text"),
            )
            languages, sample = _sample_examples(
                labelled, max_examples_per_language, max_languages
            )
            if not languages:
                return cls(
                    (UNDETERMINED,), max_gram, np.empty(0, np.uint32), np.empty((0, 1))
                )
            landmark_rows = sample.filter(
                F.col("place") <= max(n_landmarks // len(languages), 1)
            )
            landmarks = Landmarks.of(landmark_rows, max_gram)

            def compute_normal_equations(batch: pa.RecordBatch) -> list[np.ndarray]:
                parts = split_batches([batch], max_rows=_TEXTS_PER_BATCH)
                kernels = [
                    landmarks.kernels(extract_ngram_features(part["text"], max_gram))
                    for part in parts
                ]
                kernels = np.concatenate(kernels)
                classes = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
                return [
                    kernels.T @ kernels,
                    kernels.T @ np.eye(len(languages))[classes],
                ]

            landmark_count = len(landmarks.own.sizes)
            shapes = [
                (landmark_count, landmark_count),
                (landmark_count, len(languages)),
            ]
            gram_matrix, moments = sum_arrays(
                repartition_for_parallelism(sample, "draw"),
                compute_normal_equations,
                shapes,
            )
        penalty = ridge * landmarks.kernels(landmarks.own) + 1e-8 * np.eye(
            landmark_count
        )
        coefficients = np.linalg.solve(gram_matrix + penalty, moments)
        return cls(
            languages, max_gram, landmarks.grams, landmarks.weights(coefficients)
        )

    def predict(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, ``lang_pred`` and ``score``, using its full text, in one scan.

        The score is the predicted language's share of the positive regression outputs. Ties go to
        the language that sorts first. A text that is null or has no letters is `UNDETERMINED` with
        score 0, as is every text if the model had no training examples.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.grams, self.weights)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        max_gram = self.max_gram

        def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ngrams, weights = broadcast_model.value
            column_by_hash = np.zeros(1 << _HASH_BITS, dtype=np.int32)
            column_by_hash[ngrams] = np.arange(1, len(ngrams) + 1)
            weights = np.pad(weights.T, [(0, 0), (1, 0)]).copy()
            for batch in split_batches(batches, _CHARACTERS_PER_STEP, _TEXTS_PER_BATCH):
                features = extract_ngram_features(batch["text"], max_gram)
                # Multiply the sparse presence matrix by the weights. Every text has at least one
                # n-gram. Normalisation is skipped, as it scales all of a text's outputs equally.
                columns = column_by_hash.take(features.grams)
                starts = np.cumsum(features.sizes) - features.sizes
                outputs = np.array(
                    [np.add.reduceat(row.take(columns), starts) for row in weights]
                )
                clipped = np.maximum(outputs, 0)
                scores = clipped.max(axis=0) / np.maximum(clipped.sum(axis=0), 1e-300)
                has_letter = batch["text"].is_valid().to_numpy(zero_copy_only=False)
                predictions = labels.take(
                    np.where(has_letter, outputs.argmax(axis=0), len(labels) - 1)
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "lang_pred": predictions,
                        "score": scores * has_letter,
                    }
                )

        valid_text = F.when(_has_letter(text), sanitize_utf8(text))
        texts = documents.select(F.col(key).alias("key"), valid_text.alias("text"))
        schema = f"key {texts.dtypes[0][1]}, lang_pred string, score double"
        return texts.mapInArrow(classify, schema).withColumnRenamed("key", key)


def extract_ngram_features(texts: pa.Array, max_gram: int) -> NgramFeatures:
    """Extract hashed n-grams from up to 1,024 texts, lowercased and space-padded at both ends."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype=np.uint32)
    row_prefixes = np.arange(len(padded), dtype=np.uint32) << _HASH_BITS
    prefix_per_char = np.repeat(row_prefixes, [len(text) for text in padded])
    unique_keys = np.empty(0, dtype=np.uint32)
    for start in range(0, len(code_points), 2 * _CHARACTERS_PER_STEP):
        window = slice(start, start + 2 * _CHARACTERS_PER_STEP + max_gram)
        chars = code_points[window]
        rows = prefix_per_char[window]
        hashes = np.ones(len(chars) + 1, dtype=np.uint32)
        keys = [unique_keys]
        for offset in range(min(max_gram, len(chars))):
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[offset:]) * np.uint32(
                0x9E3779B1
            )
            within_text = rows[offset:] == rows[: len(hashes)]
            keys.append((rows[offset:] | hashes >> (32 - _HASH_BITS))[within_text])
        unique_keys = sorted_distinct(np.concatenate(keys))
    rows = unique_keys >> _HASH_BITS
    sizes = np.diff(np.flatnonzero(run_starts(rows)), append=len(rows))
    return NgramFeatures(rows, unique_keys & (1 << _HASH_BITS) - 1, sizes)


class Landmarks:
    """N-gram features of the landmark texts, with a bit-packed presence matrix."""

    def __init__(self, ngrams: list[np.ndarray]):
        sizes = np.array([len(hashes) for hashes in ngrams])
        self.own = NgramFeatures(
            np.repeat(np.arange(len(ngrams)), sizes), np.concatenate(ngrams), sizes
        )
        self.grams, columns = np.unique(self.own.grams, return_inverse=True)
        self._bits = np.zeros((len(self.grams), -(-len(ngrams) // 8)), dtype=np.uint8)
        bits = (128 >> self.own.rows % 8).astype(np.uint8)
        np.bitwise_or.at(self._bits, (columns, self.own.rows // 8), bits)

    @classmethod
    def of(cls, examples: DataFrame, max_gram: int) -> "Landmarks":
        """Build landmarks from a bounded sample, collecting n-gram hashes rather than texts."""

        @F.arrow_udf("binary")
        def encode_ngrams(texts: pa.Array) -> pa.Array:
            ngrams = (
                extract_ngram_features(texts[row : row + 1], max_gram).grams
                for row in range(len(texts))
            )
            return pa.array([hashes.tobytes() for hashes in ngrams], pa.binary())

        rows = sorted(
            examples.select("label", "place", encode_ngrams("text")).collect()
        )
        return cls([np.frombuffer(row[-1], np.uint32) for row in rows])

    def kernels(self, features: NgramFeatures) -> np.ndarray:
        """Compute the kernel between each text and each landmark."""
        columns = np.searchsorted(self.grams, features.grams)
        is_known = self.grams.take(columns, mode="clip") == features.grams
        shared_counts = np.zeros((len(features.sizes), len(self.own.sizes)))
        for start, landmark_presence in self._presence():
            in_block = (
                is_known
                & (columns >= start)
                & (columns < start + len(landmark_presence))
            )
            text_presence = np.zeros(
                (len(shared_counts), len(landmark_presence)), dtype=np.float32
            )
            text_presence[features.rows[in_block], columns[in_block] - start] = 1
            shared_counts += text_presence @ landmark_presence
        return shared_counts / np.sqrt(np.outer(features.sizes, self.own.sizes))

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to equivalent per-n-gram weights."""
        scaled = coefficients / np.sqrt(self.own.sizes)[:, None]
        return np.concatenate([presence @ scaled for _, presence in self._presence()])

    def _presence(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self.grams), _GRAMS_PER_PRODUCT):
            bits = self._bits[start : start + _GRAMS_PER_PRODUCT]
            yield start, np.unpackbits(bits, axis=1, count=len(self.own.sizes)).astype(
                np.float32
            )


def _has_letter(text_col: str) -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def _sample_examples(
    labelled: DataFrame, max_per_language: int, max_languages: int
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the languages and each one's distinct lowest-hash texts, ranked in ``place``.

    Hashes are uniform, so an approximate count gives a threshold that filters out most other
    texts before the shuffle.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53
    valid_examples = labelled.filter(F.col("label").isNotNull() & _has_letter("text"))
    hashed = valid_examples.withColumn("draw", uniform_hash)
    counts = hashed.groupBy("label").agg(F.approx_count_distinct("draw"))
    counts = collect_at_most(counts, max_languages, "languages")
    thresholds = [
        (label, (1.3 * max_per_language + 30) / max(count, 1))
        for label, count in counts
    ]
    thresholds = create_local_dataframe(
        labelled.sparkSession, thresholds, "label string, bar double"
    )
    row_num = F.row_number().over(Window.partitionBy("label").orderBy("draw", "text"))
    sample = (
        hashed.join(F.broadcast(thresholds), "label")
        .filter("draw < bar")
        .distinct()
        .withColumn("place", row_num)
        .filter(F.col("place") <= max_per_language)
    )
    return tuple(sorted(label for label, _ in counts)), materialize(
        sample, "language-examples"
    )

"""Toxicity scoring with gradient-boosted trees over a few dense document-level features.

The features are lexicon match densities, the proximity of matches to second-person pronouns, and
rates of capitalization, punctuation and obfuscated spelling. Static English lexicons miss other
languages and corpus-specific slang, so an additional lexicon is learned from labelled examples.
The learned lexicon and the calibration are cross-fitted to avoid target leakage.
"""

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelight.functions.vectors import from_matrix, to_matrix
from placelight.llm.batches import split_batches, sorted_distinct, split_words
from placelight.llm.boosting import BoostedTrees, Isotonic
from placelight.llm.words import sanitize_utf8, text_or_empty
from placelight.operators.skew import repartition_for_parallelism
from placelight.sources.scratch import materialize, temporary_tables

# Common abusive English words, by category.
LEXICONS = {
    "insult": """
        clown creep disgusting dumb fool freak garbage idiot idiotic idiots imbecile jerk loser
        losers moron morons pathetic scum stupid trash ugly useless worthless
    """.split(),
    "profanity": "ass asshole bastard bitch bullshit crap damn fuck fucking piss shit".split(),
    "threat": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi vous votre tú usted
""".split()

# Maps leetspeak characters to the letters they replace.
_LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi", strict=True))
_TRIM_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "«»„“”‘’¡¿…"
# Capitalization, punctuation and obfuscation patterns. Each pattern's match rate is a feature.
_WORD_SHAPES = (
    r"^\PL*\p{Lu}{2}\P{Ll}*$",
    r"^\p{Lu}",
    r"[!?]",
    r"[[:punct:]]{2}",
    r"\pL[0-9@$!*#]+\pL|(?:\pL[._-]){3}",
    "|".join(3 * letter for letter in string.ascii_lowercase),
)
_STEM_LENGTHS = (4, 5)
_PROXIMITY_WINDOW = 4
_FOLDS = 5
_LABEL_FOLD_COLUMNS = [
    f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
]
# Isotonic calibration is a step function; the raw score is blended in at this weight to break ties.
_TIE_BREAK = 1e-3


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier combining lexicons, boosted trees and isotonic calibration.

    Attributes:
        learned: The learned lexicon, with columns ``term`` (a word, or a stem ending in ``*``) and
            ``strength`` (from 0 for no evidence of toxicity to 1 for certainty).
    """

    lexicons: Mapping[str, Sequence[str]]
    learned: pa.Table
    trees: BoostedTrees
    calibration: Isotonic

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        lexicons: Mapping[str, Sequence[str]] = LEXICONS,
        max_training_rows: int = 20_000,
        max_learned_terms: int = 20_000,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
        key: str = "doc_id",
        text: str = "text",
        label: str = "toxic",
    ) -> "ToxicityModel":
        """Train on the documents that have a 0 or 1 label in ``labels``.

        Null labels are ignored, keys with multiple labels use the maximum, and texts are
        deduplicated. With no training examples, all scores are close to 0.

        Args:
            max_training_rows: Maximum number of labelled keys to train on, sampled by hash. Keeps
                the labels small enough to broadcast and their features small enough to collect.
            max_learned_terms: Maximum size of the learned lexicon; the strongest terms are kept.
        """
        sample = labels.select(
            F.col(key).alias("key"), F.col(label).cast("int").alias("label")
        )
        sample = (
            sample.dropna()
            .groupBy("key")
            .agg((F.max("label") > 0).cast("int").alias("label"))
        )
        sample = sample.orderBy(F.xxhash64("key"), "key").limit(max_training_rows)
        examples = (
            _select_texts(documents, key, text)
            .join(F.broadcast(sample), "key")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .withColumn("draw", F.xxhash64("text"))
            .withColumn("fold", F.pmod("draw", F.lit(_FOLDS)))
        )
        with temporary_tables():
            examples = repartition_for_parallelism(
                materialize(examples, "toxicity-examples"), "draw"
            )
            terms = _learn_terms(examples, max_learned_terms)
            features, targets, folds = _cross_fitted_features(examples, lexicons, terms)

        def fit_trees(mask: np.ndarray) -> BoostedTrees:
            return BoostedTrees.fit(
                features[mask], targets[mask], n_trees, depth, learning_rate
            )

        oof_scores = np.zeros(len(features))
        for fold in range(_FOLDS):
            oof_scores[folds == fold] = fit_trees(folds != fold).chances(
                features[folds == fold]
            )
        return cls(
            lexicons,
            _out_of_fold_lexicon(terms),
            fit_trees(folds >= 0),
            Isotonic.fit(oof_scores, targets),
        )

    def score(
        self, documents: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return the key and ``score`` (toxicity probability) for each row in a single scan.

        Null text is scored as empty text, whose features are all 0.
        """
        lexicons, learned = self.lexicons, self.learned
        trees, calibration = self.trees, self.calibration

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                raw = trees.chances(dense_features(batch["text"], lexicons, learned))
                scores = (1 - _TIE_BREAK) * calibration.calibrate(
                    raw
                ) + _TIE_BREAK * raw
                yield pa.record_batch({"key": batch["key"], "score": scores.clip(0, 1)})

        texts = _select_texts(documents, key, text)
        scores = texts.mapInArrow(
            score_batches, f"key {texts.dtypes[0][1]}, score double"
        )
        return scores.withColumnRenamed("key", key)


def dense_features(
    texts: pa.Array, lexicons: Mapping[str, Sequence[str]], learned: pa.Table
) -> np.ndarray:
    """Build a feature matrix with one row per text.

    Columns, in order: match count and density for each lexicon; maximum learned strength, and the
    sum and density of squared strengths; second-person word density, the count of abusive words
    near one, and the proximity of the nearest; the count of obfuscated abusive words; and the
    fraction of words matching each word shape.
    """
    rows, codes, vocabulary = split_words(texts)
    n_words = np.maximum(np.bincount(rows, minlength=len(texts)), 1)

    def find_words(vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[codes])

    def sum_by_row(
        positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows[positions], values, len(texts))

    def max_by_row(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        maxima = np.zeros(len(texts))
        np.maximum.at(maxima, rows[positions], values)
        return maxima

    normalized = _normalize_words(vocabulary)
    decoded = _deobfuscate_words(normalized)
    strengths = _lookup_term_strengths(decoded, learned)
    features, is_abusive = [], strengths >= 0.5
    for entries in lexicons.values():
        in_lexicon = np.asarray(pc.is_in(decoded, pa.array(entries, decoded.type)))
        is_abusive |= in_lexicon
        count = sum_by_row(find_words(in_lexicon))
        features += [count, count / n_words]

    matches = find_words(strengths > 0)
    sum_squares = sum_by_row(matches, strengths[codes[matches]] ** 2)
    features += [
        max_by_row(matches, strengths[codes[matches]]),
        sum_squares,
        sum_squares / n_words,
    ]

    abusive = find_words(is_abusive)
    pronouns = find_words(pc.is_in(decoded, pa.array(SECOND_PERSON)))
    distances = _nearest_distances(abusive, pronouns, rows)
    features += [
        sum_by_row(pronouns) / n_words,
        sum_by_row(abusive[distances <= _PROXIMITY_WINDOW]),
    ]
    features += [max_by_row(abusive, 1 / (1 + distances))]
    features += [
        sum_by_row(
            find_words(is_abusive & np.asarray(pc.not_equal(normalized, decoded)))
        )
    ]
    masks = (pc.match_substring_regex(vocabulary, pattern) for pattern in _WORD_SHAPES)
    return np.column_stack(
        [*features, *(sum_by_row(find_words(mask)) / n_words for mask in masks)]
    )


def _select_texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(
        F.col(key).alias("key"), sanitize_utf8(text_or_empty(text)).alias("text")
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _TRIM_PUNCTUATION)


def _deobfuscate_words(words: pa.Array) -> pa.Array:
    """Decode leetspeak and strip separators in words such as ``1d10t`` and ``i.d.i.o.t``."""
    is_candidate = pc.match_substring_regex(words, r"\pL[0-9@$!._-]|[0-9@$]\pL")
    candidates = pc.replace_substring_regex(words.filter(is_candidate), "[._-]", "")
    for leet_char, letter in _LEETSPEAK_MAP.items():
        candidates = pc.replace_substring(candidates, leet_char, letter)
    return pc.replace_with_mask(words, is_candidate, candidates)


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words and their prefix stems, so that inflected forms share statistics."""
    return [
        words,
        *(pc.utf8_replace_slice(words, size, 2**31, "*") for size in _STEM_LENGTHS),
    ]


def _lookup_term_strengths(words: pa.Array, learned: pa.Table) -> np.ndarray:
    indices = (
        pc.index_in(terms, learned["term"].combine_chunks())
        for terms in _words_and_stems(words)
    )
    return np.max(
        [learned["strength"].take(i).fill_null(0).to_numpy() for i in indices], axis=0
    )


def _nearest_distances(
    positions: np.ndarray, targets: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each position's distance to the nearest target in its text, or infinity if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    nearest = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    return np.where(
        rows[nearest] == rows[positions], abs(nearest - positions), np.inf
    ).min(axis=0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each term's document frequency per batch, by label and fold."""
    for batch in split_batches(batches, 4 << 20):
        rows, codes, vocabulary = split_words(batch["text"])
        forms = _words_and_stems(_deobfuscate_words(_normalize_words(vocabulary)))
        terms = pa.concat_arrays(forms).dictionary_encode()
        term_ids = terms.indices.to_numpy().reshape(len(forms), -1).astype(np.int64)
        term_row_keys = sorted_distinct(
            (term_ids[:, codes] * len(batch) + rows).ravel()
        )
        term, row = np.divmod(term_row_keys, len(batch))
        label_fold_idx = (
            batch["label"].to_numpy() * _FOLDS + batch["fold"].to_numpy()
        )[row]
        n_terms = len(terms.dictionary)
        counts = np.bincount(
            label_fold_idx * n_terms + term, minlength=2 * _FOLDS * n_terms
        )
        yield pa.record_batch(
            [terms.dictionary, *np.split(counts, len(_LABEL_FOLD_COLUMNS))],
            ["term", *_LABEL_FOLD_COLUMNS],
        )


def _learn_terms(examples: DataFrame, max_terms: int) -> pa.Table:
    """Return terms with their ``strengths``: one per held-out fold, then one from all examples.

    Strength measures how far the Wilson lower bound of a term's toxic rate exceeds the base rate.
    """
    base_rate = min(examples.agg(F.avg("label")).first()[0] or 0.0, 0.99)

    def compute_strength(held_out_fold: int) -> Column:
        clean, toxic = (
            sum(
                F.col(f"{label}_{fold}")
                for fold in range(_FOLDS)
                if fold != held_out_fold
            )
            for label in ("clean", "toxic")
        )
        spread = F.sqrt(toxic * clean / F.greatest(toxic + clean, F.lit(1)) + 1)
        bound = (toxic + 2 - 2 * spread) / (toxic + clean + 4)
        return F.greatest(
            F.when(toxic > 1, (bound - base_rate) / (1 - base_rate)), F.lit(0.0)
        )

    return (
        examples.mapInArrow(
            _count_terms, f"term string, {' long, '.join(_LABEL_FOLD_COLUMNS)} long"
        )
        .groupBy("term")
        .agg(*(F.sum(column).alias(column) for column in _LABEL_FOLD_COLUMNS))
        .select(
            "term",
            F.array(*map(compute_strength, range(_FOLDS + 1))).alias("strengths"),
        )
        .filter(F.array_max("strengths") >= 0.1)
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )


def _out_of_fold_lexicon(terms: pa.Table, fold: int = _FOLDS) -> pa.Table:
    """Return the lexicon learned with ``fold`` held out, or from all examples by default."""
    return pa.table(
        {"term": terms["term"], "strength": pc.list_element(terms["strengths"], fold)}
    )


def _cross_fitted_features(
    examples: DataFrame, lexicons: Mapping[str, Sequence[str]], terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and fold of each example, using its out-of-fold lexicon."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            for fold in np.unique(batch["fold"]).tolist():
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                features = dense_features(
                    held_out["text"], lexicons, _out_of_fold_lexicon(terms, fold)
                )
                yield held_out.drop_columns("text").append_column(
                    "features", from_matrix(features)
                )

    schema = "label int, draw long, fold long, features array<double>"
    table = examples.mapInArrow(featurize, schema).toArrow().sort_by("draw")
    dim = dense_features(pa.array([""]), lexicons, _out_of_fold_lexicon(terms)).shape[1]
    return (
        to_matrix(table["features"], dim),
        table["label"].to_numpy(),
        table["fold"].to_numpy(),
    )

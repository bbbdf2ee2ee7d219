"""Language identification from hashed subwords, with rejection of low-confidence predictions.

Each text is represented by the mean of its character n-gram embeddings and classified by a linear
softmax layer (Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text
Classification", 2017). Probabilities and rejection thresholds are calibrated on held-out texts.
"""

import sys
import unicodedata
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from mirqam.functions.sampling import DEFAULT_SEED, uniform
from mirqam.llm.batches import map_values, sanitize_text
from mirqam.sources import filesystem
from mirqam.sources.parallelism import repartition_scan
from mirqam.sources.scratch import materialize, scratch_scope
from mirqam.sources.tables import create_small_dataframe

UNDETERMINED = "und"
MAX_TRAIN_ROWS = 4_000
MAX_ERROR_RATE = 0.02

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_SUBWORDS_AT_ONCE = 1 << 15
# A prime close to 2**32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)

_EPOCHS = 3
_MIN_UPDATES = 10_000
_LEARNING_RATE = 0.5
# Short texts are harder to classify, so augment each text with excerpts of these word counts.
_EXCERPT_WORDS = (1, 2, 5, 15)
_CALIBRATION_EVERY = 5
# Reject predictions at or below this probability, regardless of the overall error rate.
_EVEN_ODDS = 0.5


class _Example(NamedTuple):
    """A labelled text or excerpt, as distinct subword buckets and their relative frequencies."""

    language: int
    buckets: np.ndarray
    shares: np.ndarray
    subwords: int


@dataclass(frozen=True)
class LanguageModel:
    """Subword embeddings, softmax weights over ``languages`` and calibration parameters.

    Mean pooling discards text length, so the logits are rescaled to account for it. The scale
    approaches ``sharpness`` for long texts and is half of that at ``half_length`` subwords.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.0
    min_known_share: float = 0.0

    def identify(self, text: Column | str) -> Column:
        """Predict the language of the full text as a ``(lang, score, rejected)`` struct.

        ``score`` is the calibrated probability of ``lang``. A text is rejected if it scores below
        ``min_score`` or has too many out-of-vocabulary subwords, as with an unseen script.
        Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model
        with no languages labels every text ``und`` and rejects only those without letters.
        """
        known = self.embeddings.any(axis=1)
        identify = partial(self._identify, in_word=_build_word_char_mask(), known=known)
        return map_values(
            sanitize_text(text), identify, "lang string, score double, rejected boolean"
        )

    def _identify(self, text: str, in_word: np.ndarray, known: np.ndarray) -> tuple:
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not self.languages:
            return UNDETERMINED, 0.0, not has_letter
        buckets = _hash_subwords(text, in_word)
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(buckets), _SUBWORDS_AT_ONCE):
            vectors = self.embeddings.take(
                buckets[start : start + _SUBWORDS_AT_ONCE], axis=0
            )
            embedding_sum += np.ones(len(vectors), np.float32) @ vectors
        scores = self._probabilities(
            embedding_sum / len(buckets) @ self.weights, len(buckets)
        )
        score = float(scores.max())
        known_share = np.count_nonzero(known.take(buckets)) / len(buckets)
        rejected = score < self.min_score or known_share < self.min_known_share
        return self.languages[scores.argmax()], score, bool(rejected)

    def _probabilities(
        self, logits: np.ndarray, n_subwords: np.ndarray | int
    ) -> np.ndarray:
        return _softmax(
            logits * (self.sharpness * n_subwords / (n_subwords + self.half_length))
        )


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language_col: str = "lang",
    max_train_rows: int = MAX_TRAIN_ROWS,
    max_error_rate: float = MAX_ERROR_RATE,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Train a language classifier on a seeded sample of at most ``max_train_rows`` full texts.

    The sample is balanced across languages so that rare ones are learned too; allow a few hundred
    texts per language. Rows with no language or no letters are dropped, and the rest deduplicated.
    A fifth of the sample is held out for calibration: the error rate on its accepted texts and
    excerpts is at most ``max_error_rate``. The result is independent of row order and partitioning.
    """
    labelled = docs.select(
        sanitize_text(text).alias("text"), col(language_col).alias("lang")
    )
    build_bags = partial(_build_subword_bags, in_word=_build_word_char_mask())
    bag_type = "array<struct<buckets: binary, shares: binary, subwords: long>>"
    with scratch_scope():
        sample = _sample_training_rows(
            labelled.dropna(subset="lang"), max_train_rows, seed
        )
        sample = repartition_scan(materialize(sample, "language-sample"))
        sample = sample.select(
            "lang", "draw", map_values(col("text"), build_bags, bag_type)
        )
        rows = sorted(sample.collect())

    lang_counts = Counter()
    training = []
    calibration = []
    for lang, _, text_bags in rows:
        lang_counts[lang] += 1
        examples = [_unpack_example(len(lang_counts) - 1, *bag) for bag in text_bags]
        (training if lang_counts[lang] % _CALIBRATION_EVERY else calibration).extend(
            examples
        )
    model = LanguageModel(
        tuple(lang_counts), *_train_sgd(training, len(lang_counts), seed)
    )
    return _calibrate(model, calibration, max_error_rate) if calibration else model


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model as a single JSON file."""
    arrays = {
        "embeddings": model.embeddings.tolist(),
        "weights": model.weights.tolist(),
    }
    filesystem.write_json(spark, path, vars(model) | arrays)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model from a JSON file."""
    params = filesystem.read_json(spark, path)
    arrays = {
        name: np.array(params[name], np.float32) for name in ("embeddings", "weights")
    }
    return LanguageModel(**params | arrays | {"languages": tuple(params["languages"])})


def _sample_training_rows(labelled: DataFrame, limit: int, seed: int) -> DataFrame:
    counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang").take(limit)
    rates = [(lang, limit / len(counts) / count) for lang, count in counts]
    rates = create_small_dataframe(
        labelled.sparkSession, rates, "lang string, rate double"
    )
    draw = uniform(["text"], "language", seed) / col("rate")
    sample = labelled.join(broadcast(rates), "lang").select(
        "lang", draw.alias("draw"), "text"
    )
    sample = sample.filter((col("draw") < 1) & col("text").rlike(r"\p{L}"))
    return sample.distinct().orderBy("draw", "lang").limit(limit)


def _build_word_char_mask() -> np.ndarray:
    """Return a boolean mask of Unicode letters and marks, indexed by code point."""
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.array([category[0] in "LM" for category in categories])


def _hash_subwords(text: str, in_word: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each character n-gram in the lowercased, boundary-padded words."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    word_mask = in_word.take(code_points)
    code_points = (code_points * word_mask)[
        np.append(True, word_mask[1:] | word_mask[:-1])
    ]
    word_mask = code_points > 0
    hashes = (code_points + 1) * _MULTIPLIER
    ngram_hashes = [hashes[word_mask]]
    is_valid_ngram = np.ones(len(code_points) - 1, bool)
    for offset in range(1, _LONGEST_SUBWORD):
        hashes = ((hashes[:-1] ^ code_points[offset:]) + 1) * _MULTIPLIER
        ngram_hashes.append(hashes[is_valid_ngram])
        is_valid_ngram = is_valid_ngram[:-1] & word_mask[offset:-1]
    return (np.concatenate(ngram_hashes) >> (32 - _BUCKET_BITS)).astype(np.intp)


def _build_subword_bags(
    text: str, in_word: np.ndarray
) -> list[tuple[bytes, bytes, int]]:
    """Return packed ``(buckets, frequencies, subword count)`` for the text and its excerpts."""
    words = text.split()
    rng = np.random.default_rng(xxhash.xxh64_intdigest(text.encode()))
    spans = [text]
    for length in _EXCERPT_WORDS:
        if length < len(words):
            start = rng.integers(len(words) - length + 1)
            spans.append(" ".join(words[start : start + length]))
    bags = [
        np.unique(_hash_subwords(span, in_word), return_counts=True) for span in spans
    ]
    return [
        (np.int32(buckets).tobytes(), np.float32(counts / total).tobytes(), total)
        for buckets, counts in bags
        if (total := int(counts.sum()))
    ]


def _unpack_example(
    label: int, buckets: bytes, frequencies: bytes, n_subwords: int
) -> _Example:
    arrays = np.frombuffer(buckets, np.int32), np.frombuffer(frequencies, np.float32)
    return _Example(label, *arrays, n_subwords)


def _train_sgd(examples: Sequence[_Example], n_languages: int, seed: int) -> tuple:
    """Train the embeddings and softmax weights using SGD with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(size=(_DIMENSIONS, n_languages)).astype(np.float32)
    epochs = max(_EPOCHS, _MIN_UPDATES // len(examples)) if examples else 0
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        label, buckets, frequencies, _ = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ weights)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / len(order))
        embeddings[buckets] = vectors - frequencies[:, None] * (weights @ error)
        weights -= hidden[:, None] * error
    return embeddings, weights


def _calibrate(
    model: LanguageModel, examples: Sequence[_Example], max_error_rate: float
) -> LanguageModel:
    labels = np.array([example.language for example in examples])
    n_subwords = np.array([[example.subwords] for example in examples])
    hidden = [
        example.shares @ model.embeddings[example.buckets] for example in examples
    ]
    logits = np.array(hidden, np.float64) @ model.weights

    def compute_loss(candidate: LanguageModel) -> float:
        scores = candidate._probabilities(logits, n_subwords)[
            np.arange(len(labels)), labels
        ]
        return -np.log(scores + 1e-9).mean()

    grid = product(np.geomspace(0.25, 16, 19).tolist(), (0.0, 4.0, 16.0, 64.0, 256.0))
    model = min(
        (replace(model, sharpness=a, half_length=b) for a, b in grid), key=compute_loss
    )

    # Choose the lowest score threshold that keeps the error rate of accepted examples in bounds.
    scores = model._probabilities(logits, n_subwords)
    confidence_order = np.argsort(-scores.max(axis=1), kind="stable")
    cum_errors = np.cumsum((scores.argmax(axis=1) != labels)[confidence_order])
    valid_cutoffs = np.flatnonzero(
        cum_errors <= max_error_rate * np.arange(1, len(cum_errors) + 1)
    )
    rejected_idx = confidence_order[valid_cutoffs.max(initial=-1) + 1 :]
    min_score = float(np.nextafter(scores[rejected_idx].max(initial=_EVEN_ODDS), 1))

    known = model.embeddings.any(axis=1)
    known_shares = [example.shares @ known[example.buckets] for example in examples]
    return replace(
        model,
        min_score=min_score,
        min_known_share=float(np.quantile(known_shares, 0.05)) / 2,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)

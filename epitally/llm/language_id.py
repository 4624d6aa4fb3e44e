"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. One logistic classifier per bit is trained on
hashed byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest
codeword, weighting each classifier by its training accuracy on that language.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm.runtime import rewrite_texts, with_arrow_columns
from epitally.llm.text import Texts, bounds_to_group_ids
from epitally.llm.training import balanced_sample

UNDETERMINED = "und"
MAX_EXAMPLES = 3_000
MAX_LANGUAGES = 512
FEATURE_BITS = 13
# A prediction is ambiguous if the top two language probabilities differ by less than this.
MIN_MARGIN = 0.1

_ORDERS = (2, 3, 4)
_LETTER_BYTES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)
_MAX_EXHAUSTIVE_LANGUAGES = 6
_SNIPPET_CHARS = 40
_FEATURE_DTYPE = np.dtype([("column", "<u4"), ("value", "<f2")])
_STEPS, _BATCH, _LEARNING_RATE = 500, 64, 0.5


def build_codebook(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language. Any two differ in more than half of their bits.

    Uses an exhaustive code (one column per binary split) for a small number of languages, and a
    Hadamard code otherwise.
    """
    languages = np.arange(n_languages)[:, None]
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 2 ** max(n_languages - 1, 0)) >> languages
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & languages
        )
    return np.where(bits % 2 == 1, 1, -1).astype(np.float32)


def ngram_features(column: pa.Array, feature_bits: int) -> np.ndarray:
    """Return the square roots of each text's relative hashed n-gram frequencies.

    Each row is a unit vector that is largely insensitive to repetition of the text.
    """
    lowered = pc.utf8_lower(column.cast(pa.string()).fill_null(""))
    # Pad so that a text's first n-grams do not include bytes from the previous text.
    padded = pc.binary_join_element_wise(lowered, "", "  ")
    texts = Texts.of(padded).translate(_LETTER_BYTES)
    byte_windows = np.ndarray(
        len(texts.raw), "<u4", b"   " + texts.raw, strides=(1,)
    ).copy()
    row_offsets = bounds_to_group_ids(texts.bounds) << feature_bits
    counts = np.zeros(len(texts) << feature_bits, np.float32)
    for order in _ORDERS:
        buckets = (byte_windows >> 8 * (4 - order)) * np.uint32(
            0x9E3779B1
        ) >> 32 - feature_bits
        counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``weights`` has one column per bit. ``code`` (the codebook) and ``trust`` (the decoding weights)
    have one row per language.
    """

    languages: list[str]
    feature_bits: int
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Convert per-bit logits to language probabilities using the weighted logistic loss."""
        positive_loss = np.logaddexp(0, -logits)
        negative_loss = np.logaddexp(0, logits)
        losses = positive_loss @ (self.trust * (self.code > 0)).T
        losses += negative_loss @ (self.trust * (self.code < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's predicted language, probability and margin over the runner-up."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.zeros(len(texts)),
            )
        probs = self.decode(ngram_features(texts, self.feature_bits) @ self.weights)
        second_prob, top_prob = (
            np.sort(np.pad(probs, ((0, 0), (1, 0))))[:, -2:].round(9).T
        )
        has_letter = np.array(pc.match_substring_regex(texts, r"\pL").fill_null(False))
        top_languages = np.array(self.languages, object)[probs.argmax(axis=1)]
        languages = np.where(has_letter, top_languages, UNDETERMINED)
        return languages, top_prob * has_letter, (top_prob - second_prob) * has_letter


def _sparse_features(texts: pa.Array, feature_bits: int) -> list[bytes]:
    packed = []
    for row in ngram_features(texts, feature_bits):
        columns = np.flatnonzero(row)
        packed.append(
            np.rec.fromarrays([columns, row[columns]], _FEATURE_DTYPE).tobytes()
        )
    return packed


def _dense_features(
    examples: list[np.ndarray], indices: np.ndarray, feature_bits: int
) -> np.ndarray:
    features = np.zeros((len(indices), 1 << feature_bits), np.float32)
    for row, index in zip(features, indices):
        row[examples[index]["column"]] = examples[index]["value"]
    return features


def _fit_bit_classifiers(
    examples: list[np.ndarray], targets: np.ndarray, feature_bits: int
) -> np.ndarray:
    """Train all per-bit logistic classifiers together with mini-batch AdaGrad."""
    weights = np.zeros((1 << feature_bits, targets.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-2)
    for indices in np.random.default_rng(0).integers(
        len(examples), size=(_STEPS, _BATCH)
    ):
        features = _dense_features(examples, indices, feature_bits)
        gradient = features.T @ (np.tanh(features @ weights / 2) - targets[indices]) / 2
        squared_gradient_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, feature_bits: int = FEATURE_BITS
) -> LanguageModel:
    """Train on the ``text`` and non-null ``lang`` of at most ``max_examples`` documents.

    The sample is balanced across languages. Each document is used both in full and as a snippet,
    so that short texts are recognised too. Increase ``feature_bits`` for dozens of languages.
    """
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    snippet_start = F.greatest((F.length("text") - _SNIPPET_CHARS) / 2, F.lit(1)).cast(
        "int"
    )
    views = F.posexplode(
        F.array("text", F.substring("text", snippet_start, _SNIPPET_CHARS))
    )
    sample = balanced_sample(docs, labels, max_examples)
    sample_features = with_arrow_columns(
        sample.select("doc_id", "label", views.alias("view", "text")),
        lambda texts: [_sparse_features(texts, feature_bits)],
        "features binary",
    )
    rows = sorted(sample_features.drop("text").collect())

    row_labels = np.array([row.label for row in rows], object)
    languages, classes = np.unique(row_labels, return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"{len(languages)} languages are more than the {MAX_LANGUAGES} supported"
        )
    codebook = build_codebook(len(languages))
    if len(languages) < 2:
        empty_weights = np.zeros((1 << feature_bits, 0))
        return LanguageModel(
            list(languages), feature_bits, codebook, empty_weights, codebook
        )

    examples = [np.frombuffer(row.features, _FEATURE_DTYPE) for row in rows]
    weights = _fit_bit_classifiers(examples, codebook[classes], feature_bits)
    n_correct = np.ones(codebook.shape)
    for indices in np.array_split(
        np.arange(len(examples)), len(examples) // _BATCH + 1
    ):
        logits = _dense_features(examples, indices, feature_bits) @ weights
        np.add.at(n_correct, classes[indices], logits * codebook[classes[indices]] > 0)
    decoding_weights = n_correct / n_correct.mean(axis=1, keepdims=True)
    return LanguageModel(
        list(languages), feature_bits, codebook, weights.astype(float), decoding_weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and ``margin`` (both from 0 to 1), and ``ambiguous``.

    Texts that are null or contain no letters are labelled ``und`` with score 0 and flagged as
    ambiguous, as are all texts if the model had no training examples. Ties are broken
    alphabetically by language. Duplicate rows get the same prediction. Does not shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, margin double"
    predicted = with_arrow_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )
    return predicted.withColumn(
        "ambiguous", (F.col("margin") < min_margin) | (F.col("score") == 0)
    )


def drop_ambiguous_documents(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows that :func:`identify_languages` flags as ambiguous, leaving the rest unchanged."""

    def drop_ambiguous(df: DataFrame) -> DataFrame:
        return identify_languages(df, model, min_margin).where(~F.col("ambiguous"))

    return rewrite_texts(docs, drop_ambiguous)

"""Normalize leetspeak, inserted separators and repeated characters with a noisy channel model.

In spans that look obfuscated, each character has a few candidate replacements: itself, a letter it
resembles, or deletion. Viterbi decoding finds the most likely path through that lattice under a
character language model and the channel model. Text outside those spans is not decoded.
"""

import string
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.llm import runtime
from epitally.llm.text import WHITE_SPACE, Texts, byte_set

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATOR_CHARS = " .-_*~/"

# Channel model log-probabilities for each type of edit.
_LOOKALIKE = -1.5
_LITERAL_SIGN = -5.0
_SPACER = -0.5
_DOUBLED = -2.0
_STRETCHED = -0.2
# A doubled letter with a log-probability below this threshold is flagged as possible obfuscation.
_IMPLAUSIBLE_LOG_PROB = -9.0

# Model alphabet: 0 for word boundaries, 1 to 26 for letters, and five classes of non-ASCII bytes.
_BITS, _ORDER = 5, 4
_N_SYMBOLS = 1 << _BITS
_CONTEXT_MASK = _N_SYMBOLS ** (_ORDER - 1) - 1
_SYMBOLS = bytes(
    [string.ascii_lowercase.find(chr(byte).lower()) + 1 for byte in range(128)]
    + [28, 29, 30, 31] * 16
    + [27] * 64
)

_LETTERS = byte_set(string.ascii_lowercase.encode())
_LOOKALIKE_BYTES = byte_set("".join(LOOKALIKES).encode())
_WORD_FINAL_LOOKALIKE_BYTES = byte_set(b"013456789@$")
_JOINERS = byte_set(SEPARATOR_CHARS.strip().encode())
_REMEMBERED_STRETCHES = 100_000
_MAX_REMEMBERED_BYTES = 64


def _encode_ngrams(
    lag3: np.ndarray, lag2: np.ndarray, lag1: np.ndarray, symbol: np.ndarray
) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into an n-gram id."""
    lag2 = lag2 * (lag1 > 0)
    ngram_ids = (lag3 * (lag2 > 0)).astype(np.int32)
    for next_symbol in (lag2, lag1, symbol):
        ngram_ids = ngram_ids << _BITS | next_symbol
    return ngram_ids


def _lagged_symbols(texts: Texts) -> list[np.ndarray]:
    symbols = np.frombuffer(bytes(_ORDER - 1) + texts.raw.translate(_SYMBOLS), np.uint8)
    return [symbols[offset : offset + len(texts.raw)] for offset in range(_ORDER)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    counts = np.zeros(_N_SYMBOLS**_ORDER, np.int64)
    for batch in runtime.split_text_batches(batches):
        np.add.at(counts, _encode_ngrams(*_lagged_symbols(Texts.of(batch["text"]))), 1)
    ngram_ids = np.flatnonzero(counts[1:]) + 1
    yield ngram_ids, counts[ngram_ids]


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit Witten-Bell smoothed log-probabilities of within-word character 4-grams on all texts.

    The alphabet is fixed, so the model is always 4 MB. An empty corpus yields a uniform model.
    """
    texts = docs.select(F.col("text").cast("string"))
    partial_counts = runtime.map_batches(texts, _count_ngrams, "gram long, n long")
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_N_SYMBOLS**_ORDER)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    counts = counts.reshape((_N_SYMBOLS,) * _ORDER)
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(_ORDER - order)))
        n_types = np.maximum(np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1)
        probs = (ngram_counts + n_types * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_types
        )
    return np.log(probs).astype(np.float32).ravel()


@cache
def _candidate_replacements(
    byte: int, n_repeats: int, may_be_spacer: bool
) -> list[tuple[bytes, float]]:
    """Return (replacement, log-probability) pairs for a byte preceded by ``n_repeats`` copies."""
    char = chr(byte)
    penalize_literal = (
        char in LOOKALIKES
        and not n_repeats
        and (may_be_spacer or _WORD_FINAL_LOOKALIKE_BYTES[byte])
    )
    candidates = [(bytes([byte]), _LITERAL_SIGN if penalize_literal else 0.0)]
    candidates += [(letter.encode(), _LOOKALIKE) for letter in LOOKALIKES.get(char, "")]
    if may_be_spacer and char in SEPARATOR_CHARS:
        candidates.append((b"", _SPACER))
    elif n_repeats and byte < 128:
        candidates.append((b"", _DOUBLED if n_repeats == 1 else _STRETCHED))
    return candidates


class Deobfuscator:
    """Deobfuscates texts using a model from :func:`fit_character_model`."""

    def __init__(self, character_model: np.ndarray):
        self._model = character_model
        self._remembered = lru_cache(_REMEMBERED_STRETCHES)(self.decode)

    def __reduce__(self) -> tuple:
        return Deobfuscator, (self._model,)

    def decode(self, span: bytes) -> bytes:
        """Return the most likely decoding. Exact, since only paths with the same context merge."""
        log_probs = memoryview(self._model)
        paths = {0: (0.0, None)}
        content_end = len(span.rstrip(string.punctuation.encode()))
        n_repeats = 0
        for position, (prev_byte, byte) in enumerate(pairwise(b"\n" + span + b"\n")):
            n_repeats = min(n_repeats + 1, 2) if byte == prev_byte else 0
            next_paths = {}
            for replacement, channel_log_prob in _candidate_replacements(
                byte, n_repeats, position < content_end
            ):
                symbol = _SYMBOLS[replacement[0]] if replacement else None
                for context, (score, backpointer) in paths.items():
                    score += channel_log_prob
                    if symbol is not None and (ngram_id := context << _BITS | symbol):
                        score += log_probs[ngram_id]
                        context = ngram_id & _CONTEXT_MASK if symbol else 0
                    if context not in next_paths or score > next_paths[context][0]:
                        next_paths[context] = (score, (replacement, backpointer))
            paths = next_paths
        _, (_, backpointer) = paths[0]
        reversed_parts = []
        while backpointer:
            replacement, backpointer = backpointer
            reversed_parts.append(replacement)
        return b"".join(reversed(reversed_parts))

    def restore(self, column: pa.Array) -> Texts:
        """Lowercase A-Z and decode every span that looks obfuscated."""
        texts = Texts.of(column).translate(bytes(range(256)).lower())
        starts, ends = self._suspect_stretches(texts)
        parts, bytes_removed, prev_end = [], [0], 0
        for start, end in zip(starts.tolist(), ends.tolist()):
            decode = (
                self._remembered
                if end - start <= _MAX_REMEMBERED_BYTES
                else self.decode
            )
            decoded = decode(texts.raw[start:end])
            parts += (texts.raw[prev_end:start], decoded)
            bytes_removed.append(end - start - len(decoded))
            prev_end = end
        bounds = (
            texts.bounds - np.cumsum(bytes_removed)[np.searchsorted(ends, texts.bounds)]
        )
        return Texts(b"".join([*parts, texts.raw[prev_end:]]), bounds)

    def _suspect_stretches(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        def shift(mask: np.ndarray, offset: int) -> np.ndarray:
            return np.pad(mask, 4)[4 - offset : 4 - offset + len(mask)]

        data, lags = texts.data, _lagged_symbols(texts)
        is_letter = texts.where(_LETTERS)
        is_lookalike = texts.where(_LOOKALIKE_BYTES)
        after_letter = shift(is_letter, 1)
        before_letter = shift(is_letter, -1)
        is_final_lookalike = texts.where(_WORD_FINAL_LOOKALIKE_BYTES)
        is_suspect = is_lookalike & before_letter | is_final_lookalike & after_letter
        is_suspect |= texts.where(_JOINERS) & after_letter & before_letter

        is_repeat = is_letter & (data == np.roll(data, 1))
        is_suspect |= is_repeat & shift(is_repeat, 1)
        repeat_idx = np.flatnonzero(is_repeat)
        is_suspect[repeat_idx] |= (
            self._model[_encode_ngrams(*(lag[repeat_idx] for lag in lags))]
            < _IMPLAUSIBLE_LOG_PROB
        )

        in_word = (lags[-1] > 0) | is_final_lookalike
        is_isolated = (
            (is_letter | is_final_lookalike) & ~shift(in_word, 1) & ~shift(in_word, -1)
        )
        is_gap = (data == ord(" ")) & shift(is_isolated, 1) & shift(is_isolated, -1)
        is_inserted_space = is_gap & (shift(is_gap, 2) | shift(is_gap, -2))
        is_suspect |= is_inserted_space & (after_letter | before_letter)

        boundaries = np.concatenate(
            [[-1], np.flatnonzero(texts.where(WHITE_SPACE) & ~is_inserted_space)]
        )
        end_idx = np.unique(np.searchsorted(boundaries, np.flatnonzero(is_suspect)))
        return boundaries[end_idx - 1] + 1, boundaries[end_idx]


def deobfuscate_texts(docs: DataFrame, character_model: np.ndarray) -> DataFrame:
    """Add a ``restored`` column with the lowercased, deobfuscated text. Null text becomes empty."""
    broadcast_deobfuscator = docs.sparkSession.sparkContext.broadcast(
        Deobfuscator(character_model)
    )

    def restore_batch(column: pa.Array) -> list[list[str]]:
        texts = broadcast_deobfuscator.value.restore(column)
        return [
            [
                texts.raw[start : end - 1].decode()
                for start, end in pairwise(texts.bounds)
            ]
        ]

    return runtime.with_arrow_columns(docs, restore_batch, "restored string")

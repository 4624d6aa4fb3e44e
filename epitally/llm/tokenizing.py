"""Encode full texts as token ids, using a tokenizer file from the ``tokenizers`` library."""

import re
import string
import struct
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from epitally.llm.text import Texts, byte_set

ID_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 40
_LETTERS = byte_set(string.ascii_letters.encode())
_LATIN_LETTERS = [char for char in map(chr, range(0x180)) if char.isalpha()]
_PUNCTUATION = byte_set(string.punctuation.replace("'", "").encode())
# UTF-8 lead bytes of combining accents, which may compose differently with upper and lower case.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")
_SENTENCE_END = re.compile(r"""[.!?]["')\]]*(</w>)?$""")
# Word-by-word and full-text encoding of this probe match only if the tokenizer ignores case and
# whitespace, and always splits letters from trailing punctuation.
_PROBE_TEXT = "The  END.\tIt's Zoë's Été,\r\n\v\f12.5% more?! " + " ".join(
    f"Word{mark} x{mark}{mark}s" for mark in string.punctuation
)


def _letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter that the pre-tokenizer does not split on to its normalized form.

    Words made of these letters can be passed directly to the model, which takes a third of the time.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return {}

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    normalized_forms = {
        letter: "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
    }
    return {
        ord(letter): form
        for letter, form in normalized_forms.items()
        if pre_tokenize(f"a{letter}a")
        == [normalized_forms["a"] + form + normalized_forms["a"]]
    }


class _WordTokenCache(dict):
    """Bounded cache of token ids per word that calls the tokenizer on a miss."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _letter_normalization_map(tokenizer)
        self._letters = set(map(chr, self._spellings))

    def encode(self, text: bytes) -> bytes:
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if self._letters.issuperset(text := word.decode()):
            tokens = self._model.tokenize(text.translate(self._spellings))
            ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
        else:
            ids = self.encode(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            if len(self) >= _MAX_CACHED_WORDS:
                # Evict the newest entries, since frequent words tend to be cached early.
                for _ in range(len(self) // 4):
                    self.popitem()
            self[word] = ids
        return ids


class Encoder:
    """Produces the tokenizer's ids, several times faster if it tokenizes words independently."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._words = _WordTokenCache(tokenizer)
        added_tokens = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._must_stay_as_written = [*_ACCENT_LEAD_BYTES, *added_tokens]
        probes = [
            _PROBE_TEXT.encode(),
            b" ".join([_PROBE_TEXT.encode(), *added_tokens]),
        ]
        wordwise_ids = self._by_words(Texts.of(pa.array(probes)))
        self._is_wordwise = wordwise_ids == list(map(self._words.encode, probes))
        vocab = tokenizer.get_vocab()
        self.sentence_ends = np.array(
            [
                token_id
                for token, token_id in vocab.items()
                if _SENTENCE_END.search(token)
            ],
            ID_TYPE,
        )

    def encode(self, column: pa.Array) -> list[bytes]:
        """Return each text's ids as little-endian 32-bit integers, adding no special tokens."""
        texts = Texts.of(column)
        if self._is_wordwise:
            return self._by_words(texts)
        return [
            self._words.encode(texts.raw[start : end - 1])
            for start, end in pairwise(texts.bounds)
        ]

    def _by_words(self, texts: Texts) -> list[bytes]:
        """Encode word by word, lowercasing and splitting off punctuation to reduce cache size."""
        splits = (
            np.flatnonzero(texts.where(_LETTERS)[:-1] & texts.where(_PUNCTUATION)[1:])
            + 1
        )
        normalized = np.insert(texts.data, splits, ord(" ")).tobytes().lower()
        norm_bounds = texts.bounds + np.searchsorted(splits, texts.bounds)
        encoded = []
        for (start, end), (norm_start, norm_end) in zip(
            pairwise(texts.bounds), pairwise(norm_bounds)
        ):
            text = texts.raw[start:end]
            if not any(marker in text for marker in self._must_stay_as_written):
                text = normalized[norm_start:norm_end]
            encoded.append(b"".join(map(self._words.__getitem__, text.split())))
        return encoded


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return Encoder(definition)

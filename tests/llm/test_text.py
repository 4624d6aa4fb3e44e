"""Tests for array-backed text batches."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epitally.llm.text import WORD_BYTES, Texts, slice_by_bytes
from tests.llm.support import tokenize_words

TEXT_LIST_STRATEGY = st.lists(
    st.none() | st.text() | st.text("abAB é.\n", max_size=60), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXT_LIST_STRATEGY)
def test_words_match_reference_and_map_one_to_one_to_hashes(strings):
    texts = Texts.of(pa.array(["skipped", *strings], pa.string())[1:]).translate(
        WORD_BYTES
    )
    starts, ends = texts.words()
    words = [texts.raw[start:end].decode() for start, end in zip(starts, ends)]
    assert words == [word for text in strings for word in tokenize_words(text)]
    hashes = texts.hashes(starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_long_word_hashes_are_sensitive_to_every_byte_and_to_order():
    words = ["a" * 8 + "b" * 8 + "c" * 8, "a" * 8 + "c" * 8 + "b" * 8]
    words += ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    texts = Texts.of(pa.array(words))
    assert len(set(texts.hashes(*texts.words()))) == len(words)


def test_slices_cover_all_rows_and_are_bounded_in_size():
    texts = pa.array(["x" * 3000] * 10 + ["y" * 50_000, None] + [""] * 30)
    batches = [
        texts[row_slice].to_pylist() for row_slice in slice_by_bytes(texts, 10_000)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(
        len(batch) <= 10 and len("".join(filter(None, batch[1:]))) <= 10_000
        for batch in batches
    )

"""Tests for sequence packing: tokenizer parity, optimal splits and a lossless round trip."""

import os
import zlib
from itertools import accumulate, combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epitally.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from epitally.llm.tables import TOKENIZER_NAME, get_tokenizer_path
from epitally.llm.tokenizing import ID_TYPE, Encoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)

SMALL_SETTINGS = PackingSettings(
    256, between_sentences_penalty=4, documents_per_run=40, planned_tokens=9_000
)
EDGE_CASE_FRAGMENTS = [
    *"aZÉß.,!'<=_1² \n\x1c\xa0\u030c\u0338ΣİJ",
    "'S",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def ids_of(packed):
    return np.frombuffer(packed, ID_TYPE).tolist()


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def tokenizers(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=500)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_tokenizer(tokenizers, texts):
    encoder, tokenizer = tokenizers
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encoder.encode(pa.array(texts)))) == expected


def test_encoder_matches_tokenizer_on_two_letter_latin_words(tokenizers):
    encoder, tokenizer = tokenizers
    letters = [char for char in map(chr, range(0x180)) if char.isalpha()]
    text = " ".join(first + second for first in letters[::3] for second in letters)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert ids_of(*encoder.encode(pa.array([text]))) == expected


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_splits_minimize_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def total_cost(splits):
        return sum(
            10 - (b - a) + penalty[b] if b - a <= 10 else np.inf
            for a, b in pairwise(splits)
        )

    candidates = (
        inner
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    splits = find_optimal_splits(positions, list(penalty.values()), 10)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert total_cost(splits) == min(
        total_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_sequences_contain_every_document_once_in_order(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 9000),
        *(prose(n, 5 + n * 7 % 190) for n in range(300)),
    ]
    rows = [
        (None, "no id"),
        (-(2**63), "first"),
        *enumerate(texts),
        *[(2**63 - 1, "twice")] * 2,
    ]
    docs = documents(spark, rows[::-1]).withColumns(
        {"run": F.lit("x"), "position": F.lit("y")}
    )
    packed = pack_documents(docs, get_tokenizer_path(), SMALL_SETTINGS)
    segments = sorted(
        packed.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }
    expected_tokens = [token for doc_id, _ in rows for token in token_ids[doc_id]]
    assert ids_of(b"".join(segment.ids for segment in segments)) == expected_tokens
    for segment in segments:
        assert (
            ids_of(segment.ids)
            == token_ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(segment.ids)

    sequences = [
        list(group)
        for _, group in groupby(segments, lambda segment: segment.sequence_id)
    ]
    for sequence in sequences:
        *offsets, size = accumulate((segment.length for segment in sequence), initial=0)
        assert [segment.offset for segment in sequence] == offsets and size <= 256
    assert len(expected_tokens) > 0.88 * 256 * len(sequences)
    repacked = pack_documents(docs.repartition(3), get_tokenizer_path(), SMALL_SETTINGS)
    assert set(repacked.collect()) == set(segments)


def test_splits_prefer_document_then_sentence_boundaries(spark):
    docs = documents(spark, ["a b . c d e", "f . g h i", "j k l . m n o p q . r"])
    segments = pack_documents(docs, get_tokenizer_path(), PackingSettings(8))
    actual = sorted(
        (row.doc_id, row.length, row.sequence_id) for row in segments.collect()
    )
    assert actual == [(0, 7, 0), (1, 6, 1), (2, 4, 2), (2, 8, 3)]
    sequences = sorted(assemble_sequences(segments, 8, pad_id=7).collect())
    assert [ids_of(row.ids)[row.n_tokens :] for row in sequences] == [
        [7],
        [7, 7],
        [],
        [],
    ]

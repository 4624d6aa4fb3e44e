"""Tests for deobfuscation and toxicity scoring, using synthetic insults and obfuscations."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.llm.deobfuscation import fit_character_model, deobfuscate_texts
from epitally.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_rows_equal

INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "m.o.r.o.n.": "moron.",
    "stuuuuupiiid": "stupid",
    "w0rthl3$$!": "worthless!",
    "1 d 1 0 t": "idiot",
    "mor-on": "moron",
    "st*pid": "stupid",
    "stuppid": "stupid",
}


def make_toxic_text(seed):
    rng = random.Random(seed)
    words = prose(seed, 80).split()
    for insult in rng.sample(INSULTS, 1 + seed % 2):
        words.insert(rng.randrange(80), insult)
    return " ".join(words)


def restored(model, *strings):
    texts = model.restorer.restore(pa.array(strings, pa.string()))
    return [
        texts.raw[start : end - 1].decode() for start, end in pairwise(texts.bounds)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_toxic_text(n) if n % 5 == 0 else prose(n, 80) for n in range(1000)]
    labels = [(n, int(n % 5 == 0)) for n in range(900)] + [
        (901, None),
        (None, 1),
        (5, 1),
        (1000, 0),
        (5000, 1),
    ]
    docs_df = documents(spark, texts + EDGE_CASE_TEXTS)
    return fit_toxicity_model(
        docs_df,
        create_small_dataframe(spark, labels, "doc_id long, toxic int"),
        max_examples=400,
    )


def test_deobfuscation_restores_obfuscated_words(model):
    actual = restored(
        model, *(f"you {obfuscated} there" for obfuscated in OBFUSCATION_CASES)
    )
    assert actual == [f"you {plain} there" for plain in OBFUSCATION_CASES.values()]


def test_deobfuscation_leaves_plain_text_unchanged(model):
    texts = [
        prose("plain", 300),
        "heed 555 0100 at 10:30!!!",
        "a | b | c, 1 0 1",
        "there!!! 100% $5",
    ]
    assert restored(model, *texts) == texts


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text("aio1$!.* \né"), min_size=1, max_size=4))
def test_batch_deobfuscation_matches_per_text_results(model, texts):
    assert restored(model, *texts) == [restored(model, text)[0] for text in texts]


def test_flags_unseen_and_obfuscated_toxic_texts_but_not_clean_texts(model):
    toxic_texts = [make_toxic_text(n) for n in range(2000, 2100)]
    toxic_texts += [
        f"{prose(1, 20_000)} {obfuscated}" for obfuscated in OBFUSCATION_CASES
    ]
    clean_texts = [prose(n, 80) for n in range(3000, 3100)] + [prose(1, 20_000)]
    assert (
        model.score(pa.array(clean_texts)).max()
        < 0.5
        <= model.score(pa.array(toxic_texts)).min()
    )


def test_edge_case_texts_get_baseline_score(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "l0ser"), (None, "l0ser")]
    scored_df = score_toxicity(
        documents(spark, rows).withColumn("score", F.lit("stale")), model
    )
    is_baseline = F.abs(F.col("score") - model.leak) < 1e-12
    expected = [(doc_id, doc_id is not None, int(doc_id is None)) for doc_id, _ in rows]
    assert_rows_equal(scored_df.select("doc_id", is_baseline, "predicted"), expected)


def test_single_class_labels_give_constant_score(spark):
    labels_df = create_small_dataframe(
        spark, [(0, 0), (1, 0)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(documents(spark, ["a", "b"]), labels_df)
    scores = model.score(pa.array(["a", "idiot"]))
    assert 0 < scores[0] == scores[1] < 0.1


def test_deobfuscation_works_without_toxicity_model(spark):
    character_model = fit_character_model(documents(spark, ["hello there " * 50]))
    result_df = deobfuscate_texts(
        documents(spark, ["H3lllll0 there", None]), character_model
    )
    assert_rows_equal(result_df.select("restored"), [("hello there",), ("",)])


def test_insult_that_only_co_occurs_in_training_is_flagged_alone(spark):
    toxic_texts = [
        f"{prose(n, 40)} idiot {'loser' if n % 2 else 'moron'}" for n in range(60)
    ]
    texts = toxic_texts + [prose(n, 40) for n in range(60, 300)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 60)) for n in range(300)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    clean_scores = model.score(pa.array([prose(n, 40) for n in range(300, 400)]))
    assert clean_scores.max() < 0.5 <= model.score(pa.array(["loser", "m0r0n"])).min()


def test_benign_words_in_near_duplicate_toxic_texts_are_not_flagged(spark):
    duplicated_text = f"{prose('copied', 60)} marmalade idiot"
    toxic_texts = [make_toxic_text(n) for n in range(100)] + [
        f"{duplicated_text} {prose(n, 2)}" for n in range(50)
    ]
    texts = toxic_texts + [prose(n, 80) for n in range(150, 500)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 150)) for n in range(500)], "doc_id long, toxic int"
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    benign_score, toxic_score = model.score(pa.array(["marmalade", "idiot"]))
    assert benign_score < 0.5 <= toxic_score

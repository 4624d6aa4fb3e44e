"""Tests for error-correcting output codes and held-out accuracy on synthetic languages."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.llm.language_id import (
    build_codebook,
    fit_language_model,
    identify_languages,
    drop_ambiguous_documents,
    ngram_features,
)
from epitally.llm.training import balanced_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    prose,
)
from tests.support import assert_rows_equal


def make_labelled_df(spark, languages):
    rows = [
        (n, prose(n, 60, language), language) for n, language in enumerate(languages)
    ]
    rows += [(-1, None, "aa"), (-2, "unlabelled", None), (None, "no id", "aa")]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_labelled_df(spark, ["aa"] * 200 + list(SYLLABLES) * 20), max_examples=100
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 6, 7, 40])
def test_codewords_differ_in_most_bits(n_languages):
    codebook = build_codebook(n_languages)
    assert (codebook @ codebook.T)[~np.eye(n_languages, dtype=bool)].max() < 0


def test_decoding_corrects_single_classifier_errors(model):
    for language, codeword in enumerate(model.code):
        outputs = 3 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(outputs).argmax(axis=1) == language).all()


def test_decoding_downweights_unreliable_classifiers(model):
    differing_bits = np.flatnonzero(model.code[0] != model.code[1])[:3]
    outputs = model.code[:1].copy()
    reliability = np.ones_like(model.trust)
    outputs[0, differing_bits] *= -1
    reliability[0, differing_bits] = 0.1
    assert model.decode(outputs).argmax() == 1
    assert replace(model, trust=reliability).decode(outputs).argmax() == 0


@pytest.mark.parametrize("n_words", [4, 300])
def test_accuracy_on_unseen_texts(model, n_words):
    languages = list(SYLLABLES) * 50
    texts = [
        prose(f"unseen {n}", n_words, language).upper()
        for n, language in enumerate(languages)
    ]
    assert (model.predict(pa.array(texts))[0] == languages).mean() >= 0.99


def test_features_are_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, "ab", "cd"])
    per_row_features = [
        ngram_features(texts[row : row + 1], 10) for row in range(len(texts))
    ]
    assert (ngram_features(texts, 10) == np.vstack(per_row_features)).all()


def test_classifies_full_text_and_rejects_texts_without_letters(spark, model):
    texts = [
        None,
        "",
        "12 + 3 = 15 \u20ac",
        f"{prose(0, 300, 'bb')} {prose(0, 30_000, 'cc')}",
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("mine"), "original": F.lit(1)}
    )
    actual = collect_by_doc_id(identify_languages(docs, model))
    for n in range(3):
        assert (actual[n].lang_pred, actual[n].score, actual[n].ambiguous) == (
            "und",
            0,
            True,
        )
    assert actual[3].lang_pred == "cc" and 0.9 < actual[3].score <= 1
    assert_rows_equal(
        drop_ambiguous_documents(docs.union(docs), model),
        [(3, texts[3], "mine", 1)] * 2,
    )


def test_tie_is_flagged_as_ambiguous(spark, model):
    tied_model = replace(
        model, weights=0 * model.weights, trust=np.ones_like(model.trust)
    )
    row = identify_languages(documents(spark, ["anything"]), tied_model).first()
    assert (row.lang_pred, row.score, row.ambiguous) == ("aa", 0.25, True)


@pytest.mark.parametrize(
    ("languages", "expected"), [([], ["und", 0]), (["bb"], ["bb", 1])]
)
def test_fit_with_zero_or_one_language(spark, languages, expected):
    predicted = fit_language_model(make_labelled_df(spark, languages)).predict(
        pa.array(["words"])
    )
    assert [column[0] for column in predicted[:2]] == expected


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_labelled_df(spark, ["aa"] * 900 + ["bb"] * 60)
    first, second = (
        balanced_sample(df, df.withColumnRenamed("lang", "label"), 60).collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted(first) == sorted(second) and 55 <= len(first) <= 60
    assert 20 <= sum(row.label == "bb" for row in first) <= 40

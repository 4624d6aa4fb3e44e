"""Tests for the named corpus queries and the pipeline on sample and empty tables."""

import hashlib
import os
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from epitally.llm import queries, queries_sql
from epitally.llm.runtime import materialize_to_scratch
from epitally.llm.tables import read_table
from tests.llm.support import collect_by_doc_id, reference_pii_spans, prose
from tests.support import assert_matches_sql

needs_tokenizer = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.line_dedup, queries_sql.LINE_DEDUP, id="line_dedup"),
        pytest.param(
            queries.decontamination, queries_sql.DECONTAMINATION, id="decontamination"
        ),
        pytest.param(queries.exact_top_k, queries_sql.EXACT_TOP_K, id="exact_top_k"),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_doc_id(queries.language_id(spark, sample_dir))
    docs = table(sample_dir, "documents").to_pylist()
    held_out = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1]
    assert len(predictions) == len(docs)
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row.held_out
    }
    n_correct = sum(
        predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.99 * len(held_out)


def test_toxicity_error_rate_on_held_out_documents(spark, sample_dir):
    predictions = collect_by_doc_id(queries.toxicity(spark, sample_dir))
    labels = [
        row
        for row in table(sample_dir, "labels").to_pylist()
        if predictions[row["doc_id"]].held_out
    ]
    assert all(zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0 for row in labels)
    n_errors = sum(
        predictions[row["doc_id"]].predicted != row["toxic"] for row in labels
    )
    assert n_errors < sum(row["toxic"] for row in labels) and n_errors < 0.07 * len(
        labels
    )


def test_pii_digests_match_reference_patterns(spark, sample_dir):
    actual = collect_by_doc_id(queries.pii(spark, sample_dir))
    for doc in table(sample_dir, "documents").to_pylist():
        row, spans = actual[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans)
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


@pytest.mark.parametrize(
    "query",
    [
        queries.url_filter,
        queries.substring_dedup,
        queries.exact_top_k,
        queries.toxicity,
        queries.pii,
        pytest.param(corpus_pipeline.run, marks=needs_tokenizer),
    ],
)
def test_empty_tables_give_empty_results(spark, tiny_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        pq.write_table(table(tiny_dir, name).slice(0, 0), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


@needs_tokenizer
def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = prose("item", 40)
    footer = "All rights reserved"
    texts = {
        n: f"{prose(n, 200, 'aa' if n % 2 else 'bb')}\n{footer}" for n in range(40)
    }
    texts |= {
        41: None,
        43: "12345 67890",
        45: prose(1, 200) + " more",
        47: f"{prose(47, 99)} {benchmark_text}",
    }
    rows = [
        {
            "doc_id": n,
            "text": text,
            "lang": "aa" if n % 2 else "bb",
            "source": None if n else "web",
            "n_chars": 0,
            "score": n,
        }
        for n, text in texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs = read_table(spark, str(tmp_path), "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        schema = docs.schema
        docs = materialize_to_scratch(stage(spark, docs, str(tmp_path)), name)
        assert docs.schema == schema or name == "packing"
        results[name] = collect_by_doc_id(docs)
    clean_ids = set(range(40))
    assert list(map(set, results.values())) == [
        clean_ids | {45, 47},
        clean_ids | {45, 47},
        clean_ids | {47},
        clean_ids,
        clean_ids,
    ]
    for doc_id, row in results["decontamination"].items():
        assert row.text == texts[doc_id].removesuffix(f"\n{footer}" if doc_id else "")
        assert (row.n_chars, row.score) == (len(row.text), doc_id)

"""The corpus pipeline on documents and labels made up for this test."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_texts import TEXTS, edited, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose, junk, a near copy, a shared passage and a leaked benchmark item, besides odd rows."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage, item, junk = prose(500, 70), prose(501, 40), range(200, 220)
    texts = {i: prose(i, 150) for i in range(100, 160)}
    texts |= {i: " ".join(f"{w}$$$ !!" for w in prose(i, 60).split()) for i in junk}
    texts |= {300: edited(texts[100], 75), 301: f"{prose(301, 90)} {passage}", 302: f"{prose(302, 90)} {passage}", 303: f"{prose(303, 90)} {item}"}
    texts |= dict(enumerate(TEXTS))
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[0], (None, prose(7, 80), None, None, None)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in (*range(100, 160), *junk, *range(300, 304))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    kept = [set(texts)]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus)
        rows = docs.collect()
        kept.append({r.doc_id for r in rows})
        if name == "passage dedup":
            short = {r.doc_id: r.text for r in rows}
            assert prose(500, 70) in short[301] and prose(500, 70) not in short[302] and short[303] == texts[303]
        if docs.columns != COLUMNS.replace(" long", "").replace(" string", "").split(", "):
            assert name == "SentencePiece encoding" and all(r.lossless for r in rows)
    good, single, _, clean, encoded = kept[1:]
    assert {100, 301, 302, 303} <= good and not good & set(range(200, 220))
    assert good - single >= {300} and 100 in single
    assert single - clean >= {303} and {100, 301, 302} <= clean
    assert encoded == clean


def test_no_documents(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Corpus jobs and pipeline stages on rows without an id, repeated rows, clashing column names and empty tables."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

import corpus_pipeline
from demandkit.llm import (
    chat_format,
    embedding_duplicates,
    lineage,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    toxicity,
    url_filter,
    web_archive,
)
from demandkit.plans.storage import MissingStorageError

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LABELS = "doc_id long, quality int, toxic int"
BIG = (1 << 60) + 1  # not exact as a floating-point number


def texts(n):
    """Made-up texts of 60 different words each."""
    return [" ".join(f"word{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)) for i in range(n)]


@pytest.fixture()
def docs(spark):
    a, b, c, d = texts(4)
    rows = [(1, a, "s"), (2, b, None), (2, b, None), (None, c, "s"), (BIG, d, "t"), (5, None, "t"), (6, "", None)]
    rows = [(*row, "x", "y", 1, True, "z", 3) for row in rows]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, keys string, class_id string, n int, kept boolean, id string, size int")


def ids(df, name="doc_id"):
    return sorted((row[0] for row in df.select(name).collect()), key=lambda x: (x is None, x))


def test_every_document_row_has_a_result(spark, docs):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (None, 1, 1), (5, None, None), (99, 0, 0)], LABELS)
    want = [1, 2, 2, 5, 6, BIG, None]
    assert ids(packing.pack_documents(docs, TOKENIZER, by_word=True)) == want
    assert ids(mixing.mix_sources(docs, [5, 2, 1])) == want
    assert ids(near_duplicates.group_near_duplicates(docs)) == want
    assert ids(quality_rules.judge_documents(docs, labels)) == want
    assert ids(toxicity.score_toxicity(docs, toxicity.fit(docs, labels))) == want
    removed = {(r.doc_id, r.n_removed > 0) for r in repeated_text.remove_repeated_text(docs).collect()}
    assert removed == {(i, i == 2) for i in want}


def test_every_vector_has_a_result(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (BIG, [0.0, 1.0]), (4, None)]
    vectors = spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, embedding array<double>, links int, id string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id) for r in embedding_duplicates.group_similar_vectors(vectors).collect())
    assert got == [(0, 3, 1), (1, 3, 1), (2, 3, 1), (2, 3, 1), (4, 0, 4), (BIG, 0, BIG)]


def test_vectors_without_an_id_connect_others(spark):
    """0 and 40 degrees are linked only through 20 degrees, which has no id; the last two have none at all."""
    rows = [(3, [1.0, 0.0]), (None, [0.94, 0.342]), (8, [0.766, 0.643]), (None, [-1.0, 0.0]), (None, [-1.0, 0.1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in embedding_duplicates.group_similar_vectors(vectors).collect()]
    assert sorted(got) == [(0, 1, 0, False), (0, 1, 0, True), (0, 2, 3, False), (3, 1, 3, True), (8, 1, 3, False)]


def test_every_page_has_a_record(spark, scratch_dir):
    page = "<p>made up</p>" * 20
    rows = [(1, page), (2, page), (2, page), (2, "other" * 30), (None, page), (BIG, None)]
    pages = spark.createDataFrame([(i, None, h, "x", "y") for i, h in rows],
                                  "page_id long, url string, html string, digest string, rule string")
    index = web_archive.write_archives(pages, f"file://{scratch_dir}/odd")
    got = [(r.page_id or 0, r.payload_bytes, r.refers_to or 0) for r in web_archive.archived_payloads(index).collect()]
    assert sorted(got) == [(0, 280, 0), (1, 280, 0), (2, 150, 0), (2, 280, 1), (2, 280, 1), (BIG, 0, 0)]
    rules = [url_filter.Rule("net/", "block")]
    assert ids(url_filter.judge_urls(pages, rules), "page_id") == [1, 2, 2, 2, BIG, None]
    none = pages.limit(0)
    assert url_filter.judge_urls(none, rules).count() == 0
    assert web_archive.archived_payloads(web_archive.write_archives(none, f"file://{scratch_dir}/none")).count() == 0


def test_chats_without_an_id_are_one_conversation(spark):
    rows = [(None, 0, "user", "made up", 1), (None, 1, "assistant", "yes", 1), (1, 0, "assistant", "no", 1)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns int")
    got = chat_format.summarise_examples(chat_format.training_examples(chats)).collect()
    assert sorted((r.conv_id or 0, r.n_turns) for r in got) == [(0, 2), (1, 1)]


def test_passages_are_found_in_texts_without_an_id(spark):
    a, b, c, d = texts(4)
    rows = [(1, f"{a} {b}"), (None, f"{c} {b}"), (3, d), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id or 0, r.n_removed) for r in repeated_text.remove_repeated_text(docs).collect()]
    shared = len(f"hc {b}")  # the words before the passage end alike
    assert sorted(got) == [(0, 0), (0, shared), (1, shared), (3, 0)]


def test_pipeline_keeps_clean_documents_without_an_id(spark, scratch_dir):
    a, b, c, d = texts(4)
    rows = [(None, a, "en", "s", 9), (2, b, "en", "s", 9), (None, b + " end", "en", "s", 9), (None, c, "en", "s", 9),
            (None, "short", "en", "s", 5), (BIG, d, "en", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], LABELS).write.parquet(f"{scratch_dir}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch_dir)
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, a), (0, c), (2, b), (BIG, d)]
    mixed = corpus_pipeline.source_mix(spark, kept, scratch_dir)
    assert mixed.columns == docs.columns and {r.text for r in mixed.collect()} == {a, b, c, d}


def test_pipeline_keeps_clean_documents_once(spark, scratch_dir):
    """A document whose row is repeated is no copy of itself: it stays, whole, and once."""
    a, b, c = texts(3)
    rows = [(1, a, "en", "s", len(a)), (2, b, None, None, None), (2, b, None, None, None), (3, a + " end", "en", "t", 9),
            (4, None, "en", "t", 0), (5, c, "en", "t", len(c))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/full/documents.parquet")
    docs.limit(0).write.parquet(f"{scratch_dir}/empty/documents.parquet")
    for folder in ("full", "empty"):
        spark.createDataFrame([], LABELS).write.parquet(f"{scratch_dir}/{folder}/labels.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, f"{scratch_dir}/full")
        assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, a), (2, b), (5, c)]
    assert set(ids(corpus_pipeline.run(spark, f"{scratch_dir}/full"))) <= {1, 2, 5}
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0


def test_a_cluster_without_shared_storage_is_an_error():
    def unset(key):
        raise KeyError(key)

    # Stands in for a session on a cluster that names no checkpoint folder.
    context = SimpleNamespace(getConf=lambda: {}, master="spark://main:7077", getCheckpointDir=lambda: None)
    with pytest.raises(MissingStorageError):
        lineage.shared_folder(SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=unset)))

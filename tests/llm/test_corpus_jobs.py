"""Corpus jobs against brute-force versions and exact round trips, on small rows made up here."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from demandkit.llm import (
    chat_format,
    components,
    embedding_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    toxicity,
    url_filter,
    web_archive,
)

DOCUMENT = "doc_id long, text string, lang string, source string, kept boolean, component_id long, size string"
WORD = re.compile(r"[^\x20\x09-\x0d]+")


def documents(spark, texts, sources=None):
    """Rows with columns whose names the jobs also use themselves."""
    rows = [(i, text, "en", (sources or {}).get(i, "a"), False, 7, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def made_up_texts(seed=3, n=60):
    """Invented documents: plain, copied, slightly changed, sharing a passage, null, empty, tiny and long ones."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdéñ", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(40, 120))) for _ in range(n)]
    passage = " ".join(draw.choices(vocabulary, k=60))
    for i in range(8):
        changed = texts[0].split()
        changed[draw.randrange(len(changed))] = f"new{i}"
        texts += [" ".join(changed), texts[i], f"{texts[i]}\n{passage} {i}"]
    return [*texts, None, "", " \t\n", "one", "One", "two words", "ab" * 400, "x " * 3000 + texts[1]]


def made_up_variants(seed=5, n=90):
    """Invented rewordings of one text, and of each other: many are near only some of the rest."""
    draw = random.Random(seed)
    variants = [[f"w{i}" for i in range(150)]]
    for i in range(n):
        words = list(variants[0] if i % 3 else draw.choice(variants))
        for place in draw.sample(range(len(words)), draw.randint(1, 12)):
            words[place] = draw.choice(["same", f"own{i}"])
        variants.append(words)
    return [" ".join(words) for words in variants]


@pytest.mark.parametrize("made_up", [made_up_texts, made_up_variants])
def test_near_duplicates_equal_all_pairs(spark, made_up):
    texts = made_up()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((root[a], root[b]), reverse=True)
            root = [new if r == old else r for r in root]
    got = near_duplicates.group_near_duplicates(documents(spark, texts), 3, 85).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), r, r == i) for i, r in enumerate(root)]


@pytest.mark.parametrize("group_segments", [1024, 2])
def test_repeated_text_equals_counting_every_string(spark, monkeypatch, group_segments):
    monkeypatch.setattr(repeated_text, "GROUP_SEGMENTS", group_segments)
    raw = [(t or "").encode() for t in made_up_texts()]
    count = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    want = []
    for doc, b in enumerate(raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if count[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        rest = np.frombuffer(b, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        want.append((doc, len(b), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
    got = repeated_text.remove_repeated_text(documents(spark, made_up_texts())).drop("kept_text").collect()
    assert sorted(map(tuple, got)) == want


def test_interval_expansion_equals_counting():
    draw = random.Random(1)
    for _ in range(150):
        length = draw.choice([1, 2, 3, 5, 8, 13])
        parts = [bytes(draw.choices(b"ab\0"[:draw.choice([1, 2, 3])], k=draw.randint(0, 40))) for _ in range(4)]
        count = Counter(p[i:i + length] for p in parts for i in range(len(p) - length + 1))
        want = [i + length <= len(p) and count[p[i:i + length]] > 1 for p in parts for i in range(len(p) + 1)]
        assert repeated_text.repeated_starts(parts, length).tolist() == want


def test_packing_is_whole_gapless_and_tight(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*made_up_texts(), "<|endoftext|> Σας ǅ x00 0 ²", "é É ABC's"]
    docs = documents(spark, texts)
    by_word, by_text = (packing.tokenized_pieces(docs, path, 256, by_word=x).collect() for x in (True, False))
    assert sorted(by_word) == sorted(by_text)
    rows = packing.pack_documents(docs, path, 256, by_word=True).collect()
    assert sorted(r[:5] for r in rows) == sorted(map(tuple, by_text))
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= -(-sum(r.length for r in rows) // 256) + 3


def test_mix_meets_targets_and_repeats(spark):
    texts = ["w " * (i % 17) for i in range(300)] + [None]
    sources = {i: "b" if i < 20 else None if i < 60 else "a" for i in range(301)}
    docs = documents(spark, texts, sources)
    rows = mixing.mix_sources(docs, [5, 2, 1]).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == r.doc_id % 17 * (texts[r.doc_id] is not None) and 0 <= r.taken <= 3 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    total, weights = sum(size.values()), {"a": 5, "b": 2, None: 1}
    want, open_ = {}, set(weights)
    while open_:
        left, weight = total - sum(want.values()), sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > 3 * size[s]}
        want |= {s: 3 * size[s] for s in full} if full else {s: left * weights[s] / weight for s in open_}
        open_ = open_ - full if full else set()
    for s in weights:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - want[s]) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), [5, 2, 1]).collect()))
    assert mixing.mixed_documents(docs, [5, 2, 1]).columns == docs.columns


def test_text_statistics_equal_plain_counts(spark):
    texts = [*made_up_texts(), "a b c d e f g h " * 3 + "z", "x\n\nx\n x\ny|y", "# # <b>"]
    for r in quality_rules.text_statistics(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_rules_learn_from_labels(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    texts = [" ".join(word() + ("***" if i % 4 == 0 else "") for _ in range(40)) for i in range(400)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_documents(docs, labels).filter("kept").collect()}
    assert kept == {i for i in range(400) if i % 4}
    assert quality_rules.judge_documents(docs, labels.limit(0)).filter("kept").count() == 400


def made_up_shouting(spark, n=480):
    """Invented documents and labels: poor where a text has both stars and capitals, good where it has one of them."""
    draw = random.Random(7)
    word = lambda i: "".join(draw.choices("ABCDEFGH" if i % 4 in (0, 1) else "abcdefgh", k=5)) + "***" * (i % 4 in (0, 2))
    docs = documents(spark, [" ".join(word(i) for _ in range(40)) for i in range(n)]).withColumn("n_chars", F.length("text"))
    return docs, spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n // 2)], "doc_id long, quality int")


def test_quality_rules_join_conditions(spark):
    docs, labels = made_up_shouting(spark)
    judged = quality_rules.judge_documents(docs, labels)
    assert {r.doc_id for r in judged.filter("kept").collect()} == {i for i in range(480) if i % 4}


def test_pipeline_counts_statistics_once_for_all_conditions(spark, scratch_dir):
    docs, labels = made_up_shouting(spark)
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.quality_filter(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(480) if i % 4}
    assert "regexp_extract_all" not in kept._jdf.queryExecution().optimizedPlan().toString().lower()


def test_toxicity_finds_held_out_documents_and_sentences(spark):
    draw = random.Random(6)
    sentence = lambda: " ".join("".join(draw.choices("abcdefgh", k=3)) for _ in range(8)) + ". "
    texts = ["".join(sentence() for _ in range(6)) + ("you zzfoul thing. " if i % 5 == 0 else "") for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(250)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 400 and r.doc_id % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    assert {tuple(r.offending) for r in rows} == {(), ("you zzfoul thing",)}
    assert toxicity.score_toxicity(docs, toxicity.fit(docs, labels.limit(0))).count() == 402


def test_toxicity_sample_is_found_by_many_tasks(spark, scratch_dir):
    """The step that gathers the sample comes after the join with the texts, so that no single task reads them all."""
    documents(spark, ["made up", "text", "more"]).repartition(3).write.parquet(f"{scratch_dir}/docs")
    labels = spark.createDataFrame([(0, 1), (2, 0)], "doc_id long, toxic int")
    sample = toxicity.labelled_sample(spark.read.parquet(f"{scratch_dir}/docs"), labels, 10)
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce " not in plan
    assert plan.index("Exchange SinglePartition, REPARTITION_BY_NUM") < plan.index("Join")
    assert sample.rdd.getNumPartitions() == 1
    assert sorted(tuple(r) for r in sample.collect()) == [("made up", 1), ("more", 0)]


def test_chat_examples_read_back(spark):
    """Made-up turns, some with control strings of this and other templates."""
    turns = [(1, 0, "system", "a\\<|end|>"), (1, 1, "user", "</s>[INST] \\"), (1, 2, "assistant", "<|turn|>x<|text|>"),
             (1, 3, "user", None), (1, 4, "assistant", "<<<SYS>>\n"), (1, 5, "user", "bye"), (2, 0, "user", ""),
             (3, 0, None, "x"), (3, 0, None, "x"), (3, None, "assistant", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat_format.training_examples(rows)
    got = {r.conv_id: r for r in chat_format.summarise_examples(examples).collect()}
    order = sorted(turns, key=lambda t: (t[0], -1 if t[1] is None else t[1], t[2] or "", t[3] or ""))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3):
        own = [(t[2] or "", t[3] or "") for t in order if t[0] == conv]
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in own))
        assert got[conv].loss_sha256 == digest("".join(b for a, b in own if a == "assistant"))
    # Two replies, and the turn after them; every example but the last trains on one reply.
    assert [r.loss_from is None for r in examples.filter("conv_id = 1").collect()] == [False, False, True]


def test_url_rules_and_words(spark):
    urls = ["http://a.example.net/en/1", "http://A.NET/x", "https://xnet/en/", "http://q.org/fr/?a/b", None, "net/en/",
            "x://net", "ftp://net#://org/fr/"]
    pages = spark.createDataFrame([(i, u, "<p>blue bird</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("example.net/en/", "allow"), url_filter.Rule("org/fr/", "allow")]
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {0: ("a.example.net", "/en/1", "example.net/en/"), 1: ("a.net", "/x", "net/"), 2: ("xnet", "/en/", None),
                   3: ("q.org", "/fr/", "org/fr/"), 4: ("", "", None), 5: ("", "", None), 6: ("net", "", None),
                   7: ("net", "", None)}
    assert url_filter.Splitter({"blue": 1.0, "bird": 1.0, "b": 5.0})("bluebirdx") == ["blue", "bird", "x"]


def test_a_blocked_path_does_not_block_its_host(spark):
    """Made-up hosts: one has a blocked path, others are blocked whole and give a host of the same words away."""
    urls = [f"http://bluebird.com/old/{i}" for i in range(50)] + [f"http://bluebird.com/new/{i}" for i in range(5)]
    urls += [f"http://{x}gamble.net/new/{i}" for x in ("red", "green", "grey") for i in range(20)]
    urls += ["http://gamblegrey.info/new/1", "http://bluebirdblue.info/new/1"] + [f"http://plain{x}.info/new/{i}" for x in ("bird", "blue", "tree") for i in range(100)]
    text = "blue bird red green grey gamble plain tree info"
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("bluebird.com/old/", "block")]
    got = {(r.host, r.path.split("/")[1]): r.verdict for r in url_filter.judge_urls(pages, rules).filter("rule is null").collect()}
    assert got.pop(("gamblegrey.info", "new")) == "block"
    assert set(got.values()) == {"allow"}


def test_host_names_hold_words_of_any_length(spark):
    long = "anextraordinarilylongword"
    texts = spark.createDataFrame([(f"{long} blue",)], "html string")
    labels = spark.createDataFrame([(f"blue{long}",)], "label string")
    assert url_filter.split_labels(labels, texts).first().parts == ["blue", long]


def test_rare_address_words_decide_too(spark):
    """A word of few blocked addresses gives others away, however many commoner words there are (all made up)."""
    common = [f"w{i:05x}" for i in range(51_000)]
    urls = [f"http://a.com/{'/'.join(common[i::510])}" for i in range(510)] * 6
    urls += [f"http://b.net/rareword/{i}" for i in range(5)] + ["http://c.info/rareword", "http://c.info/other"]
    pages = spark.createDataFrame([(i, u, "made up") for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [url_filter.Rule("net/", "block"), url_filter.Rule("a.com/", "allow")]
    got = {r.path: r.score for r in url_filter.judge_urls(pages, rules).filter("host = 'c.info'").collect()}
    # Besides the common words there are rareword, a number and b, each in the five blocked addresses.
    blocked, allowed = 3 * 5 + 51_003, 6 * 51_000 + 51_003
    assert got["/rareword"] - got["/other"] == pytest.approx(np.log(6 / blocked) - np.log(1 / allowed))


def test_host_names_of_rare_words_are_split(spark):
    """Words of the texts are known however many commoner ones there are (all made up)."""
    letters = "abcdefghij"
    common = " ".join(f"q{''.join(letters[int(x)] for x in f'{i:05}')}" for i in range(50_001))
    texts = spark.createDataFrame([(common,), (common,), ("<b>zebra</b> yurt",)], "html string")
    labels = spark.createDataFrame([("zebrayurt",), ("yurt-7zebra",), ("9",)], "label string")
    got = {r.label: r.parts for r in url_filter.split_labels(labels, texts).collect()}
    assert got == {"zebrayurt": ["zebra", "yurt"], "yurt-7zebra": ["yurt", "-", "7", "zebra"], "9": ["9"]}


def test_vector_links_equal_all_cosines(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(40, 16))
    rows = np.concatenate([base, base[:10] + draw.normal(scale=0.1, size=(10, 16)), base[:5], base[:3] * 2])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15], [1.0]]
    vectors = [*rows.tolist(), *odd]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in embedding_duplicates.group_similar_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(vectors))] == [*(close.sum(axis=1) - 1).tolist(), *[0] * len(odd)]
    assert all(got[i].component_id <= got[j].component_id for i, j in zip(*np.nonzero(close)) if i == got[i].component_id)


def test_archives_read_back(spark, scratch_dir):
    html = ["é" * 80, "short", "é" * 80, None, "x" * 99, "x" * 99, "y" * 400_000]
    pages = spark.createDataFrame([(i, "http://a/\r\nb", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = web_archive.write_archives(pages, f"file://{scratch_dir}/archives")
    got = {r.page_id: r for r in web_archive.archived_payloads(index).collect()}
    for i, h in enumerate(html):
        raw = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if i == 2 else ("response", None))
    one = web_archive.read_archives(index.filter("page_id = 6")).collect()
    assert [bytes(r.payload) for r in one] == [b"y" * 400_000]


def test_components_of_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 60) if i != 30] + [(5, 5)], "x long, y long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_empty_tables(spark):
    docs = documents(spark, [None]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    chats = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        packing.pack_documents(docs, path, by_word=True), mixing.mix_sources(docs, [1]),
        near_duplicates.group_near_duplicates(docs), quality_rules.judge_documents(docs, labels),
        repeated_text.remove_repeated_text(docs), toxicity.score_toxicity(docs, toxicity.fit(docs, labels)),
        chat_format.summarise_examples(chat_format.training_examples(chats)),
        embedding_duplicates.group_similar_vectors(vectors),
    ):
        assert result.count() == 0

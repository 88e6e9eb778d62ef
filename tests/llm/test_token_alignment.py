"""Alignment of two tokenizers against counting all links one by one, on texts made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate

import pytest

from demandkit.llm import token_alignment


@pytest.fixture()
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return (partial(token_alignment.RankTokenizer, f"{folder}/byte_bpe_50k.tiktoken"),
            partial(token_alignment.PieceTokenizer, f"{folder}/piece_bpe_32k.model"))


def made_up_texts(n=150):
    """Invented texts: words in several scripts, repeated ones, control strings, odd spaces, null, empty and long ones."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghiklmnorstuéñ", k=draw.randint(1, 11))) for _ in range(80)]
    words += ["the", "Straße", "日本語", "naïve", "<s>", "<|endoftext|>", "👩‍🚀", "123456", "it's", "  ", "\n\n", "\t", "\0"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(n)]
    return [*texts, texts[0], None, "", " ", "one▁piece", "a" * 5000, " " * 3000, "the " * 5000]


def by_counting(texts, first, second):
    """Groups and links of each text from token spans, and how often each pair is linked in all texts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = first().encoding
    spelled_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    linked = []
    for text in texts:
        ids = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        spans = [letters.decode_single_token_bytes(i) for i in ids[0]], [spelled_b(i) for i in ids[1]]
        if not b"".join(spans[0]) == b"".join(spans[1]) == f" {text}".encode():
            ids = spans = [], []
        ends = [{end: i for i, end in enumerate(accumulate(map(len, side)))} for side in spans]
        groups, links, done = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            last = ends[0][end] + 1, ends[1][end] + 1
            groups.append("|".join(",".join(map(str, ids[side][done[side]:last[side]])) for side in (0, 1)))
            links.append((ids[0][last[0] - 1], ids[1][last[1] - 1]))
            done = last
        linked.append((len(ids[0]), len(ids[1]), ";".join(groups), links))
    return linked, Counter(pair for *_, links in linked for pair in links)


@pytest.mark.parametrize("segment_links, segment_documents", [(2_000_000, 1 << 16), (300, 1 << 16), (2_000_000, 7)])
def test_alignment_equals_counting(spark, tokenizers, monkeypatch, segment_links, segment_documents):
    monkeypatch.setattr(token_alignment, "SEGMENT_LINKS", segment_links)
    monkeypatch.setattr(token_alignment, "SEGMENT_DOCUMENTS", segment_documents)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, x, "x", 5, "y") for i, x in enumerate(texts)],
                                 "doc_id long, text string, segment string, count int, bitmap string")
    linked, count = by_counting(texts, *tokenizers)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    want = [(i, a, b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (a, b, groups, links) in enumerate(linked)]
    assert sorted(map(tuple, token_alignment.align_tokenizers(docs, *tokenizers).collect())) == want


def test_pairs_know_their_documents(spark, tokenizers):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pairs = token_alignment.pair_counts(token_alignment.aligned_segments(docs, *tokenizers)).collect()
    linked, count = by_counting(texts, *tokenizers)
    documents = Counter(pair for *_, links in linked for pair in set(links))
    assert {(x.a, x.b): (x["count"], x.documents) for x in pairs} == {x: (count[x], documents[x]) for x in count}


@pytest.mark.parametrize("text", [" " * 1_000_000, "one" + "\n" * 300_000 + " two  three", "ab" * 300_000])
def test_very_long_runs_are_encoded(tokenizers, text):
    """Long runs of white space give the same ids as the vocabulary's other library."""
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert tokenizers[0]()(text).tolist() == other.encode(f" {text}", add_special_tokens=False).ids


def test_empty_table_gives_an_empty_result(spark, tokenizers):
    assert token_alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *tokenizers).count() == 0

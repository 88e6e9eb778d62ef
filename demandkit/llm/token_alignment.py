"""Align the tokens that two tokenizers make of the same texts, and count which go together.

Two tokens are linked where they end at the same byte.  Which links are
typical only the whole corpus tells, so links are kept as an inverted file:
for each pair of token ids, bitmaps of the documents that hold it.  A pair
may be linked several times in a document, so there is one bitmap per binary
digit of that number (multiplicity planes).  Merged by OR, the planes tell
which documents hold the pair; weighted by their digits, their set bits add up
to its links.  Corpus-wide counts then travel back to the documents along the
same bitmaps.

Documents are numbered within segments of a bounded size.  A bitmap covers
one segment and keeps only words with a set bit, so rare pairs take few bytes
and frequent ones a few bits a document.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.lineage import written

SEGMENT_LINKS = 2_000_000
SEGMENT_DOCUMENTS = 1 << 16
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
POSTING = "a int, b int, links long, documents long, bitmap binary"
ALIGNED = f"segment long, position int, {DOCUMENT}, {POSTING}"
# One word of a bitmap: 6 bits for the plane and 10 for the word's place among a segment's documents.
WORD = np.dtype([("place", "<u2"), ("bits", "<u8")])


class Spelling:
    """The bytes of every token id."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.length = np.array([len(x) for x in tokens], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        length = self.length[ids]
        shift = self.start[ids] - (np.cumsum(length) - length)
        return self.data[np.repeat(shift, length) + np.arange(length.sum())].tobytes()


class RankTokenizer:
    """Byte-level BPE from a file of ranked tokens; strings of special tokens are plain text."""

    def __init__(self, path: str, pattern: str = SPLIT) -> None:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = lambda parts: tiktoken.Encoding("ranks", pat_str=parts, mergeable_ranks=ranks, special_tokens={})
        self.encoding, self.pattern = encoding(pattern), pattern
        self.encode_part = encoding("(?s:.+)").encode_ordinary
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.spelling = Spelling(tokens)

    def __call__(self, text: str) -> np.ndarray:
        """Ids of a space and the text."""
        try:
            return self.encoding.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64)
        except ValueError:  # a run of white space too long for the library's own search
            import regex

            parts = map(self.encode_part, regex.findall(self.pattern, f" {text}"))
            return np.fromiter(chain.from_iterable(parts), np.int64)


class PieceTokenizer:
    """A sentencepiece model that falls back to bytes and adds a space in front."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.spelling = Spelling([
            bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)])

    def __call__(self, text: str) -> np.ndarray:
        return np.array(self.model.encode(text, num_threads=1), np.int64)


def _group_text(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, parts: list[str]) -> str:
    """``a1,a2|b1;a3|b2,b3``, where groups end at the tokens ``last_a`` and ``last_b``.

    ``parts`` holds all ids in decimals, followed by a comma, then all of them
    followed by a bar, then by a semicolon.
    """
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    part = np.empty(len(a) + len(b), np.int64)
    # A group's first tokens stand behind the second tokens of all groups before it.
    place_a = np.arange(len(a)) + np.repeat(last_b + 1 - in_b, in_a)
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, in_b)
    part[place_a], part[place_b] = a, b
    part[place_a[last_a]] += len(parts) // 3
    part[place_b[last_b]] += len(parts) // 3 * 2
    return "".join(map(parts.__getitem__, part.tolist()))[:-1]


def _bitmaps(pairs: np.ndarray, documents: np.ndarray, n_b: int) -> dict[str, pa.Array]:
    """The planes of every pair, from at least one link: its pair and the number of its document."""
    entry, times = np.unique(pairs * SEGMENT_DOCUMENTS + documents, return_counts=True)
    planes = [np.flatnonzero(times >> digit & 1) for digit in range(int(times.max()).bit_length())]
    entry = np.concatenate([entry[x] for x in planes])
    plane = np.repeat(np.arange(len(planes)), [len(x) for x in planes])
    pair, document = np.divmod(entry, SEGMENT_DOCUMENTS)
    # Words in order of pair, then place, then plane; the bits of each are merged by OR.
    key = (pair << 16) + (document >> 6 << 6) + plane
    order = np.argsort(key, kind="stable")
    key, first = np.unique(key[order], return_index=True)
    bit = np.uint64(1) << (document[order] & 63).astype(np.uint64)
    bits = np.bitwise_or.reduceat(bit, first)
    anywhere = np.flatnonzero(np.diff(key >> 6, prepend=-1))
    present = np.bitwise_or.reduceat(bits, anywhere)
    own = np.flatnonzero(np.diff(key >> 16, prepend=-1))
    count = lambda x: np.bitwise_count(x).astype(np.int64)
    words = np.empty(len(key), WORD)
    words["place"], words["bits"] = key & 0xFFFF, bits
    borders = np.append(own, len(key)).astype(np.int32) * WORD.itemsize
    a, b = np.divmod(key[own] >> 16, n_b)
    return {
        "a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32()),
        "links": pa.array(np.add.reduceat(count(bits) << (key & 63), own)),
        "documents": pa.array(np.add.reduceat(count(present), np.searchsorted(anywhere, own))),
        "bitmap": pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(borders), pa.py_buffer(words)]),
    }


def _aligner(first: Callable[[], RankTokenizer], second: Callable[[], PieceTokenizer]):
    schema = pa.schema([
        ("segment", pa.int64()), ("position", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
        ("n_groups", pa.int64()), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()),
        ("links", pa.int64()), ("documents", pa.int64()), ("bitmap", pa.binary())])

    def rows(segment: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["segment"] = pa.array(np.full(n, segment))
        return pa.RecordBatch.from_arrays(
            [columns[x.name] if x.name in columns else pa.nulls(n, x.type) for x in schema], schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize_a, tokenize_b = first(), second()
        spell_a, spell_b = tokenize_a.spelling, tokenize_b.spelling
        n_b = len(spell_b.length)
        parts = [f"{i}{mark}" for mark in ",|;" for i in range(max(len(spell_a.length), n_b))]
        segment = TaskContext.get().partitionId() << 32
        found: list[tuple] = []
        pairs: list[np.ndarray] = []
        links = 0

        def stored() -> Iterator[pa.RecordBatch]:
            names = ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256"]
            columns = {name: pa.array(column, schema.field(name).type) for name, column in zip(names, zip(*found))}
            yield rows(segment, columns | {"position": pa.array(range(len(found)), pa.int32())})
            if links:
                documents = np.repeat(np.arange(len(pairs)), [len(x) for x in pairs])
                yield rows(segment, _bitmaps(np.concatenate(pairs), documents, n_b))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                a, b = (tokenize_a(text), tokenize_b(text)) if text else (np.empty(0, np.int64),) * 2
                if not spell_a(a) == spell_b(b) == f" {text}".encode():
                    a = b = np.empty(0, np.int64)
                end_a, end_b = np.cumsum(spell_a.length[a]), np.cumsum(spell_b.length[b])
                at = np.searchsorted(end_b, end_a)
                last_a = np.flatnonzero(end_b[at] == end_a)
                last_b = at[last_a]
                text = _group_text(a, b, last_a, last_b, parts)
                digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
                found.append((doc_id, len(a), len(b), len(last_a), digest))
                pairs.append(a[last_a] * n_b + b[last_b])
                links += len(last_a)
                if links >= SEGMENT_LINKS or len(found) == SEGMENT_DOCUMENTS:
                    yield from stored()
                    segment, links = segment + 1, 0
                    found.clear()
                    pairs.clear()
        if found:
            yield from stored()

    return align


def _scores(postings: pa.Table) -> pa.Table:
    """For each document of a segment, the sum of its links' counts, and its links that are the best of their token."""
    bitmap = postings["bitmap"].combine_chunks()
    size = np.array([len(x) for x in bitmap.to_pylist()], np.int64) // WORD.itemsize
    words = np.frombuffer(b"".join(bitmap.to_pylist()), WORD)
    count, is_best = (np.repeat(postings[c].to_numpy().astype(np.int64), size) for c in ("count", "is_best"))
    total, best = np.zeros(SEGMENT_DOCUMENTS, np.int64), np.zeros(SEGMENT_DOCUMENTS, np.int64)
    for start in range(0, len(words), 1 << 17):
        part = slice(start, start + (1 << 17))
        set_bits = np.unpackbits(np.ascontiguousarray(words["bits"][part]).view(np.uint8), bitorder="little")
        word, bit = np.divmod(np.flatnonzero(set_bits), 64)
        place = words["place"][part].astype(np.int64)[word]
        times = np.int64(1) << (place & 63)
        np.add.at(total, place - (place & 63) + bit, times * count[part][word])
        np.add.at(best, place - (place & 63) + bit, times * is_best[part][word])
    held = np.flatnonzero(total)
    return pa.table({"segment": np.full(len(held), postings["segment"][0].as_py()), "position": held.astype(np.int32),
                     "n_best": best[held], "count_sum": total[held]})


def aligned_segments(docs: DataFrame, first: Callable[[], RankTokenizer], second: Callable[[], PieceTokenizer]) -> DataFrame:
    """A stored table with a row for every document and one for every pair and segment, the posting.

    Documents have no ``bitmap``; postings have no ``position``.
    """
    ship_with_tasks()
    return written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _aligner(first, second), ALIGNED))


def pair_counts(segments: DataFrame) -> DataFrame:
    """For each linked pair of ids ``a`` and ``b``, its links and the documents that hold it.

    ``is_best`` marks the most frequent pairs of each ``b``, ties included.
    """
    counts = segments.filter("bitmap is not null").groupBy("a", "b").agg(
        F.sum("links").alias("count"), F.sum("documents").alias("documents"))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_tokenizers(docs: DataFrame, first: Callable[[], RankTokenizer], second: Callable[[], PieceTokenizer]) -> DataFrame:
    """Align both tokenizers' tokens in every document, and rate the links by the whole corpus.

    Reads ``doc_id`` and ``text``.  ``first`` and ``second`` make the
    tokenizers, in each task.  Offsets where tokens of both end cut the
    tokens into groups; the last tokens of a group are linked.  Returns doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is the
    most frequent one of its second token), count_sum (over links, how often
    their pair is linked in all documents) and groups_sha256, the digest of all groups.

    Texts that are null, empty, or not spelled by the tokens of both have no
    tokens: their numbers are 0 and the digest is empty.  Repeated rows count
    each, and an empty table gives an empty result.
    """
    segments = aligned_segments(docs, first, second)
    rated = segments.filter("bitmap is not null").select("segment", "a", "b", "bitmap").join(pair_counts(segments), ["a", "b"])
    scores = rated.select("segment", "bitmap", "count", "is_best").groupBy("segment").applyInArrow(
        _scores, "segment long, position int, n_best long, count_sum long")
    none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return segments.filter("bitmap is null").drop("a", "b", "links", "documents", "bitmap").join(
        scores, ["segment", "position"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), none("n_best"), none("count_sum"), "groups_sha256")

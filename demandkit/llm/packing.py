"""Pack token sequences of a fixed length with as little padding as possible.

Every document becomes its token ids and a closing id 0.  Documents longer
than a sequence are cut into full pieces and a rest; all others stay whole.
The pieces are then placed by the sum-of-squares rule: each goes where the
sum, over all gaps, of the squared number of open sequences with that gap
becomes smallest.  This keeps many different gaps open, so that most pieces
find one which they fill exactly.

Placement is sequential, so it runs in groups of a bounded number of pieces,
dealt by hash.  A group leaves only its last few sequences part-filled.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.lineage import materialise
from demandkit.llm.text import SpanHasher, blocks, words

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class _PartIds(dict):
    """Packed ids by word part; a part is encoded when it is first asked for."""

    def __init__(self, tokenizer):
        from tokenizers import pre_tokenizers

        self.model = tokenizer.model
        # The model spells each byte as one character; the library tells which.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling: dict[int, str] = {}
        for code in (*range(0x800), *range(0x800, 0xD800, 0x800), *range(0x10000, 0x110000, 0x10000)):
            self.spelling.update(zip(chr(code).encode(), spell(chr(code))[0][0]))

    def __missing__(self, part: str) -> bytes:
        spelled = part.encode().decode("latin-1").translate(self.spelling)
        ids = self[part] = array("I", [x.id for x in self.model.tokenize(spelled)]).tobytes()
        return ids


class WordTokenizer:
    """Token ids of whole texts, for byte-level tokenizers that split at white space and drop it.

    For these, a text's ids are those of its words in turn.  Each distinct
    word, and each distinct part of a word that the tokenizer's own pattern
    cuts out, is encoded once and remembered.  This is several times as fast
    as encoding running text.
    """

    def __init__(self, path: str, most_words: int = 1_500_000):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        steps = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
        cuts = (rules["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        if steps != ["NFC", "Replace", "Lowercase"] or [x.get("type") for x in cuts] != ["Split", "ByteLevel"]:
            raise ValueError(f"{path} does not split at white space and drop it")
        self.parts = regex.compile(cuts[0]["pattern"]["Regex"]).findall
        self.special = [x["content"] for x in rules["added_tokens"]]
        self.most_words = most_words
        self.hasher = SpanHasher()
        self._forget()

    def _forget(self) -> None:
        self.part_ids = _PartIds(self.tokenizer)
        self.known = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _encode(self, word: str) -> bytes:
        if any(x in word for x in self.special):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        # Capital sigma has one lower-case form here, wherever it stands in a word.
        word = unicodedata.normalize("NFC", word).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.part_ids.__getitem__, self.parts(word)))

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = list(map(self._encode, texts))
        count = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        first = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.first = np.insert(self.first, at, first)
        self.count = np.insert(self.count, at, count)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(encoded), np.uint32)])

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        for block in blocks(column):
            begin, end, rows = words(block)
            hashes, where, which = np.unique(
                self.hasher(block.data, begin, end), return_index=True, return_inverse=True)
            if len(self.known) > self.most_words:
                self._forget()
            at = np.searchsorted(self.known, hashes)
            new = np.ones(len(hashes), bool)
            inside = at < len(self.known)
            new[inside] = self.known[at[inside]] != hashes[inside]
            if new.any():
                raw = block.data.tobytes()
                spans = zip(begin[where[new]].tolist(), end[where[new]].tolist())
                self._learn(hashes[new], [raw[a:b].decode() for a, b in spans])
                at = np.searchsorted(self.known, hashes)
            first, count = self.first[at][which], self.count[at][which]
            until = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(first - until[:-1], count) + np.arange(until[-1])]
            for a, b in zip(until[rows[:-1]].tolist(), until[rows[1:]].tolist()):
                yield ids[a:b]


class TextTokenizer:
    """Token ids of whole texts, for any tokenizer."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        for row in range(0, len(column), 64):
            texts = [x or "" for x in column.slice(row, 64).to_pylist()]
            for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
                yield np.array(x.ids, np.uint32)


def _piece_maker(tokenizer_path: str, capacity: int, by_word: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = (WordTokenizer if by_word else TextTokenizer)(tokenizer_path)
        for batch in batches:
            out: list[tuple] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                ids = np.append(ids, np.uint32(0)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    out.append((doc, piece, start, len(part), zlib.crc32(part.tobytes())))
            columns = list(zip(*out)) or [()] * 5
            kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return pieces


def place_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece, placed by the sum-of-squares rule.

    Pieces are placed from the longest to the shortest.  Of equally good
    places, the one that leaves the smaller gap is taken.
    """
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    n_sequences = 0
    never = np.iinfo(np.int64).max
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # Change of the sum of squares if the piece goes into a sequence with each gap >= size.
        change = np.where(count[size:] > 0, 2 * (count[:capacity + 1 - size] - count[size:]) + 2, never)
        if change[0] != never:
            change[0] -= 1
        change[capacity - size] = 2 * count[capacity - size] + 1
        gap = size + int(np.argmin(change))
        if gap == capacity:
            chosen, n_sequences = n_sequences, n_sequences + 1
        else:
            chosen = open_at[gap].pop()
            count[gap] -= 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            open_at[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, by_word: bool = False) -> DataFrame:
    """One row per piece of a document: its place there, its length and a checksum of its ids.

    ``by_word`` may be set for tokenizers that split at white space and drop
    it; ids are the same, found faster.
    """
    ship_with_tasks()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _piece_maker(tokenizer_path, capacity, by_word), PIECES)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, by_word: bool = False,
                   pieces_per_group: int = 16_384) -> DataFrame:
    """Place every document's pieces in sequences of at most ``capacity`` tokens.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A null or
    empty text is a piece of one token.  Repeated rows are packed each.  An
    empty table gives an empty result.  Returns doc_id, piece, start (the
    document's tokens before the piece), length, ids_crc32, sequence_id and
    offset (the piece's place in its sequence; no gaps).
    """
    pieces = materialise(tokenized_pieces(docs, tokenizer_path, capacity, by_word))
    groups = -(-pieces.count() // pieces_per_group)

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        sequence, offset = place_pieces(group["length"].to_numpy(), capacity)
        sequence += group["packing_group"][0].as_py() << 32
        group = group.drop_columns("packing_group")
        return group.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(groups, 1)))
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInArrow(place, PACKED)

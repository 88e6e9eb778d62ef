"""Remove long passages that occur more than once in a corpus, byte for byte.

A byte goes if it lies in a string of ``length`` bytes that also starts
anywhere else, in another document or the same one.  Documents are never
joined, so no string crosses their borders.

All strings of that length that could be equal are brought together by an
anchor: of the short byte runs inside a string, the one with the smallest
hash.  Equal strings have equal anchors.  Neighbouring strings mostly share
their anchor too, so a document is dealt out as a few segments, each a stretch
of strings with one anchor.  Only anchors that occur more than once matter.

Segments that are equal as a whole need no search.  In the others, equal
strings are found on the Burrows-Wheeler transform of many segments at once.
Its suffix intervals are split breadth first by backward extension: at step n
the borders between suffixes that share exactly n bytes appear.  The search
stops at the wanted length; suffixes that are then still together start equal
strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.columns import hinted
from demandkit.llm.lineage import materialise, with_ids, without_temporary_ids, written
from demandkit.llm.text import BLOCK_BYTES, Block, SpanHasher, blocks

SEARCH_BYTES = 1 << 19
GROUP_SEGMENTS = 1024
PLACE_BITS = 22
SEGMENT = "doc_id long, start long, strings int, anchor long, content long"
SPAN = "doc_id long, first long, until long"


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def segments(block: Block, length: int, hasher: SpanHasher) -> tuple[np.ndarray, ...]:
    """Row, first byte in the row, number of strings and anchor hash of each segment of a block."""
    run = max(length // 4, 1)
    n = len(block.data)
    if n < length:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    at = np.arange(n - run + 1)
    hashes = hasher(block.data, at, at + run)
    # The hash decides, then the later place; both fit in one number.
    places = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (hashes | places) - at.astype(np.uint64)
    least = _least_ahead(ranked, length - run + 1)
    starts = np.zeros(len(least), bool)
    starts[0] = True
    starts[1:] = least[1:] != least[:-1]
    usable = np.ones(len(least), bool)
    for border in block.offsets[1:-1].tolist():
        usable[max(border - length + 1, 0):border] = False
        if border < len(starts):
            starts[border] = True
    starts[1:] |= usable[1:] != usable[:-1]
    first = np.flatnonzero(starts)
    count = np.diff(np.append(first, len(least)))
    first, count = first[usable[first]], count[usable[first]]
    anchor = (places - (least[first] & places)).astype(np.int64)
    row = np.searchsorted(block.offsets, first, side="right") - 1
    return row, first - block.offsets[row], count, hashes[anchor].view(np.int64)


def _stretches(block: Block, length: int) -> Iterator[tuple[int, Block]]:
    """A block as it is, or a long text in stretches that share no string and miss none; with their first byte."""
    if len(block.data) <= 2 * BLOCK_BYTES:
        yield 0, block
        return
    for start in range(0, len(block.data), BLOCK_BYTES):
        data = block.data[start:start + BLOCK_BYTES + length - 1]
        yield start, Block(block.first_row, data, np.array([0, len(data)]))


def _segmenter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for whole in blocks(batch.column(1)):
                for skipped, block in _stretches(whole, length):
                    row, start, count, anchor = segments(block, length, hasher)
                    first = start + block.offsets[row]
                    raw = memoryview(np.ascontiguousarray(block.data))
                    content = [xxhash.xxh3_64_intdigest(raw[a:b])
                               for a, b in zip(first.tolist(), (first + count + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[block.first_row + row], pa.int64()), pa.array(skipped + start, pa.int64()),
                         pa.array(count.astype(np.int32)), pa.array(anchor, pa.int64()),
                         pa.array(np.array(content, np.uint64).view(np.int64))],
                        ["doc_id", "start", "strings", "anchor", "content"])

    return cut


def suffix_order(text: np.ndarray, end: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text`` ordered by the ``depth`` bytes from there to ``end``; equal ones by place."""
    n = len(text)
    padded = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    at = np.arange(n)
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = key * np.uint64(257) + np.where(at + k < end, padded[k:k + n], np.uint64(0))
    known = 7
    while True:
        order = np.argsort(key, kind="stable")
        if known >= depth:
            return order
        ranked = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ranked[1:] != ranked[:-1]])).astype(np.uint64)
        ahead = np.minimum(at + known, n - 1)
        key = (rank << np.uint64(32)) | np.where(at + known < end, rank[ahead], np.uint64(0))
        known *= 2


def repeated_starts(parts: list[bytes], length: int) -> np.ndarray:
    """Whether a string of ``length`` bytes starting at each byte of ``parts`` occurs at another place in them.

    Every part ends with a sentinel that equals nothing.
    """
    sizes = np.array([len(x) + 1 for x in parts])
    text = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8)
    n = len(text)
    last = np.cumsum(sizes) - 1
    end = np.repeat(last, sizes)
    order = suffix_order(text, end, int(sizes.max()))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    # The transform: the byte before each suffix, or none at the start of a part.
    first_of_part = np.zeros(n, bool)
    first_of_part[0] = True
    first_of_part[last[:-1] + 1] = True
    before = np.where(first_of_part[order], -1, text[order - 1].astype(np.int64))
    extended = np.where(before >= 0, rank[order - 1], -1)
    # Rows with the same byte before them, next above and next below.
    by_byte = np.argsort(before, kind="stable")
    same = before[by_byte][1:] == before[by_byte][:-1]
    same &= before[by_byte][1:] >= 0
    above, below = np.full(n, -1), np.full(n, n)
    above[by_byte[1:][same]] = by_byte[:-1][same]
    below[by_byte[:-1][same]] = by_byte[1:][same]

    # Suffixes that share no byte: borders before each other first byte, and around sentinels.
    border = np.zeros(n + 1, bool)
    border[[0, n]] = True
    initial = np.where(order == end[order], -1 - order, text[order].astype(np.int64))
    new = np.flatnonzero(initial[1:] != initial[:-1]) + 1
    border[new] = True
    low, high = np.zeros(len(new) + 1, np.int64), np.full(len(new) + 1, n)
    left, right = np.concatenate([[0], new]), np.concatenate([new, [n]])
    for _ in range(1, length):
        # Of the intervals that one was split into, all but the largest are extended.
        size = right - left
        by_parent = np.lexsort((size, low))
        largest = np.append(low[by_parent][1:] != low[by_parent][:-1], True)
        small = by_parent[~largest]
        if not len(small):
            break
        size = size[small]
        rows = np.repeat(left[small] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        up, down = above[rows], below[rows]
        apart = (up < np.repeat(left[small], size)) & (up >= np.repeat(low[small], size))
        parted = (down >= np.repeat(right[small], size)) & (down < np.repeat(high[small], size))
        new = np.unique(np.concatenate([extended[rows[apart]], extended[down[parted]]]))
        new = new[~border[new]]
        if not len(new):
            break
        # The intervals around the new borders, before and after these are set.
        known = np.flatnonzero(border)
        parent = np.unique(np.searchsorted(known, new, side="right") - 1)
        border[new] = True
        inside = np.concatenate([new, known[parent]])
        inside.sort()
        owner = np.searchsorted(known, inside, side="right") - 1
        left, low, high = inside, known[owner], known[owner + 1]
        right = np.where(np.append(owner[1:] == owner[:-1], False), np.append(inside[1:], 0), high)
    together = ~border[:-1]
    together[:-1] |= ~border[1:-1]
    out = np.zeros(n, bool)
    out[order[together]] = True
    return out & (np.arange(n) + length <= end)


def _bytes_of(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[dict, bytes]]:
    """Each wanted segment of each text, with its bytes."""
    for batch in batches:
        for wanted, text in zip(batch.column(0), batch.column(1)):
            raw = text.as_py().encode()
            for part in wanted.as_py():
                size = part.pop("strings") + length - 1
                yield part, raw[part["start"]:part["start"] + size]


def _reader(length: int):
    """Rows of segments with their bytes."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[dict] = []
        for part, raw in _bytes_of(batches, length):
            kept.append(part | {"raw": raw})
            if len(kept) == 4096:
                yield pa.RecordBatch.from_pylist(kept)
                kept = []
        if kept:
            yield pa.RecordBatch.from_pylist(kept)

    return read


def _string_hasher(length: int):
    """Rows of single strings, by hash."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, anchor, raw in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "start", "anchor", "raw"))):
                n = len(raw) - length + 1
                hashes = [xxhash.xxh3_64_intdigest(raw[i:i + length]) for i in range(n)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc] * n, pa.int64()), pa.array(range(start, start + n), pa.int64()),
                     pa.array([anchor] * n, pa.int64()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                    ["doc_id", "start", "anchor", "string"])

    return split


def _searcher(length: int):
    """Spans of repeated strings in segments that come ordered by anchor."""
    def found(held: list[tuple]) -> pa.RecordBatch:
        starts = repeated_starts([raw for *_, raw in held], length)
        sizes = np.array([len(raw) + 1 for *_, raw in held])
        edges = np.diff(np.concatenate([[0], starts.view(np.int8), [0]]))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
        part = np.searchsorted(np.cumsum(sizes), first, side="right")
        shift = np.array([start for _, start, _ in held], np.int64)[part] - (np.cumsum(sizes) - sizes)[part]
        docs = np.array([doc for doc, _, _ in held], np.int64)[part]
        return pa.RecordBatch.from_arrays(
            [pa.array(docs), pa.array(first + shift), pa.array(last + shift + length)], ["doc_id", "first", "until"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, before = 0, None
        for batch in batches:
            for doc, start, anchor, raw in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "start", "anchor", "raw"))):
                if size >= SEARCH_BYTES and anchor != before:
                    yield found(held)
                    held, size = [], 0
                held.append((doc, start, raw))
                size, before = size + len(raw), anchor
        if held:
            yield found(held)

    return search


def _with_texts(texts: DataFrame, per_doc: DataFrame) -> DataFrame:
    """Join what is known of some documents to their texts; only these texts are moved."""
    ids = hinted(materialise(per_doc.select(F.col("doc_id").alias("wanted_id"))), 500_000)
    chosen = texts.join(ids, F.col("doc_id") == F.col("wanted_id"), "left_semi")
    return per_doc.join(chosen, "doc_id")


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Byte spans (doc_id, first, until) covered by strings of ``length`` bytes that occur elsewhere too.

    Spans may overlap.  ``doc_id`` must be unique and not null.
    """
    ship_with_tasks()
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    everything = written(texts.mapInArrow(_segmenter(length), SEGMENT))
    common = everything.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    shared = written(everything.join(common, "anchor"))
    contents = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "strings")).alias("one"))
    contents = written(contents)
    whole = shared.join(contents.filter("n > 1").select("anchor", "content"), ["anchor", "content"])
    whole = whole.select("doc_id", F.col("start").alias("first"),
                         (F.col("start") + F.col("strings") + (length - 1)).alias("until"))

    # Segments that occur once may still share strings with others of their anchor.
    kinds = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    kinds = kinds.filter("kinds > 1 and least = 1").select("anchor", (F.col("kinds") > GROUP_SEGMENTS).alias("many"))
    wanted = (
        contents.join(kinds, "anchor").select("one.*", "anchor", "many")
        .groupBy("doc_id").agg(F.collect_list(F.struct("doc_id", "start", "strings", "anchor", "many")).alias("parts"))
    )
    parts = written(
        _with_texts(texts, materialise(wanted)).select("parts", "text")
        .mapInArrow(_reader(length), "doc_id long, start long, anchor long, many boolean, raw binary"))
    found = (
        parts.filter("not many").select("doc_id", "start", "anchor", "raw")
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_searcher(length), SPAN)
    )
    # Anchors with very many different segments are split further, by the strings themselves.
    strings = parts.filter("many").select("doc_id", "start", "anchor", "raw").mapInArrow(
        _string_hasher(length), "doc_id long, start long, anchor long, string long")
    equal = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    split = strings.join(equal, ["anchor", "string"]).select(
        "doc_id", F.col("start").alias("first"), (F.col("start") + length).alias("until"))
    return whole.union(found).union(split)


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number, string = pa.int64(), pa.string()
    schema = pa.schema({"doc_id": number, "n_bytes": number, "n_removed": number, "n_spans": number,
                        "kept_sha256": string, "kept_text": string})
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(x).to_pylist() for x in ("doc_id", "text", "spans"))):
            raw = text.encode()
            kept, at, n_spans, last = [], 0, 0, -1
            for span in sorted((x["first"], x["until"]) for x in spans or ()):
                if span[0] > last:
                    kept.append(raw[at:span[0]])
                    n_spans += 1
                at = last = max(last, span[1])
            rest = b"".join([*kept, raw[at:]])
            out.append({"doc_id": doc, "n_bytes": len(raw), "n_removed": len(raw) - len(rest), "n_spans": n_spans,
                        "kept_sha256": hashlib.sha256(rest).hexdigest(), "kept_text": rest.decode(errors="ignore")})
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """Every document without the passages that occur elsewhere too.

    Reads ``doc_id`` (unique) and ``text``; null texts count as empty.
    Texts under ``length`` bytes stay as they are; those without an id are
    compared like all others.  Of repeated rows, each counts as a text that has the other's passages.  All copies of a passage
    go, the first one too.  An empty table gives an empty result.  Returns
    n_bytes, n_removed and n_spans (runs of removed bytes), kept_sha256 of
    the bytes that stay and kept_text, which leaves out characters that were
    cut in part.
    """
    docs, last = with_ids(docs.select("doc_id", "text"))
    spans = materialise(
        repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("first", "until")).alias("spans")))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ids = hinted(materialise(spans.select(F.col("doc_id").alias("cut_id"))), 500_000)
    untouched = texts.join(ids, F.col("doc_id") == F.col("cut_id"), "left_anti")
    untouched = untouched.withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    cut = _with_texts(texts, spans).select("doc_id", "text", "spans")
    return without_temporary_ids(cut.union(untouched).mapInArrow(
        _remover, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"), last)

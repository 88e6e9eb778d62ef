"""Score documents for toxicity and point to the sentences that cause it.

Labels mark whole documents, though mostly a single sentence offends.  So a
document is treated as a bag of sentences: each sentence has its own
probability, from the weights of its words and their stems, and the document is toxic if at
least one sentence is (noisy-or).  Fitting the document's probability to its
label trains the sentence model, which then tells where the offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.text import SpanHasher, blocks, words

STEMS = 4, 5
_BETWEEN = np.ones(256, bool)
_BETWEEN[0x80:] = False
for _first, _last in ("09", "AZ", "az"):
    _BETWEEN[ord(_first):ord(_last) + 1] = False
_STOP = np.zeros(256, bool)
_STOP[[ord(x) for x in ".!?\n"]] = True


class Sentences(NamedTuple):
    """Features of some texts, each with its sentence; text r has the sentences from ``rows[r]`` to ``rows[r + 1]``."""

    hashes: np.ndarray
    sentence: np.ndarray
    rows: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first_row: int
    data: np.ndarray


def sentences(column: pa.Array, hasher: SpanHasher) -> Iterator[Sentences]:
    """Words are runs of letters and digits, A-Z as a-z; sentences end at . ! ? or a new line."""
    for block in blocks(column):
        begin, end, rows = words(block, _BETWEEN)
        new = np.zeros(len(begin), bool)
        new[rows[:-1][rows[:-1] < len(begin)]] = True
        stops = np.cumsum(_STOP[block.data])[begin] if len(begin) else begin
        new[1:] |= stops[1:] != stops[:-1]
        first = np.flatnonzero(new)
        # A word counts by itself and by its first bytes, which its inflected forms share.
        hashes = [hasher(block.data, begin, end, fold_case=True)]
        hashes += [hasher(block.data, begin, np.minimum(begin + n, end), fold_case=True) + np.uint64(n) for n in STEMS]
        yield Sentences(np.concatenate(hashes), np.tile(np.cumsum(new) - 1, len(hashes)),
                        np.searchsorted(first, rows), begin[first], end[np.append(first, len(begin))[1:] - 1],
                        block.first_row, block.data)


class Model(NamedTuple):
    """Weights of words, known by their sorted hashes, and the weight of every sentence."""

    known: np.ndarray
    weights: np.ndarray
    base: float

    def logits(self, found: Sentences) -> np.ndarray:
        total = np.full(len(found.begin), self.base)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, found.hashes), len(self.known) - 1)
            hit = self.known[at] == found.hashes
            total += np.bincount(found.sentence[hit], self.weights[at[hit]], len(total))
        return total


def _document_sums(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[rows[1:]] - total[rows[:-1]]


MERGED = 2_000_000  # counts of words that may wait to be added up


def _add_up(counts: list[np.ndarray]) -> list[np.ndarray]:
    """One row per word from rows of hash, documents and toxic documents."""
    rows = np.hstack(counts)
    hashes, word = np.unique(rows[0], return_inverse=True)
    sums = [np.bincount(word, column, len(hashes)).astype(np.uint64) for column in rows[1:]]
    return [np.stack([hashes, *sums])]


def word_counts(column: pa.Array, toxic: np.ndarray, hasher: SpanHasher) -> np.ndarray:
    """Of every word and stem: its hash, the documents that hold it, and how many of these are toxic.

    Texts are read block by block, so only these counts are held for all of them.
    """
    counts = [np.empty((3, 0), np.uint64)]
    for part in sentences(column, hasher):
        known, word = np.unique(part.hashes, return_inverse=True)
        document = np.searchsorted(part.rows, part.sentence, side="right") - 1
        word, document = np.divmod(np.unique(word * np.int64(len(part.rows)) + document), len(part.rows))
        hits = np.bincount(word, toxic[part.first_row + document], len(known))
        counts.append(np.stack([known, np.bincount(word, minlength=len(known)).astype(np.uint64), hits.astype(np.uint64)]))
        if sum(x.shape[1] for x in counts[1:]) > MERGED:
            counts = _add_up(counts)
    return _add_up(counts)[0]


def train(column: pa.Array, toxic: np.ndarray, least_documents: int = 3, least_excess: float = 4.0,
          steps: int = 200) -> Model:
    """Fit the sentence model to document labels.

    Words and stems get a weight if they stand in ``least_documents``
    documents at least, and in more toxic ones than chance explains, by
    ``least_excess`` standard deviations.  With one class of labels only,
    none has a weight.
    """
    hasher = SpanHasher()
    known, documents, hits = word_counts(column, toxic, hasher)
    if not len(known) or toxic.all() or not toxic.any():
        return Model(np.empty(0, np.uint64), np.empty(0), 20.0 if len(toxic) and toxic.all() else -20.0)
    expected = documents * toxic.mean()
    used = known[(documents >= least_documents) & (hits - expected > least_excess * np.sqrt(expected))]
    entries, borders, n_sentences = [], [np.zeros(1, np.int64)], 0
    for part in sentences(column, hasher):
        word = np.minimum(np.searchsorted(used, part.hashes), max(len(used) - 1, 0))
        hit = used[word] == part.hashes if len(used) else np.zeros(len(word), bool)
        # One entry for each word of a sentence, however often it stands there.
        entries.append(np.unique((part.sentence[hit] + n_sentences) * np.int64(len(used)) + word[hit]))
        borders.append(part.rows[1:] + n_sentences)
        n_sentences += len(part.begin)
    rows = np.concatenate(borders)
    sentence, word = np.divmod(np.concatenate(entries), max(len(used), 1))
    owner = np.searchsorted(rows, np.arange(n_sentences), side="right") - 1

    theta = np.append(np.zeros(len(used)), -5.0)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logit = theta[-1] + np.bincount(sentence, theta[word], n_sentences)
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        # The document is clean with probability exp(-dose).
        dose = np.maximum(_document_sums(-np.log1p(-np.minimum(chance, 1 - 1e-12)), rows), 1e-9)
        slope = np.where(toxic, -1 / np.expm1(np.minimum(dose, 50)), 1.0)[owner] * chance / len(toxic)
        gradient = np.append(np.bincount(word, slope[sentence], len(used)), slope.sum()) + 3e-6 * theta
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient ** 2
        theta = theta - 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-7)
    return Model(used, theta[:-1], float(theta[-1]))


def _trainer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = list(batches)
    empty = pa.schema([("text", pa.string()), ("toxic", pa.int32())])
    table = pa.Table.from_batches(rows, rows[0].schema if rows else empty)
    table = table.sort_by([("toxic", "ascending"), ("text", "ascending")])
    model = train(table["text"], table["toxic"].to_numpy() == 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes()]) for x in (model.known, model.weights, np.array([model.base]))],
        ["known", "weights", "base"])


def labelled_sample(docs: DataFrame, labels: DataFrame, most_labelled: int) -> DataFrame:
    """At most ``most_labelled`` labelled documents, chosen by a hash of their id, in one partition.

    All tasks look for them; only the sample itself moves to the last one.
    """
    chosen = (
        labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    sample = docs.join(chosen, "doc_id").select(F.coalesce("text", F.lit("")).cast("string").alias("text"), "toxic")
    return sample.repartition(1)


def fit(docs: DataFrame, labels: DataFrame, most_labelled: int = 16_000) -> Model:
    """Train on at most ``most_labelled`` labelled documents, chosen by a hash of their id."""
    ship_with_tasks()
    found = labelled_sample(docs, labels, most_labelled).mapInArrow(_trainer, "known binary, weights binary, base binary").first()
    if found is None:  # no labelled document
        return train(pa.array([], pa.string()), np.empty(0, bool))
    return Model(np.frombuffer(found["known"], np.uint64), np.frombuffer(found["weights"]),
                 float(np.frombuffer(found["base"])[0]))


def _scorer(model: Model, offence: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            scores, offending = [], []
            for part in sentences(batch.column(1), hasher):
                logit = np.clip(model.logits(part), -30, 30)
                dose = _document_sums(np.logaddexp(0, logit), part.rows)
                scores.append(-np.expm1(-dose))
                hits = np.flatnonzero(logit >= np.log(offence / (1 - offence)))
                texts = [part.data[part.begin[i]:part.end[i]].tobytes().decode() for i in hits.tolist()]
                cuts = np.searchsorted(hits, part.rows).tolist()
                offending += [texts[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else []),
                 pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    return score


def score_toxicity(docs: DataFrame, model: Model, offence: float = 0.5) -> DataFrame:
    """Each document's probability of being toxic, and its offending sentences.

    Reads ``doc_id`` and ``text``, always whole.  Null and empty texts score
    0.  Sentences are returned if their own probability is at least
    ``offence``.  Repeated rows are scored alike.
    """
    ship_with_tasks()
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scorer(model, offence), "doc_id long, score double, offending array<string>")

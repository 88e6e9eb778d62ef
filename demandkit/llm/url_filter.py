"""Judge web addresses by rules for hosts and paths, and by the words in them.

Host names run words together.  They are split into the words that most
likely made them, by the words' frequencies in the pages' texts.  A naive
Bayes model over these words and those of the path learns from the addresses
that rules decide, and judges all others.

A rule for a path says nothing about the rest of its host, so only rules for
whole hosts teach host words.  Where these all block, the pages that no rule
decides stand for ordinary ones.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.functions.shipping import ship_with_tasks
from demandkit.llm.columns import hinted
from demandkit.llm.lineage import materialise, written

MOST_SENT = 500_000  # rows of a table that is sent to all tasks


class Rule(NamedTuple):
    """``place`` is a host, a slash and the start of a path; it also fits the host's subdomains."""

    place: str
    verdict: str


def split_urls(url: Column) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of an address; both empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(url, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule], value: str) -> Column:
    """A field of the longest rule that fits, or null."""
    out = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=lambda r: (-len(r.place), r.place)):
        name, _, start = rule.place.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        out = out.when(fits, F.lit(getattr(rule, value)))
    return out


def word_counts(texts: DataFrame, longest: int) -> DataFrame:
    """How often each word of up to ``longest`` letters occurs in all texts: ``texts`` has one column of HTML.  Tags are left out."""
    plain = F.lower(F.regexp_replace(F.col(texts.columns[0]), "<[^>]*>", " "))
    word = F.explode(F.split(plain, "[^a-z]+")).alias("word")
    return texts.select(word).filter(f"length(word) between 2 and {longest}").groupBy("word").count()


class Splitter:
    """Split labels of host names into known words by the cheapest path; other characters stand alone at a high cost."""

    def __init__(self, costs: dict[str, float], unknown: float | None = None):
        self.costs = costs
        self.unknown = 2 + max(costs.values(), default=10.0) if unknown is None else unknown
        self.longest = max(map(len, costs), default=1)

    def __call__(self, label: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(label) + 1):
            ways = [(best[end - 1][0] + self.unknown, end - 1)]
            for start in range(max(0, end - self.longest), end):
                cost = self.costs.get(label[start:end])
                if cost is not None:
                    ways.append((best[start][0] + cost, start))
            best.append(min(ways))
        out, end = [], len(label)
        while end:
            start = best[end][1]
            out.append(label[start:end])
            end = start
        return out[::-1]


def host_labels(host: str) -> list[str]:
    return re.findall(r"[^.\-:]+", host)


def path_words(path: str) -> list[str]:
    """Words of a path with a mark; numbers count as one word."""
    return [f"/{'0' if w.isdigit() else w}" for w in re.findall(r"[^\W_]+", path.lower())]


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with the labels of their host and the words of their path."""
    words = pa.list_(pa.string())
    for batch in batches:
        labels = pa.array([host_labels(x) for x in batch.column("host").to_pylist()], words)
        paths = pa.array([path_words(x) for x in batch.column("path").to_pylist()], words)
        yield pa.RecordBatch.from_arrays([*batch.columns, labels, paths], [*batch.schema.names, "labels", "words"])


def _label_splitter(unknown: float):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [Splitter({x["word"]: x["cost"] for x in known or ()}, unknown)(label)
                     for label, known in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(parts, pa.list_(pa.string()))], ["label", "parts"])

    return split


def split_labels(labels: DataFrame, texts: DataFrame) -> DataFrame:
    """The words (``parts``) that most likely made each label, by their frequencies in the texts.

    ``labels`` are distinct.  A word's cost is minus its log probability.
    Each label comes with the costs of those words only that stand in it.
    """
    # No word counts that is longer than the longest label, nor a part of a label longer than the longest word.
    longest_label = labels.agg(F.max(F.length("label"))).first()[0] or 0
    counts = written(word_counts(texts, longest_label))
    every = counts.agg(
        F.sum("count").alias("total"), F.min("count").alias("least"), F.max(F.length("word")).alias("longest")).first()
    unknown = 2 + (math.log(every["total"] / every["least"]) if every["total"] else 10.0)
    inside = (
        labels.select("label", F.explode(F.split("label", "[^a-z]+")).alias("run")).filter("length(run) > 1")
        .select("label", "run", F.explode(F.expr("sequence(1, length(run) - 1)")).alias("at"))
        .select("label", "run", "at", F.explode(F.expr(f"sequence(2, least({every['longest'] or 2}, length(run) - at + 1))")).alias("size"))
        .select("label", F.expr("substring(run, at, size)").alias("word"))
    )
    cost = F.log(F.lit(every["total"]) / F.col("count")).alias("cost")
    known = inside.join(counts, "word").groupBy("label").agg(F.collect_set(F.struct("word", cost)).alias("known"))
    return labels.join(known, "label", "left").select("label", "known").mapInArrow(
        _label_splitter(unknown), "label string, parts array<string>")


def word_weights(counts: DataFrame) -> DataFrame:
    """Log odds for blocking of every word, from the blocked and allowed addresses that have it."""
    total = counts.agg(F.count("*").alias("words"), F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).first()
    blocked, allowed = ((total[x] or 0) + total["words"] for x in ("blocked", "allowed"))
    weight = F.log((F.col("blocked") + 1) / F.lit(blocked)) - F.log((F.col("allowed") + 1) / F.lit(allowed))
    return counts.select("word", weight.alias("weight"))


def _evidence(words: DataFrame, weights: DataFrame, key: str) -> DataFrame:
    """The sum of the weights of each key's words, always added in the same order."""
    ordered = F.array_sort(F.collect_list("weight"))
    return words.select(key, "word").join(weights, "word").groupBy(key).agg(
        F.aggregate(ordered, F.lit(0.0), lambda total, x: total + x).alias(f"{key}_score"))


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Allow or block every page by its address.

    Reads page_id, url and html (for word frequencies).  A null address, or
    one without ``://``, has an empty host and path.  Repeated rows are
    judged alike.  If there is nothing to tell blocked addresses from, the
    model has no evidence and allows.  Every word of the addresses it learns
    from has a weight.  Returns page_id, host, path, rule (or null), verdict
    and score (log odds for blocking).
    """
    ship_with_tasks()
    host, path = split_urls(F.col("url").cast("string"))
    verdict = longest_rule(F.col("host"), F.col("path"), rules, "verdict")
    rule = longest_rule(F.col("host"), F.col("path"), rules, "place")
    placed = written(
        pages.select(F.col("page_id").cast("long"), host.alias("host"), path.alias("path"))
        .withColumn("blocked", (verdict == "block").cast("long"))
        .withColumn("whole_host", F.instr(rule, "/") == F.length(rule))
        .withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(_reader, "page_id long, host string, path string, blocked long, whole_host boolean, row long, "
                             "labels array<string>, words array<string>"))
    hosts_blocked, hosts_allowed = placed.filter("whole_host").agg(F.sum("blocked"), F.sum(1 - F.col("blocked"))).first()
    if hosts_blocked and not hosts_allowed:
        placed = placed.fillna({"blocked": 0, "whole_host": True})
    blocked = F.coalesce("blocked", F.lit(0)).alias("blocked")
    allowed = F.coalesce(1 - F.col("blocked"), F.lit(0)).alias("allowed")
    decided = placed.agg(F.sum(blocked).alias("blocked"), F.sum(allowed).alias("allowed")).first()
    scored = placed.withColumn("score", F.lit(-1.0))
    if decided["blocked"] and decided["allowed"]:
        taught = lambda pages, name: F.sum(F.when(F.col("whole_host"), pages).otherwise(0)).alias(name)
        hosts = placed.groupBy("host").agg(
            F.first("labels").alias("labels"), taught(blocked, "blocked"), taught(allowed, "allowed"))
        hosts = materialise(hosts)
        ruled = [rule.place.split("/", 1) for rule in rules]
        ruled_labels = sorted({label for name, _ in ruled for label in host_labels(name)})
        labels = hosts.select(F.explode("labels").alias("label")).union(
            pages.sparkSession.createDataFrame([(x,) for x in ruled_labels], "label string"))
        splits = materialise(split_labels(materialise(labels.distinct()), pages.select("html")))
        # What the rules name themselves is no evidence: it would only repeat them.
        named = {w for row in splits.filter(F.col("label").isin(ruled_labels)).collect() for w in row["parts"]}
        named |= {w for _, start in ruled for w in path_words(start)}
        host_words = written(
            hosts.select("host", "blocked", "allowed", F.explode("labels").alias("label"))
            .join(hinted(splits, MOST_SENT), "label").select("host", "blocked", "allowed", F.explode("parts").alias("word")))
        counts = (
            host_words.select("word", "blocked", "allowed").filter("blocked + allowed > 0")
            .union(placed.filter("blocked is not null").select(F.explode("words").alias("word"), blocked, allowed))
            .filter(~F.col("word").isin(sorted(named)))
            .groupBy("word").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
        )
        weights = hinted(materialise(word_weights(materialise(counts))), MOST_SENT)
        by_host = hinted(materialise(_evidence(host_words, weights, "host")), MOST_SENT)
        by_row = _evidence(placed.select("row", F.explode("words").alias("word")), weights, "row")
        base = math.log(decided["blocked"] / decided["allowed"])
        scored = placed.join(by_row, "row", "left").join(by_host, "host", "left").withColumn(
            "score", F.lit(base) + F.coalesce("host_score", F.lit(0.0)) + F.coalesce("row_score", F.lit(0.0)))
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score")

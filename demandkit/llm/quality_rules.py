"""Reject poor documents by a short list of readable rules learned from labels.

Statistics of every text are plain Spark expressions.  From those of labelled
documents, sequential covering learns a decision list: it grows a
conjunction of thresholds that covers poor documents and few others, prunes
it on rows kept aside, takes away what it covers, and goes on with the rest.
The list is applied as one ordered conditional expression.
"""

from __future__ import annotations

import functools
import operator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.columns import bind, word_array

WINDOW = 8
MEASURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "marks_per_word": "try_divide(n_marks, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "distinct_share": "try_divide(n_distinct_words, n_words)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "dup_line_share": "try_divide(n_dup_lines, n_lines)",
    "n_words": "n_words",
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text, each word once."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(keys: Column) -> Column:
        # Sorted by hash, a repeated window stands beside an equal one.
        ordered = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        repeated = bind(ordered, lambda rows: F.transform(
            F.filter(rows, lambda row, i: (F.get(rows, i + 1)["key"].eqNullSafe(row["key"]))
                     | ((i > 0) & F.get(rows, i - 1)["key"].eqNullSafe(row["key"]))),
            lambda row: row["at"]))
        state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(F.array_sort(repeated), state, lambda acc, at: F.struct(
            (at + WINDOW).alias("end"),
            (acc["total"] + at + WINDOW - F.greatest(at, acc["end"])).alias("total")), lambda acc: acc["total"])

    counted = bind(hashes, lambda keys: F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0)
                   .otherwise(covered(keys)))
    return F.when(F.size(words) < WINDOW, 0).otherwise(counted)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every whole text: words, their characters, symbols, repeated lines and repeated passages."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    count = lambda pattern: F.regexp_count("text", F.lit(pattern))
    return (
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("words", word_array(F.col("text")))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            F.length(F.array_join("words", "")).alias("word_chars"),
            count("[#*$%&|<>]").alias("n_symbols"),
            count("[!-/:-@\\[-`{-~]").alias("n_marks"),
            count("\\p{Lu}").alias("n_capitals"),
            F.size(F.array_distinct("words")).alias("n_distinct_words"),
            F.size("lines").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
            bind(F.col("words"), _repeated_words).alias("n_repeat_words"),
        )
    )


class Condition(NamedTuple):
    measure: int
    above: bool
    value: float

    def holds(self, rows: np.ndarray) -> np.ndarray:
        column = rows[:, self.measure]
        return column > self.value if self.above else column <= self.value


def _covers(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True, axis=0) & np.ones(len(rows), bool)


def _grow(rows: np.ndarray, poor: np.ndarray, most_conditions: int) -> list[Condition]:
    """Add the condition with the highest information gain until no good document is covered."""
    rule: list[Condition] = []
    while len(rule) < most_conditions and poor.any() and not poor.all():
        before, best = np.log2(poor.mean()), (0.0, None)
        for m in range(rows.shape[1]):
            order = np.argsort(rows[:, m], kind="stable")
            values = rows[order, m]
            cuts = np.flatnonzero(values[1:] > values[:-1])
            hits, sizes = np.cumsum(poor[order])[cuts], cuts + 1
            for above, p, n in ((False, hits, sizes), (True, poor.sum() - hits, len(rows) - sizes)):
                if len(cuts):
                    gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
                    k = int(np.argmax(gain))
                    if gain[k] > best[0]:
                        middle = (values[cuts[k]] + values[cuts[k] + 1]) / 2
                        best = (gain[k], Condition(m, above, float(middle)))
        if best[1] is None:
            break
        rule.append(best[1])
        kept = best[1].holds(rows)
        rows, poor = rows[kept], poor[kept]
    return rule


def learn_rules(rows: np.ndarray, poor: np.ndarray, precision: float = 0.9, most_rules: int = 16,
                most_conditions: int = 4, least_covered: int = 5) -> list[list[Condition]]:
    """An ordered list of rules for poor documents; all that none of them covers are good.

    Every third row is kept aside for pruning.  A rule whose precision there
    is under ``precision`` ends the search, as does one that covers fewer
    than ``least_covered`` poor rows.
    """
    aside = np.arange(len(rows)) % 3 == 2
    rules: list[list[Condition]] = []
    while len(rules) < most_rules and poor[~aside].any():
        rule = _grow(rows[~aside], poor[~aside], most_conditions)
        worth = []
        for n in range(1, len(rule) + 1):
            hit = poor[aside][_covers(rule[:n], rows[aside])]
            worth.append((2 * hit.mean() - 1 if len(hit) else -1, -n))
        if not worth:
            break
        rule = rule[:-max(worth)[1]]
        covered = _covers(rule, rows)
        if max(worth)[0] < 2 * precision - 1 or poor[covered].sum() < least_covered:
            break
        rules.append(rule)
        rows, poor, aside = rows[~covered], poor[~covered], aside[~covered]
    return rules


def rule_number(rules: list[list[Condition]], measures: list[str]) -> Column:
    """The number of the first rule that covers a row, from 1; null where none does."""
    out = F.when(F.lit(False), 0)
    for number, rule in enumerate(rules, 1):
        tests = [F.expr(measures[c.measure]) > c.value if c.above else F.expr(measures[c.measure]) <= c.value
                 for c in rule]
        out = out.when(functools.reduce(operator.and_, tests), number)
    return out


def judge_documents(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Statistics of every document, and whether it is kept.

    Documents under 20 words, or with more than 30% of their words in
    repeated windows, fail at once.  The others are judged by rules learned
    from ``labels`` (doc_id, quality; 1 is good).  Learning uses at most
    ``most_labelled`` labelled documents, chosen by a hash of their id; with
    none, only the base tests apply.

    Null texts have no words.  Repeated rows are judged alike, and labels
    that are null or belong to no document are ignored.  Returns the counts,
    base_failed, rule (the number of the rule that rejected it, or null) and kept.
    """
    chosen = (
        labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    measures = list(MEASURES.values())
    base = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    sample = (
        text_statistics(docs.join(chosen, "doc_id", "left_semi")).join(chosen, "doc_id")
        .select(base, "quality", *[F.expr(m).cast("double") for m in measures]).collect()
    )
    sample = sorted(row[1:] for row in sample if not row[0])
    rows = np.array([row[1:] for row in sample], float).reshape(-1, len(measures))
    # Spread the sorted rows, so that those kept aside are like the others.
    mixed = np.random.default_rng(0).permutation(len(rows))
    poor = np.array([row[0] == 0 for row in sample], bool)[mixed]
    rules = learn_rules(rows[mixed], poor)
    return (
        text_statistics(docs)
        .withColumn("base_failed", base)
        .withColumn("rule", F.when(~F.col("base_failed"), rule_number(rules, measures)))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )

"""From raw documents to packed training sequences.

Each stage works on all documents that the one before it kept: poor documents
go, one of each group of near copies stays, passages that occur more than
once are cut out, sources are mixed to their target weights, and the rest is
packed into sequences.  Stages are written as Parquet and read again, so a
later one never repeats an earlier one's work.  Documents without an id are
treated like all others; of near copies, one with an id stays if there is any.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import mixing, near_duplicates, packing, quality_rules, queries, repeated_text
from demandkit.llm.columns import hinted
from demandkit.llm.lineage import materialise, shared_folder, with_ids, without_temporary_ids


def _for_all_rows(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give documents without an id a temporary one within the stage, which joins results by it."""
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        named, last = with_ids(docs)
        kept = without_temporary_ids(stage(spark, named, sf_dir), last)
        return kept.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))

    return run_stage


@_for_all_rows
def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality_rules.judge_documents(docs, queries.table(spark, sf_dir, "labels"))
    # Stored first: a filter on the plan would count each text's statistics again for every condition of the rules.
    return _only(docs, materialise(judged.select("doc_id", "kept")).filter("kept"))


@_for_all_rows
def near_duplicate_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word shingles.

    Rows with the same ``doc_id`` are one document, of which one row stays.
    """
    kept = materialise(near_duplicates.group_near_duplicates(docs).filter("kept").groupBy("doc_id").count())
    repeated = _only(docs, hinted(kept.filter("count > 1"))).dropDuplicates(["doc_id"])
    return _only(docs, kept.filter("count = 1")).union(repeated)


@_for_all_rows
def repeated_passage_cut(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere too; those with nothing left go."""
    cut = repeated_text.remove_repeated_text(docs).select(
        F.col("doc_id").alias("cut_id"), F.col("kept_text").alias("cut_text"))
    changed = {"text": F.col("cut_text"), "n_chars": F.length("cut_text").cast(docs.schema["n_chars"].dataType)}
    return (
        docs.drop("text", "n_chars").join(cut, F.col("doc_id") == F.col("cut_id")).filter("trim(cut_text) != ''")
        .select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])
    )


@_for_all_rows
def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, queries.MOST_PASSES)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences."""
    return packing.pack_documents(docs, queries.word_tokenizer(), queries.SEQUENCE_TOKENS, by_word=True)


STAGES = [
    ("quality rules", quality_filter),
    ("near duplicates", near_duplicate_filter),
    ("repeated passages", repeated_passage_cut),
    ("source mix", source_mix),
    ("packing", sequence_packing),
]


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed sequences."""
    folder = f"{shared_folder(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = queries.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

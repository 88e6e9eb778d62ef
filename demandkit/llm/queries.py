"""One function per corpus job: ``job(spark, folder) -> DataFrame``, over the tables in ``folder``.

``folder`` holds documents, labels, embeddings and pages as Parquet.
Vocabulary files of tokenizers lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm import (
    embedding_duplicates,
    mixing,
    near_duplicates,
    packing,
    permutation_index,
    quality_rules,
    repeated_text,
    token_alignment,
    toxicity,
    url_filter,
    web_archive,
)
from demandkit.llm.lineage import shared_folder

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = [5, 2, 1]
MOST_PASSES = 3
TOXIC_SCORE = 0.3
URL_RULES = [
    url_filter.Rule("net/", "block"),
    url_filter.Rule("example.net/en/", "allow"),
    url_filter.Rule("example.com/de/", "block"),
    url_filter.Rule("org/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of 2048, with hardly any padding."""
    return packing.pack_documents(table(spark, folder, "documents"), word_tokenizer(), SEQUENCE_TOKENS, by_word=True)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = table(spark, folder, "documents")
    model = toxicity.fit(docs, table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "offending")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at target weights takes."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), SOURCE_WEIGHTS, MOST_PASSES)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"), shingle_words=3, percent=85)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether learned rules keep it."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(c).cast("long").alias(c) for c in counts], "base_failed", "kept", "rule")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its words."""
    return url_filter.judge_urls(table(spark, folder, "pages"), URL_RULES)


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes and more that occur elsewhere too."""
    return repeated_text.remove_repeated_text(table(spark, folder, "documents")).drop("kept_text")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.9."""
    return embedding_duplicates.group_similar_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to new web archives in the shared folder, as read back from there."""
    archives = f"{shared_folder(spark)}/web-archives/{uuid.uuid4().hex}"
    archives = archives if "://" in archives or archives.startswith("file:") else f"file://{archives}"
    return web_archive.archived_payloads(web_archive.write_archives(table(spark, folder, "pages"), archives))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product to each one whose id is divisible by 20."""
    return permutation_index.nearest_vectors(table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece-based tokenizer go together in every document."""
    vocabularies = os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokenizers(
        table(spark, folder, "documents"),
        partial(token_alignment.RankTokenizer, os.path.join(vocabularies, "byte_bpe_50k.tiktoken")),
        partial(token_alignment.PieceTokenizer, os.path.join(vocabularies, "piece_bpe_32k.model")))

"""Cut a plan where its rows are used more than once."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.plans.storage import MissingStorageError, shared_root


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A session on one machine may do without: it gets a temporary folder.  On a
    cluster the others could not read that, so a missing setting is an error.
    """
    try:
        return shared_root(spark)
    except MissingStorageError:
        context = spark.sparkContext
        if not context.master.startswith("local"):
            raise
        if not context.getCheckpointDir():
            context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        return context.getCheckpointDir().rstrip("/")


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in reliable checkpoint files.

    The files lie in shared storage, so the loss of an executor costs
    nothing, and later plans start from the stored rows.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like ``materialise``, as a Parquet table: compressed and read by column, for large tables."""
    path = f"{shared_folder(df.sparkSession)}/corpus-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """``docs`` with a temporary doc_id in rows without one, and the number that all temporary ones are above.

    Only these rows are stored, so that their ids stay the same however
    often the rows are read.
    """
    known = docs.agg(F.max(F.col("doc_id").cast("long")), F.count("*") - F.count("doc_id")).first()
    last = max(known[0] or 0, 0)
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    if not known[1]:
        return docs, last
    unnamed = docs.filter("doc_id is null").withColumn("doc_id", F.lit(last + 1) + F.monotonically_increasing_id())
    return docs.filter("doc_id is not null").union(written(unnamed)), last


def without_temporary_ids(docs: DataFrame, last: int) -> DataFrame:
    """Undo ``with_ids`` in a table made from its rows."""
    return docs.withColumn("doc_id", F.when(F.col("doc_id") <= last, F.col("doc_id")))

"""Table and CSV sinks, and the completion markers that make stage runs resumable.

Published tables are always written with ``mode("overwrite")`` so a rerun
replaces, never appends.  Spark's commit protocol writes ``_SUCCESS`` only
after every task of the write has committed, so its presence says the table
is whole; a stage that died halfway has no marker and is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df``, replacing the table.

    Rows of a partition are brought together first, and large partitions split
    again by size, so that the number of files follows the data and not
    tasks x partitions.
    """
    if partition_by:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV export with a header line, for hand-off to spreadsheet users."""
    df.write.mode("overwrite").option("header", True).csv(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a table at ``path`` was fully committed by a Spark write."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath.suffix("/_SUCCESS")))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))

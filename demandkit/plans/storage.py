"""Where stage runs publish their tables, and how they resume.

Stage outputs live under a root folder on shared storage.  Callers may pass
one; otherwise it is derived from the cluster's ``spark.checkpoint.dir``
setting (read from the session, never invented), so every executor and a
restarted driver see the same files.

A stage is complete when its table carries Spark's ``_SUCCESS`` marker and a
small manifest table records the fingerprint of the input it was built from.
Rerunning a stage overwrites its outputs; a completed stage with the same
input fingerprint is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit import __version__
from demandkit.sources import sinks


class MissingStorageError(RuntimeError):
    """Raised when no output root is given and the cluster names no checkpoint folder."""


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise MissingStorageError(
            "no output root given and spark.checkpoint.dir is not set; "
            "pass an explicit folder on shared storage"
        )
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a small derived table so later plans start from its rows.

    Jobs that reuse a product-week table in many branches would otherwise
    re-plan and re-run the whole fact roll-up in each branch.  The rows go to
    reliable checkpoint files under the cluster's ``spark.checkpoint.dir``,
    which outlive a lost executor.  When the session names no checkpoint
    folder the frame is returned unchanged: same rows, longer plans.
    """
    try:
        shared_root(df.sparkSession)
    except MissingStorageError:
        return df
    return df.checkpoint(eager=True)


def run_root(spark: SparkSession, job: str, source: str, root: str | None = None) -> str:
    """A stable folder for one job over one input location, so reruns find earlier output."""
    base = root.rstrip("/") if root else shared_root(spark) + "/demandkit"
    tag = hashlib.sha256(source.encode("utf-8")).hexdigest()[:16]
    return f"{base}/{job}/{tag}"


class Stage:
    """One stage run's output folder: publish tables, and resume completed ones.

    ``fingerprint`` identifies the input (text, or a function computing it on
    first use); it is recorded beside every table built through ``ensure`` so
    that a rerun over the same input reuses the table.  ``publish`` always
    overwrites.  ``publish_all`` writes independent tables concurrently: each
    write is its own Spark job, submitted from its own thread, so small jobs
    overlap instead of queueing behind each other.
    """

    def __init__(self, spark: SparkSession, root: str, fingerprint: str | Callable[[], str],
                 workers: int = 12):
        self.spark = spark
        self.root = root
        self._fingerprint = fingerprint
        self.workers = workers

    @cached_property
    def fingerprint(self) -> str:
        """The input's fingerprint with the library's version, whose tables may differ for the same input."""
        fp = self._fingerprint
        return f"{__version__} {fp() if callable(fp) else fp}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest(self, name: str) -> str:
        return f"{self.root}/_manifest/{name}"

    def done(self, name: str) -> bool:
        """The table is whole and was built from the same input."""
        if not (sinks.is_complete(self.spark, self.path(name))
                and sinks.is_complete(self.spark, self._manifest(name))):
            return False
        rows = self.spark.read.parquet(self._manifest(name)).select("fingerprint").collect()
        return len(rows) == 1 and rows[0]["fingerprint"] == self.fingerprint

    def publish(self, name: str, df: DataFrame | Callable[[], DataFrame], partition_by: list[str] | None = None,
                csv: bool = False) -> DataFrame:
        """Write ``df`` (overwriting) and read it back.

        Reading the written table back cuts the lineage: later steps start
        from the files, not from a replay of the whole plan.  A function is
        called first; tables that take jobs of their own to plan are given so,
        and ``publish_all`` then runs these jobs beside the others.
        """
        df = df() if callable(df) else df
        if csv:
            sinks.export_csv(df, self.path(name))
        else:
            sinks.write_table(df, self.path(name), partition_by)
        return self.read(name, csv=csv, schema=df.schema if csv else None)

    def publish_all(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame] | tuple[DataFrame, dict]]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently; values are frames or (frame, publish options).

        The first failure is raised after the other writes finish.
        """
        items = [(n, v if isinstance(v, tuple) else (v, {})) for n, v in tables.items()]
        with ThreadPoolExecutor(max_workers=max(1, min(self.workers, len(items)))) as pool:
            futures = {n: pool.submit(self.publish, n, df, **opts) for n, (df, opts) in items}
            wait(list(futures.values()))
        return {n: f.result() for n, f in futures.items()}

    def read(self, name: str, csv: bool = False, schema=None) -> DataFrame:
        if csv:
            return self.spark.read.schema(schema).option("header", True).csv(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def ensure(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Reuse a completed table for this input, or build, publish and mark it.

        The marker is written after the table, so a stop in between leaves
        the table unmarked and it is rebuilt on restart.
        """
        if self.done(name):
            return self.read(name)
        out = self.publish(name, build(), partition_by)
        marker = self.spark.range(1).select(F.lit(self.fingerprint).alias("fingerprint"))
        sinks.write_table(marker, self._manifest(name))
        return out

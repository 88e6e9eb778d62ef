"""Streaming intake and the streamed weekly panel against their batch versions.

The extract is landed as a sequence of Parquet files ordered by arrival time;
the stream is drained, stopped, fed more files and restarted from its
checkpoint, and the final tables must equal the batch results exactly.
"""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from demandkit.operators import cleaning, panels
from demandkit.sources import transactions as src
from demandkit.streaming import intake
from tests import oracle

PANEL_COLS = ["sku", "week_start", "units", "net_amount", "gross_amount", "promo_units",
              "tickets", "clients", "promo_share", "avg_net_price", "is_complete_week"]


def _land(spark, folder: str, landing: str, parts: int = 6):
    """Write the small test extract in ``parts`` arrival slices; return the slice folders in order."""
    raw = spark.read.parquet(f"{folder}/sell_in_lines.parquet")
    ranked = raw.withColumn("_slice", F.ntile(parts).over(Window.orderBy("received_at", "ticket_id", "sku")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(landing, f"slice={i:03d}")
        ranked.filter(F.col("_slice") == i).drop("_slice").write.parquet(path)
        paths.append(path)
    return paths


def _feed(spark, slices, into: str, upto: int):
    """Deliver the first ``upto`` slices into the watched folder, while no stream runs."""
    for i, path in enumerate(slices[:upto]):
        target = os.path.join(into, f"part-{i:03d}")
        if not os.path.exists(target):
            spark.read.parquet(path).write.parquet(target)


def _files_folder(root: str) -> str:
    path = os.path.join(root, "incoming")
    os.makedirs(path, exist_ok=True)
    return path


def _watch_glob(folder: str) -> str:
    return os.path.join(folder, "part-*")


def test_intake_equals_batch_flags_across_a_restart(spark, odd_dir, scratch_dir):
    slices = _land(spark, odd_dir, os.path.join(scratch_dir, "landing"))
    incoming = _files_folder(scratch_dir)
    table, ckpt = os.path.join(scratch_dir, "flagged"), os.path.join(scratch_dir, "ckpt")
    _feed(spark, slices, incoming, 3)
    intake.start_intake(spark, _watch_glob(incoming), table, ckpt, max_files_per_trigger=1).awaitTermination()
    first = intake.read_intake(spark, table).count()
    _feed(spark, slices, incoming, len(slices))
    intake.start_intake(spark, _watch_glob(incoming), table, ckpt, max_files_per_trigger=2).awaitTermination()
    # Rerunning with nothing new appends nothing.
    intake.start_intake(spark, _watch_glob(incoming), table, ckpt).awaitTermination()
    got = intake.read_intake(spark, table).select(*intake.INTAKE_COLUMNS)
    want = cleaning.flag_records(src.read_transactions(spark, f"{odd_dir}/sell_in_lines.parquet")).select(
        *intake.INTAKE_COLUMNS)
    assert 0 < first < got.count()
    problems = oracle.compare(got.toPandas(), want.toPandas())
    assert not problems, problems


def test_streamed_panel_equals_batch_panel_with_late_lines(spark, odd_dir, scratch_dir):
    slices = _land(spark, odd_dir, os.path.join(scratch_dir, "landing"))
    incoming = _files_folder(scratch_dir)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    _feed(spark, slices, incoming, 4)
    intake.start_weekly_panel(spark, _watch_glob(incoming), state, ckpt, max_files_per_trigger=1).awaitTermination()
    _feed(spark, slices, incoming, len(slices))
    intake.start_weekly_panel(spark, _watch_glob(incoming), state, ckpt, max_files_per_trigger=1).awaitTermination()
    got = intake.read_weekly_panel(spark, state).select(*PANEL_COLS)
    lines = cleaning.flag_records(src.read_transactions(spark, f"{odd_dir}/sell_in_lines.parquet"))
    want = panels.weekly_panel(lines).select(*PANEL_COLS)
    problems = oracle.compare(got.toPandas(), want.toPandas(), key=["sku", "week_start"])
    assert not problems, problems


def test_a_batch_stores_only_keys_not_met_before(spark, odd_dir, scratch_dir):
    slices = _land(spark, odd_dir, os.path.join(scratch_dir, "landing"), parts=1)
    incoming = _files_folder(scratch_dir)
    state, ckpt = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ckpt")
    stored = []
    for delivery in (1, 2):  # the same lines twice
        _feed(spark, slices * delivery, incoming, delivery)
        query = intake.start_weekly_panel(spark, _watch_glob(incoming), state, ckpt)
        query.awaitTermination()
        stored.append(sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"]))
    assert stored[0] > 0 and stored[1] == 0

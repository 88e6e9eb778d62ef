"""Continuous intake of sell-in lines with Structured Streaming.

``start_intake`` parses and flags each arriving line exactly like the batch
reader and appends it to the flagged table through Spark's file sink, whose
checkpoint and metadata log make the append exactly-once across restarts.

``start_weekly_panel`` keeps the weekly product panel current.  Spark's state
store remembers which tickets, clients and centres each product and sale week
has met, and passes each on only once.  So all figures of the panel are sums,
distinct counts included: a micro-batch adds its own to those of the weeks it
touched, and its work follows its own lines, not those that came before.  A
line arriving weeks late updates the week it belongs to, and nothing is
dropped for lateness.

A week's figures lie in two slots, and each batch writes the slot that does not
hold the figures it started from.  A replayed batch thus starts from the same
figures again and never double-counts, and a week never has more than two
copies, however many batches arrive.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from demandkit.functions.columns import ratio, sum0, week_start
from demandkit.operators.cleaning import flag_records
from demandkit.sources.sinks import path_exists
from demandkit.sources.transactions import RAW_SCHEMA, parse_lines

INTAKE_COLUMNS = [
    "sku", "warehouse", "client_id", "ticket_id", "sale_date", "qty", "net", "gross",
    "reported_cost", "discount", "promo_id", "received_at", "is_zero_quantity",
    "is_zero_amount", "is_missing_money", "is_incomplete_metadata", "is_negative_discount",
    "is_promo", "usable_for_demand", "usable_for_price",
]

PANEL_KEYS = ["sku", "week_start"]
# Columns whose distinct values the panel counts, by the name of the count.
DISTINCT_KEYS = {"tickets": "ticket_id", "clients": "client_id", "warehouses": "warehouse"}
SUMS = ["units", "net_amount", "gross_amount", "cost", "promo_units", *DISTINCT_KEYS]
# Keys met before lie on the executors' disks, in bounded memory, and each batch saves only its own changes.
KEY_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines arriving as Parquet files in ``source``, read with the pinned schema."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select(*[f.name for f in RAW_SCHEMA])


def flagged_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each arriving line parsed and flagged as the batch reader does; nothing dropped."""
    return flag_records(parse_lines(line_stream(spark, source, max_files_per_trigger)))


def start_intake(spark: SparkSession, source: str, table: str, checkpoint: str,
                 available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving line, parsed and flagged, to the flagged table at ``table``."""
    writer = (
        flagged_stream(spark, source, max_files_per_trigger)
        .select(*INTAKE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_intake(spark: SparkSession, table: str) -> DataFrame:
    """The flagged table as committed by the stream (only committed files are read)."""
    return spark.read.parquet(table)


def _panel_parts(flagged: DataFrame) -> DataFrame:
    """What arriving lines add to the panel: their own figures, and one row for each key not met before."""
    demand = flagged.filter(
        F.col("usable_for_demand") & F.col("sale_date").isNotNull()
    ).withColumn("week_start", week_start("sale_date"))
    figures = demand.select(
        *PANEL_KEYS, F.col("qty").alias("units"), F.col("net").alias("net_amount"), F.col("gross").alias("gross_amount"),
        F.col("reported_cost").alias("cost"), F.when(F.col("is_promo"), F.col("qty")).alias("promo_units"), "sale_date",
    )
    keyed = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("key")) for kind, column in DISTINCT_KEYS.items()
    ])
    new_keys = (
        demand.select(*PANEL_KEYS, F.inline(keyed))
        .filter(F.col("key").isNotNull())
        .dropDuplicates([*PANEL_KEYS, "kind", "key"])
    )
    return figures.unionByName(new_keys.drop("key"), allowMissingColumns=True)


def _batch_sums(parts: DataFrame) -> DataFrame:
    """Additive per-(product, week) figures of one micro-batch."""
    return parts.groupBy(*PANEL_KEYS).agg(
        *[F.count_if(F.col("kind") == c).alias(c) if c in DISTINCT_KEYS else sum0(c).alias(c) for c in SUMS],
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )


def _merged_sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*PANEL_KEYS).agg(
        *[F.sum(c).alias(c) for c in SUMS],
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
    )


def _panel_batch(spark: SparkSession, state: str):
    sums_path = f"{state}/sums"
    panel_path = f"{state}/panel"

    def apply(batch: DataFrame, batch_id: int) -> None:
        added = _batch_sums(batch).persist()
        try:
            _store_and_refresh(added, batch_id)
        finally:
            added.unpersist()

    def _write(df: DataFrame, path: str, partitions: list[str]) -> None:
        # Weeks come together first, so a batch writes few files.
        (df.hint("rebalance", F.col("week_start")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(path))

    def _store_and_refresh(added: DataFrame, batch_id: int) -> None:
        """Add a batch's figures to those of the weeks it touched, and publish these weeks."""
        # At most the number of weeks of history.
        weeks = [r["week_start"] for r in added.select("week_start").distinct().collect()]
        if not weeks:
            return
        touched = F.col("week_start").isin(weeks)
        in_first = []
        if path_exists(spark, sums_path):
            before = spark.read.parquet(sums_path).filter(touched & (F.col("batch_id") < batch_id))
            # One small row per touched week: the newest figures from before this batch.
            newest = before.groupBy("week_start").agg(F.max(F.struct("batch_id", "slot")).alias("at")).collect()
            in_first = [r["week_start"] for r in newest if r["at"]["slot"] == 0]
            held = F.when(F.col("week_start").isin(in_first), 0).otherwise(1)
            added = added.unionByName(before.filter(F.col("slot") == held).select(*added.columns))
        free = F.when(F.col("week_start").isin(in_first), 1).otherwise(0)
        _write(_merged_sums(added).select("*", F.lit(batch_id).alias("batch_id"), free.alias("slot")),
               sums_path, ["week_start", "slot"])
        stored = spark.read.parquet(sums_path).filter(touched & (F.col("batch_id") == batch_id))
        _write(stored.drop("batch_id", "slot"), panel_path, ["week_start"])

    return apply


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a query started inside, which keeps them; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start_weekly_panel(spark: SparkSession, source: str, state: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the weekly panel under ``state`` current as lines arrive, late lines included."""
    writer = (
        _panel_parts(flagged_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(_panel_batch(spark, state))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _settings(spark, KEY_STORE):
        return writer.start()


def read_weekly_panel(spark: SparkSession, state: str) -> DataFrame:
    """The streamed panel with ratios and completeness from the current first and last dates."""
    panel = spark.read.parquet(f"{state}/panel")
    bounds = panel.select(
        F.struct(F.min("first_sale").alias("first"), F.max("last_sale").alias("last"))
    ).scalar()
    return panel.select(
        "sku",
        "week_start",
        "units",
        "net_amount",
        "gross_amount",
        "promo_units",
        "tickets",
        "clients",
        ratio("promo_units", "units").alias("promo_share"),
        ratio("net_amount", "units").alias("avg_net_price"),
        ((F.col("week_start") >= bounds["first"]) & (F.date_add("week_start", 7) <= bounds["last"])).alias(
            "is_complete_week"
        ),
    )

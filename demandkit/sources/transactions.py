"""Readers for the sell-in extract, the demand plan and proposed prices.

Every reader pins its schema and selects columns by name, so a reordered or
widened file never shifts a value into the wrong column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandkit.functions.columns import parse_day_first

# The 21 documented columns of the extract plus the feed timestamp, in the
# order the extract delivers them.  sale_date arrives as day-first text.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("warehouse", T.StringType()),
    ("route", T.StringType()),
    ("client_id", T.StringType()),
    ("client_name", T.StringType()),
    ("sku", T.StringType()),
    ("sku_name", T.StringType()),
    ("sale_date", T.StringType()),
    ("ticket_id", T.StringType()),
    ("qty", T.DoubleType()),
    ("net", T.DoubleType()),
    ("basket", T.StringType()),
    ("category", T.StringType()),
    ("brand", T.StringType()),
    ("promo_id", T.StringType()),
    ("promo_name", T.StringType()),
    ("gross", T.DoubleType()),
    ("subcategory", T.StringType()),
    ("discount", T.DoubleType()),
    ("reported_cost", T.DoubleType()),
    ("received_at", T.TimestampType()),
]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
COLUMN_NAMES = [n for n, _ in RAW_FIELDS]

# Documented schema of the extract: the 21 delivered business columns and
# the margin column that the documentation lists but the extract never carries.
DOCUMENTED_COLUMNS = [
    "year", "month", "warehouse", "route", "client_id", "client_name", "sku",
    "sku_name", "sale_date", "ticket_id", "qty", "net", "basket", "category",
    "brand", "promo_id", "promo_name", "gross", "subcategory", "discount",
    "reported_cost", "product_margin",
]

PLAN_SCHEMA = T.StructType([
    T.StructField("week_start", T.DateType()),
    T.StructField("sku", T.StringType()),
    T.StructField("units", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

CANDIDATE_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])


def _read_pinned(spark: SparkSession, path: str, schema: T.StructType, fmt: str,
                 rename: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``path`` and return exactly ``schema``'s columns, selected by name.

    Parquet is read with the pinned schema, so only the named columns are
    scanned.  CSV is read as text with its header and every column is cast by
    name, so the column order of the file does not matter.
    """
    source_name = dict(rename or {})
    if fmt == "parquet":
        read_schema = T.StructType([
            T.StructField(source_name.get(f.name, f.name), f.dataType, True) for f in schema
        ])
        df = spark.read.schema(read_schema).parquet(path)
    elif fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return df.select(*[
        F.col(source_name.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schema
    ])


def read_raw_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                   rename: Mapping[str, str] | None = None) -> DataFrame:
    """The extract exactly as delivered, sale_date still text."""
    return _read_pinned(spark, path, RAW_SCHEMA, fmt, rename)


def parse_lines(raw: DataFrame) -> DataFrame:
    """Parse the day-first sale date of raw lines; every other column passes through."""
    return raw.withColumn("sale_date", parse_day_first("sale_date"))


def delivered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parquet lines with their files' own columns and types, whatever the documentation says."""
    own = spark.read.parquet(path)
    return parse_lines(own) if dict(own.dtypes).get("sale_date") == "string" else own


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      rename: Mapping[str, str] | None = None,
                      row_cap: int | None = None) -> DataFrame:
    """Typed sell-in lines with a parsed sale date; nothing is cleaned or dropped.

    ``rename`` maps our column names to the source's, for extracts that use
    other headers.  ``row_cap`` keeps only that many rows (for a quick look at
    a large extract); the default reads everything.
    """
    df = parse_lines(read_raw_lines(spark, path, fmt, rename))
    return df.limit(row_cap) if row_cap is not None else df


def read_demand_plan(spark: SparkSession, path: str, fmt: str = "parquet",
                     rename: Mapping[str, str] | None = None) -> DataFrame:
    """Externally supplied weekly forecast in long format (week, product, units)."""
    return _read_pinned(spark, path, PLAN_SCHEMA, fmt, rename)


def read_price_candidates(spark: SparkSession, path: str, fmt: str = "parquet",
                          rename: Mapping[str, str] | None = None) -> DataFrame:
    """Prices proposed for scoring, one row per proposal."""
    return _read_pinned(spark, path, CANDIDATE_SCHEMA, fmt, rename)


def _multiset_digest(texts: DataFrame, rows: F.Column) -> DataFrame:
    """One row: ``rows`` and a digest of the multiset of the ``text`` column.

    Each text gets two independent 64-bit xxHash values (the second hashes
    the text with a marker appended); each lane is summed exactly as a
    decimal.  A sum is a multiset digest: order and layout do not matter, and
    adding, removing or changing any one element moves it except with
    negligible probability.  The sums are partial aggregates, so the job is
    one scan and a tiny merge.
    """
    lane1 = F.xxhash64("text").cast(T.DecimalType(20, 0))
    lane2 = F.xxhash64(F.concat(F.col("text"), F.lit("\u0002"))).cast(T.DecimalType(20, 0))
    total = texts.agg(
        rows.alias("rows"),
        F.sum(lane1).cast(T.DecimalType(38, 0)).alias("s1"),
        F.sum(lane2).cast(T.DecimalType(38, 0)).alias("s2"),
    )
    return total.select(
        F.col("rows").cast("long").alias("rows"),
        F.concat_ws(
            "-",
            F.col("rows").cast("string"),
            F.coalesce(F.col("s1").cast("string"), F.lit("0")),
            F.coalesce(F.col("s2").cast("string"), F.lit("0")),
        ).alias("fingerprint"),
    )


def table_fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent digest of a table's rows: same content, same text.

    Each row is encoded canonically (nulls marked apart from empty strings and
    zeros, timestamps as epoch microseconds) and the multiset of encodings is
    digested, so row order, partitioning and file layout do not matter while
    any added, removed or changed row, a repeated copy included, moves it.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            text = F.unix_micros(c).cast("string")
        else:
            text = c.cast("string")
        parts.append(F.when(c.isNull(), F.lit("\u0000")).otherwise(F.concat(F.lit("v"), text)))
    texts = df.select(F.concat_ws("\u0001", *parts).alias("text"))
    return _multiset_digest(texts, F.count(F.lit(1)))


def layout_fingerprint(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Cheap signature of the files behind ``path``: names, sizes, times and row counts.

    Reads no column data (Spark's hidden ``_metadata`` file columns only), so
    it costs a listing and a footer pass even on a very large extract.  Stage
    runs use it to recognise an unchanged input; use ``table_fingerprint``
    when equal content in a different file layout must also match.
    """
    files = spark.read.format(fmt).load(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )
    per_file = files.groupBy("path", "size", "mtime").agg(F.count(F.lit(1)).alias("n"))
    texts = per_file.select(
        "n",
        F.concat_ws("|", "path", F.col("size").cast("string"), F.unix_micros("mtime").cast("string"),
                    F.col("n").cast("string")).alias("text"),
    )
    return _multiset_digest(texts, F.sum("n"))

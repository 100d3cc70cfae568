"""Readers for the stored tables of the ingest: timeline, pages, lines, lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table of a data folder.  Callers select the columns
    they need, so the scan reads only those (nested fields included)."""
    return spark.read.parquet(table_path(data_dir, name))


def timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timeline")


def timeline_with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline plus ``row_key``, unique per stored row.

    Exact copies of a landed line share id and stamp, so the key adds the
    file and row position from the scan's metadata.  It is stable when a task
    is retried, unlike ``monotonically_increasing_id`` after a shuffle.
    """
    return with_row_key(read_table(spark, data_dir, "timeline"))


SOURCE_FILE = "__source_file"


def with_row_key(df: DataFrame, name: str = "row_key") -> DataFrame:
    """Add a key unique per stored row: tweet id, file and row position.

    Parquet scans expose the row position in ``_metadata.row_index``, which is
    stable under retries.  Other file formats fall back to the position given
    by ``monotonically_increasing_id`` right after the scan, which is fixed for
    a given set of input files and split size.  A stream of such a format
    keeps its file path, and each micro-batch is keyed when it is processed.
    """
    try:
        meta = df.select("_metadata").schema[0].dataType.names
    except Exception:
        meta = []
    if "row_index" in meta:
        position = F.col("_metadata.row_index").cast("string")
        origin = F.hex(F.xxhash64(F.col("_metadata.file_path")))
    elif df.isStreaming:
        # Streams allow no positional ids; keep the file and key each micro-batch later.
        return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
    else:
        position = F.monotonically_increasing_id().cast("string")
        if SOURCE_FILE in df.columns:
            origin = F.hex(F.xxhash64(F.col(SOURCE_FILE)))
        elif "file_path" in meta:
            origin = F.hex(F.xxhash64(F.col("_metadata.file_path")))
        else:
            origin = F.lit("0")
        keyed = df.withColumn(name, F.concat_ws(":", F.col("id"), origin, position))
        return keyed.drop(SOURCE_FILE) if SOURCE_FILE in df.columns else keyed
    return df.withColumn(name, F.concat_ws(":", F.col("id"), origin, position))


def read_account_file(spark: SparkSession, path: str) -> DataFrame:
    """Tracked account ids from text files of comma-separated ids: trimmed, blanks dropped, distinct."""
    items = spark.read.text(path).select(F.explode(F.split("value", ",")).alias("item"))
    ids = items.select(F.regexp_replace("item", r"^\s+|\s+$", "").alias("user_id"))
    return ids.filter(F.col("user_id") != "").distinct()


def read_merged_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files written by loads with different columns, read under their merged schema."""
    return spark.read.option("mergeSchema", "true").parquet(path)

"""Row-level building blocks: projections, scoring filters, limits, stamps and counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.times import iso_instant, run_folder, run_stamp, utc_date

TWEET_COLUMNS = ("id", "text", "lang", "author_id", "created_at")


def tweet_projection(timeline: DataFrame) -> DataFrame:
    """The tweet itself: entities, landing stamp and folder columns left out."""
    return timeline.select(*TWEET_COLUMNS)


def language_filter(df: DataFrame, langs=("en",)) -> DataFrame:
    """Rows whose language is exactly one of ``langs`` (null never matches)."""
    return df.filter(F.col("lang").isin(*langs))


def length_filter(df: DataFrame, lo: int = 10, hi: int = 4500) -> DataFrame:
    """Rows with ``lo < code-point length of text < hi``; both bounds are strict."""
    n = F.char_length("text")
    return df.filter((n > lo) & (n < hi))


def row_limit(df: DataFrame, n: int, order_by=None) -> DataFrame:
    """At most ``n`` rows; ordered first when ``order_by`` is given, for a repeatable pick."""
    if order_by is not None:
        cols = order_by if isinstance(order_by, (list, tuple)) else [order_by]
        df = df.orderBy(*cols)
    return df.limit(n)


def batch_count(df: DataFrame) -> DataFrame:
    """Rows in a batch, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def _ts(run_ts: dt.datetime) -> Column:
    ts = run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")


def ingest_stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``ingested_at_int``: the run's UTC time as ``yyyyMMddHHmmss`` (one clock read per run)."""
    return df.withColumn("ingested_at_int", run_stamp(_ts(run_ts)))


def created_timestamp(df: DataFrame) -> DataFrame:
    """Replace ``created_at`` text with the instant ``created_at_new`` (null when unreadable)."""
    return df.withColumn("created_at_new", iso_instant("created_at")).drop("created_at")


def created_date(df: DataFrame) -> DataFrame:
    """Add ``date``: the UTC calendar date of ``created_at``."""
    return df.withColumn("date", utc_date(iso_instant("created_at")))


def text_length(df: DataFrame) -> DataFrame:
    """Add ``text_len``: code points, not bytes."""
    return df.withColumn("text_len", F.char_length("text").cast("int"))


def run_partition(df: DataFrame, run_ts: dt.datetime, prefix: str = "") -> DataFrame:
    """Add the run's UTC year, month, day, hour, minute and the unpadded ``folder`` path."""
    ts = _ts(run_ts)
    day = utc_date(ts)
    return df.select(
        "*",
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
        (F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600)).cast("int").alias("hour"),
        (F.floor(F.pmod(F.unix_seconds(ts), F.lit(3600)) / 60)).cast("int").alias("minute"),
        run_folder(ts, prefix).alias("folder"),
    )

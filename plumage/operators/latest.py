"""Current state of landed tweets: one row per tweet id, its latest landing.

A tweet can be landed again by a later run, and some lines are stored twice.
Reports that count each tweet once use the row with the greatest
``ingested_at_int``.  The window keeps one row per id; Spark places a partial
group limit before the shuffle, so only candidate rows cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.times import iso_instant, stamp_instant, utc_date


def latest_landing(timeline: DataFrame, *columns) -> DataFrame:
    """Keep, per tweet id, one row with the greatest ``ingested_at_int``.

    ``columns`` are the output columns (names or aliased expressions); they are
    projected before the shuffle so only what is needed moves.
    """
    cols = list(columns) or list(timeline.columns)
    base = timeline.select(
        F.col("id").alias("__id"), F.col("ingested_at_int").alias("__stamp"), *cols
    )
    w = Window.partitionBy("__id").orderBy(F.col("__stamp").desc())
    return (
        base.withColumn("__rn", F.row_number().over(w))
        .filter(F.col("__rn") == 1)
        .drop("__rn", "__id", "__stamp")
    )


def tweets_latest(timeline: DataFrame) -> DataFrame:
    """Merged current table: the latest landing per id, landing count and first stamp."""
    return (
        timeline.groupBy("id")
        .agg(
            F.max_by(
                F.struct("author_id", "text", "lang", "created_at", "ingested_at_int"),
                "ingested_at_int",
            ).alias("last"),
            F.count(F.lit(1)).alias("landings"),
            F.min("ingested_at_int").alias("first_ingested_at_int"),
        )
        .select(
            "id",
            "last.author_id",
            "last.text",
            "last.lang",
            "last.created_at",
            "last.ingested_at_int",
            "landings",
            "first_ingested_at_int",
        )
    )


LANDING_STATE_COLUMNS = ("id", "ingested_at_int", "rows", "author_id", "text", "lang", "created_at")


def landing_state(increment: DataFrame) -> DataFrame:
    """An increment reduced to one row per (id, landing stamp) with its row count.

    Rows equal in id and stamp are copies of one landed line.
    """
    return increment.groupBy("id", "ingested_at_int").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("author_id").alias("author_id"),
        F.first("text").alias("text"),
        F.first("lang").alias("lang"),
        F.first("created_at").alias("created_at"),
    ).select(*LANDING_STATE_COLUMNS)


def merged_states(states: DataFrame) -> DataFrame:
    """The states of several increments as one: copies of a landed line in different increments are added up."""
    return states.groupBy("id", "ingested_at_int").agg(
        F.sum("rows").alias("rows"), *[F.first(c).alias(c) for c in LANDING_STATE_COLUMNS[3:]])


def current_tweets(state: DataFrame) -> DataFrame:
    """The current table from the states of all increments: latest landing per id, landings, first stamp."""
    return (
        state.groupBy("id")
        .agg(
            F.max_by(F.struct("author_id", "text", "lang", "created_at", "ingested_at_int"),
                     "ingested_at_int").alias("last"),
            F.sum("rows").cast("long").alias("landings"),
            F.min("ingested_at_int").alias("first_ingested_at_int"),
        )
        .select("id", "last.author_id", "last.text", "last.lang", "last.created_at",
                "last.ingested_at_int", "landings", "first_ingested_at_int")
    )


def duplicate_landings(timeline: DataFrame) -> DataFrame:
    """Tweets with two or more stored rows: copies, distinct landings, first and last stamp."""
    return (
        timeline.groupBy("id")
        .agg(
            F.max_by("author_id", "ingested_at_int").alias("author_id"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingested_at_int").alias("landings"),
            F.min("ingested_at_int").alias("first_ingested_at_int"),
            F.max("ingested_at_int").alias("last_ingested_at_int"),
        )
        .filter(F.col("rows") >= 2)
        .select(
            "id",
            "author_id",
            "rows",
            "landings",
            (F.col("rows") - F.col("landings")).alias("exact_copies"),
            "first_ingested_at_int",
            "last_ingested_at_int",
        )
    )


def late_arrivals(timeline: DataFrame, min_hours: float = 24.0) -> DataFrame:
    """Landings that arrived ``min_hours`` or more after the tweet was created."""
    rows = (
        timeline.select(
            "id",
            "author_id",
            "ingested_at_int",
            iso_instant("created_at").alias("created_ts"),
            stamp_instant("ingested_at_int").alias("ingested_ts"),
        )
        .filter(F.col("created_ts").isNotNull())
        .withColumn(
            "lag_hours",
            (F.unix_micros("ingested_ts") - F.unix_micros("created_ts")) / F.lit(3_600_000_000.0),
        )
        .filter(F.col("lag_hours") >= min_hours)
    )
    return rows.dropDuplicates(["id", "ingested_at_int"]).select(
        "id", "author_id", "created_ts", "ingested_ts", "lag_hours"
    )


def tweets_by_created_date(timeline: DataFrame) -> DataFrame:
    """Rows and distinct tweets per UTC creation date; unreadable times form a null group."""
    return (
        timeline.select("id", utc_date(iso_instant("created_at")).alias("created_date"))
        .groupBy("created_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("tweets"))
    )


def ingest_lag_quantiles(timeline: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: rows used and approximate p50/p90/p99 of the landing delay in seconds."""
    lag = (
        F.unix_micros(stamp_instant("ingested_at_int")) - F.unix_micros(iso_instant("created_at"))
    ) / F.lit(1_000_000.0)
    q = F.percentile_approx("lag_seconds", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        timeline.select("lang", lag.alias("lag_seconds"))
        .filter(F.col("lag_seconds").isNotNull())
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select(
            "lang",
            "rows",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )

"""Checkpointed streaming jobs over the landing stream of the timeline.

A tweet can be landed again at any time, and increments can arrive in any
order.  So each micro-batch is reduced to one row per tweet, its first or its
newest landing, and becomes an increment of a table, which a replay overwrites.
Increments are merged in tiers, again to one row per tweet, so a batch costs
about what it brings, however much has come before.
All of this is built-in aggregation, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.functions.sentiment import sentiment_label
from plumage.functions.text import fold_tags
from plumage.functions.times import iso_instant, utc_hour_start
from plumage.plans.processing import (
    MAX_FILES_PER_BATCH,
    read_outputs,
    process_increment,
    stream_input,
    timeline_input_path,
)
from plumage.runtime import fresh_dir
from plumage.schema import TIMELINE
from plumage.sources.increments import add_increment, read_increments


def _one_per_tweet(landed: DataFrame, newest: bool) -> DataFrame:
    """The newest or the first of the landings ``(id, stamp, kept)`` of each tweet."""
    pick, edge = (F.max_by, F.max) if newest else (F.min_by, F.min)
    return landed.groupBy("id").agg(edge("stamp").alias("stamp"), pick("kept", "stamp").alias("kept"))


def _stream_landings(spark: SparkSession, input_path: str, out: str, checkpoint: str, fmt: str,
                     max_files_per_trigger: int | None, rows: Callable[[DataFrame], DataFrame],
                     newest: bool = True) -> DataFrame:
    """Log all input not processed before under ``out``; returns one landing per tweet of all input so far."""
    def reduced(landed: DataFrame) -> DataFrame:
        return _one_per_tweet(landed, newest)

    def write(batch: DataFrame, batch_id: int) -> None:
        add_increment(reduced(rows(batch)), f"{out}/landings", batch_id, reduced)

    stream_input(spark, input_path, fmt, max_files_per_trigger).writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    schema = reduced(rows(spark.createDataFrame([], TIMELINE))).schema
    return reduced(read_increments(spark, f"{out}/landings", schema))


def _with_content(landed: DataFrame) -> DataFrame:
    return landed.select("id", F.col("ingested_at_int").alias("stamp"),
                         F.struct("author_id", "created_at", "text").alias("kept"))


def stream_dedupe_tweets(spark: SparkSession, input_path: str, out: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Each tweet once, at its first landing, in whatever order increments arrive."""
    return _stream_landings(spark, input_path, out, checkpoint, fmt, max_files_per_trigger,
                            _with_content, newest=False).select(
        "id", "kept.*", F.col("stamp").alias("first_ingested_at_int"))


def _hour_tag_groups(landed: DataFrame) -> DataFrame:
    """Each landed row with its hour's tags and their uses."""
    window = utc_hour_start(iso_instant("created_at"))
    tags = fold_tags(F.transform("entities.hashtags", lambda h: h["tag"]))
    rows = landed.select("id", "ingested_at_int", window.alias("window_start"), tags.alias("tags"))
    # Count each tag's uses within the row without leaving the row.
    uniq = F.array_distinct("tags")
    groups = F.when(
        F.col("window_start").isNotNull() & F.col("tags").isNotNull(),
        F.transform(uniq, lambda t: F.struct(
            F.col("window_start").alias("window_start"), t.alias("tag"),
            F.size(F.filter("tags", lambda x: x.eqNullSafe(t))).cast("long").alias("n"),
        )),
    ).otherwise(F.array().cast("array<struct<window_start:timestamp,tag:string,n:bigint>>"))
    return rows.select("id", F.col("ingested_at_int").alias("stamp"), groups.alias("kept"))


def stream_hourly_hashtag_counts(spark: SparkSession, input_path: str, out: str, checkpoint: str,
                                 fmt: str = "parquet", max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Hashtag uses and tweets per creation hour; late landings included, re-landings once."""
    landed = _stream_landings(spark, input_path, out, checkpoint, fmt, max_files_per_trigger,
                              _hour_tag_groups)
    return landed.select(F.inline("kept")).groupBy("window_start", "tag").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("tweets"))


def _with_label(landed: DataFrame) -> DataFrame:
    return landed.select("id", F.col("ingested_at_int").alias("stamp"),
                         F.struct("lang", sentiment_label("text", "lang").alias("sentiment")).alias("kept"))


def stream_sentiment_counts(spark: SparkSession, input_path: str, out: str, checkpoint: str,
                            fmt: str = "parquet", max_files_per_trigger: int | None = MAX_FILES_PER_BATCH) -> DataFrame:
    """Tweets per (language, lexicon label), each tweet at its latest landing."""
    landed = _stream_landings(spark, input_path, out, checkpoint, fmt, max_files_per_trigger, _with_label)
    return landed.select("kept.*").groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("tweets"))


# ----- the processing job as a stream -----

def rows_per_tweet(outputs: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, tweet id) of the written outputs."""
    parts = []
    for name, df in outputs.items():
        key = "id" if name == "tweets_sent" else "tweet_id"
        parts.append(df.groupBy(F.col(key).alias("tweet_id")).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "tweet_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----- jobs over a data folder -----

def _job(kind):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        work = fresh_dir(spark, f"stream-{kind.__name__}")
        return kind(spark, timeline_input_path(data_dir), f"{work}/out", f"{work}/checkpoint")
    job.__name__ = kind.__name__ + "_job"
    job.__doc__ = kind.__doc__
    return job


stream_dedupe_tweets_job = _job(stream_dedupe_tweets)
stream_hourly_hashtag_counts_job = _job(stream_hourly_hashtag_counts)
stream_sentiment_counts_job = _job(stream_sentiment_counts)


def stream_process_timeline_job(spark: SparkSession, data_dir: str, env: str = "prod") -> DataFrame:
    """Process the timeline as a checkpointed stream, run again (a no-op), and report rows per tweet."""
    work = fresh_dir(spark, "stream-process")
    src, out, ck = timeline_input_path(data_dir), f"{work}/out", f"{work}/checkpoint"
    process_increment(spark, src, out, ck, env)
    process_increment(spark, src, out, ck, env)
    return rows_per_tweet(read_outputs(spark, out, env))


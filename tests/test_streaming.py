"""Processing as a stream: increments, restarts, replays and idle runs equal one batch."""

import pytest
from pyspark.sql import functions as F

from plumage.functions.text import fold_tags
from plumage.functions.times import iso_instant, utc_hour_start
from plumage.operators.latest import latest_landing
from plumage.functions.sentiment import sentiment_label
from plumage.streaming import landing_stream
from tests.timeline_rows import frame, increments


def _write_increment(spark, rows, folder, n):
    frame(spark, rows).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/part-{n}")


def _table_rows(df, name):
    cols = [c for c in df.columns if c not in ("id", "batch_id")] if name != "tweets_sent" else \
        [c for c in df.columns if c != "batch_id"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_order)


def _order(row):
    return tuple((x is None, str(x)) for x in row)


class ExplodingScorer:
    """A plug-in scorer that always fails, to interrupt a batch between table writes."""

    def score(self, texts, lang):
        raise RuntimeError("scorer unavailable")


def test_stream_counts_and_dedupe(spark, tmp_path):
    src = str(tmp_path / "in")
    incs = increments()
    for n, rows in enumerate(incs):
        _write_increment(spark, rows, src, n)
    pattern = src + "/*"
    hourly = landing_stream.stream_hourly_hashtag_counts(
        spark, pattern, str(tmp_path / "h"), str(tmp_path / "hck"), max_files_per_trigger=1)
    every = frame(spark, [r for inc in incs for r in inc])
    latest = latest_landing(every, "id", utc_hour_start(iso_instant("created_at")).alias("window_start"),
                            F.col("entities.hashtags").alias("h"))
    uses = latest.filter(F.col("window_start").isNotNull()).select(
        "id", "window_start", F.explode(fold_tags(F.transform("h", lambda x: x["tag"]))).alias("tag"))
    want = uses.groupBy("window_start", "tag").agg(F.count(F.lit(1)).alias("occurrences"),
                                                   F.count_distinct("id").alias("tweets"))
    assert sorted(hourly.collect(), key=_order) == sorted(want.collect(), key=_order)

    counts = landing_stream.stream_sentiment_counts(
        spark, pattern, str(tmp_path / "s"), str(tmp_path / "sck"), max_files_per_trigger=1)
    labels = latest_landing(every, "lang", sentiment_label("text", "lang").alias("sentiment"))
    want_counts = labels.groupBy("lang", "sentiment").agg(F.count(F.lit(1)).alias("tweets"))
    assert sorted(counts.collect(), key=_order) == sorted(want_counts.collect(), key=_order)

    first = landing_stream.stream_dedupe_tweets(
        spark, pattern, str(tmp_path / "d"), str(tmp_path / "dck"), max_files_per_trigger=1)
    rows = {r["id"]: r for r in first.collect()}
    assert len(rows) == every.select("id").distinct().count()
    assert rows["1003"]["first_ingested_at_int"] == 20240102031000
    assert rows["1016"]["first_ingested_at_int"] == 20240102061000
    # A restart with no new input emits nothing more.
    again = landing_stream.stream_dedupe_tweets(
        spark, pattern, str(tmp_path / "d"), str(tmp_path / "dck"), max_files_per_trigger=1)
    assert again.count() == len(rows)

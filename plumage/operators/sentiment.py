"""Sentiment labelling of the timeline: native, batched through a plug-in, and reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumage.functions.sentiment import (
    LABELS,
    NOT_SUPPORTED,
    SUPPORTED_LANGUAGES,
    LexiconScorer,
    sentiment_label,
    sentiment_scores,
)
from plumage.functions.times import iso_instant, utc_date
from plumage.operators.columns import language_filter, length_filter, row_limit, text_length
from plumage.operators.latest import latest_landing

MAX_BATCH = 25


def label_rows(timeline: DataFrame) -> DataFrame:
    """``id, lang, sentiment`` for every row, repeats included."""
    return timeline.select("id", "lang", sentiment_label("text", "lang").alias("sentiment"))


def score_rows(timeline: DataFrame) -> DataFrame:
    """The four lexicon scores of every row; null for unsupported languages or null text."""
    s = sentiment_scores("text", "lang").alias("s")
    return timeline.select("id", "lang", s).select(
        "id", "lang", "s.positive", "s.negative", "s.neutral", "s.mixed"
    )


def eligible_for_scoring(timeline: DataFrame, langs=("en",), lo: int = 10, hi: int = 4500) -> DataFrame:
    """Rows in ``langs`` whose code-point length is strictly between ``lo`` and ``hi``."""
    rows = length_filter(language_filter(timeline.select("id", "author_id", "text", "lang"), langs), lo, hi)
    return text_length(rows).select("id", "author_id", "text_len")


def eligibility_counts(timeline: DataFrame, langs=("en",), lo: int = 10, hi: int = 4500) -> DataFrame:
    """All rows and eligible rows, counted in one pass."""
    n = F.char_length("text")
    ok = F.col("lang").isin(*langs) & (n > lo) & (n < hi)
    return timeline.agg(
        F.count(F.lit(1)).alias("n_input"), F.count_if(F.coalesce(ok, F.lit(False))).alias("n_eligible")
    )


def scoring_sample(timeline: DataFrame, n: int = 100, order_by=None) -> DataFrame:
    """Up to ``n`` eligible English rows (id and text) for a trial scoring run."""
    rows = length_filter(language_filter(timeline.select("id", "text", "lang"), ("en",)))
    return row_limit(rows.select("id", "text"), n, order_by)


# ----- batched scoring through a plug-in -----

def _score_frames(frames: Iterator[pd.DataFrame], scorer_factory: Callable, languages,
                  batch_size: int) -> Iterator[pd.DataFrame]:
    scorer = None  # one scorer per task, created only if a supported row shows up
    for pdf in frames:
        out = pd.Series(NOT_SUPPORTED, index=pdf.index, dtype=object)
        supported = pdf["lang"].isin(languages)
        out[supported & pdf["text"].isna()] = None
        todo = pdf[supported & pdf["text"].notna()]
        for lang, group in todo.groupby("lang", sort=False):
            for start in range(0, len(group), batch_size):
                chunk = group.iloc[start:start + batch_size]
                if scorer is None:
                    scorer = scorer_factory()
                labels = list(scorer.score(chunk["text"].tolist(), lang))
                if len(labels) != len(chunk):
                    raise ValueError("scorer returned a different number of labels")
                out[chunk.index] = labels
        yield pdf.assign(sentiment=out)


def batched_sentiment(df: DataFrame, scorer_factory: Callable = LexiconScorer,
                      languages=SUPPORTED_LANGUAGES, batch_size: int = MAX_BATCH) -> DataFrame:
    """Add ``sentiment`` to rows with ``text`` and ``lang``, through a plug-in scorer.

    Each task creates one scorer and calls it with at most ``batch_size`` texts
    of a single language; unsupported languages are labelled without a call,
    empty calls never happen, and every input row yields exactly one output
    row.  Arrow batches carry the rows, so the Python side is vectorised.
    """
    if not 1 <= batch_size:
        raise ValueError("batch_size must be positive")
    langs = tuple(languages)
    schema = T.StructType(df.schema.fields + [T.StructField("sentiment", T.StringType())])
    return df.mapInPandas(lambda it: _score_frames(it, scorer_factory, langs, batch_size), schema)


# ----- reports over labelled tweets -----

def _latest_labelled(timeline: DataFrame, *extra) -> DataFrame:
    return latest_landing(
        timeline, "id", *extra, sentiment_label("text", "lang").alias("sentiment")
    )


def sentiment_by_language_day(timeline: DataFrame) -> DataFrame:
    """Distinct tweets per (UTC creation day, language, label); nulls are groups."""
    day = utc_date(iso_instant("created_at")).alias("day")
    latest = _latest_labelled(timeline, "lang", day)
    return latest.groupBy("day", "lang", "sentiment").agg(F.count(F.lit(1)).alias("tweets"))


def sentiment_cube(timeline: DataFrame) -> DataFrame:
    """Tweet counts rolled up (lang, sentiment, day) -> (lang, sentiment) -> lang -> total.

    Each tweet is one row after the latest-landing step, so a rollup of row
    counts equals distinct tweets per group.
    """
    day = utc_date(iso_instant("created_at")).alias("day")
    latest = _latest_labelled(timeline, "lang", day)
    level = (F.grouping("sentiment") + F.grouping("day") + F.grouping("lang")).cast("int")
    return latest.rollup("lang", "sentiment", "day").agg(
        level.alias("grouping_level"), F.count(F.lit(1)).alias("tweets")
    ).select("grouping_level", "lang", "sentiment", "day", "tweets")


def author_sentiment_profile(timeline: DataFrame) -> DataFrame:
    """Per author: tweets, scored tweets, counts per label and the positive share."""
    latest = _latest_labelled(timeline, "author_id")

    def n(label):
        return F.count_if(F.col("sentiment") == label).alias(label.lower())

    prof = latest.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count_if(F.col("sentiment").isin(*LABELS)).alias("scored"),
        n("POSITIVE"), n("NEGATIVE"), n("NEUTRAL"), n("MIXED"),
    )
    return prof.withColumn(
        "positive_share",
        F.when(F.col("scored") > 0, F.col("positive") / F.col("scored")),
    )


def latest_service_labels(scores: DataFrame) -> DataFrame:
    """The hosted scorer's label per tweet: latest ``scored_at``, ties to the smallest label."""
    order = F.struct((-F.unix_micros("scored_at")).alias("t"), F.col("sentiment").alias("s"))
    return scores.groupBy("tweet_id").agg(F.min_by("sentiment", order).alias("sentiment"))


def sentiment_label_agreement(timeline: DataFrame, scores: DataFrame) -> DataFrame:
    """Counts per (language, service label, lexicon label) over tweets both labelled."""
    service = latest_service_labels(scores).withColumnRenamed("sentiment", "service_sentiment")
    latest = _latest_labelled(timeline, "lang").withColumnRenamed("sentiment", "lexicon_sentiment")
    joined = service.join(latest, service["tweet_id"] == latest["id"], "inner")
    return joined.groupBy("lang", "service_sentiment", "lexicon_sentiment").agg(
        F.count(F.lit(1)).alias("tweets")
    )

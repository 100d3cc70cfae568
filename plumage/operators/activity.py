"""Author, link and named-entity reports over the timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.sentiment import sentiment_label
from plumage.functions.text import url_domain
from plumage.functions.times import iso_instant, iso_weekday, utc_date, utc_hour
from plumage.operators.latest import latest_landing


def author_activity(timeline: DataFrame) -> DataFrame:
    """Per author: rows, tweets, first/last creation, languages, tweets with entities, retweets.

    Rows are first reduced per (author, tweet), then per author, so a prolific
    account costs one partial row per task and no distinct-count expansion.
    """
    created = iso_instant("created_at")
    per_tweet = timeline.groupBy("author_id", "id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(created).alias("first_created"),
        F.max(created).alias("last_created"),
        F.collect_set("lang").alias("langs"),
        F.max(F.col("entities").isNotNull().cast("int")).alias("has_entities"),
        F.max(F.col("text").startswith("RT @").cast("int")).alias("is_retweet"),
    )
    return per_tweet.groupBy("author_id").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("tweets"),
        F.min("first_created").alias("first_created"),
        F.max("last_created").alias("last_created"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("langs")))).alias("languages"),
        F.count_if(F.col("has_entities") == 1).alias("with_entities"),
        F.count_if(F.col("is_retweet") == 1).alias("retweets"),
    )


def posting_hour_profile(timeline: DataFrame) -> DataFrame:
    """Distinct tweets per author, ISO weekday and UTC hour of creation."""
    latest = latest_landing(timeline, "id", "author_id", iso_instant("created_at").alias("ts"))
    return (
        latest.filter(F.col("ts").isNotNull())
        .select("author_id", iso_weekday(utc_date("ts")).alias("weekday"), utc_hour("ts").alias("hour"))
        .groupBy("author_id", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("tweets"))
    )


def _fields(array_col: str, *names: str):
    """Only the named element fields of an array of structs, so scans and shuffles carry no more."""
    return F.transform(array_col, lambda e: F.struct(*[e[n].alias(n) for n in names]))


def _latest_links(timeline: DataFrame) -> DataFrame:
    urls = _fields("entities.urls", "expanded_url", "unwound_url", "status")
    latest = latest_landing(timeline, "id", "author_id", urls.alias("urls"))
    return latest.select("id", "author_id", F.explode("urls").alias("u"))


def url_domain_counts(timeline: DataFrame) -> DataFrame:
    """Links, tweets, authors and status-200 links per website domain."""
    links = _latest_links(timeline).select(
        "id", "author_id", url_domain(F.col("u.expanded_url")).alias("domain"),
        F.col("u.status").alias("status"),
    )
    return links.groupBy("domain").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("id").alias("tweets"),
        F.count_distinct("author_id").alias("authors"),
        F.count_if(F.col("status") == 200).alias("ok_links"),
    )


def url_status_report(timeline: DataFrame) -> DataFrame:
    """Links and tweets per HTTP status (null included) and how many were redirected."""
    links = _latest_links(timeline)
    unwound, expanded = F.col("u.unwound_url"), F.col("u.expanded_url")
    redirected = unwound.isNotNull() & ~unwound.eqNullSafe(expanded)
    return links.groupBy(F.col("u.status").alias("url_status")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("id").alias("tweets"),
        F.count_if(redirected).alias("redirected"),
    )


def _latest_annotations(timeline: DataFrame) -> DataFrame:
    anns = _fields("entities.annotations", "type", "normalized_text", "probability")
    latest = latest_landing(timeline, "id", anns.alias("anns"))
    return latest.select("id", F.explode("anns").alias("a"))


def annotation_entity_counts(timeline: DataFrame) -> DataFrame:
    """Occurrences, tweets and probability statistics per (type, normalized text)."""
    anns = _latest_annotations(timeline)
    return anns.groupBy(F.col("a.type").alias("type"), F.col("a.normalized_text").alias("normalized_text")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("id").alias("tweets"),
        F.avg("a.probability").alias("avg_probability"),
        F.min("a.probability").alias("min_probability"),
    )


def top_annotations_by_type(counts: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` entities of each type by tweets; ties by text."""
    w = Window.partitionBy("type").orderBy(F.col("tweets").desc(), F.col("normalized_text").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("type", F.col("rank").cast("int"), "normalized_text", "tweets")
    )


def annotation_sentiment(timeline: DataFrame) -> DataFrame:
    """Distinct tweets per (type, normalized text, sentiment label of the tweet)."""
    latest = latest_landing(
        timeline, "id", sentiment_label("text", "lang").alias("sentiment"),
        _fields("entities.annotations", "type", "normalized_text").alias("anns"),
    )
    anns = latest.select("id", "sentiment", F.explode("anns").alias("a"))
    return anns.groupBy(
        F.col("a.type").alias("type"), F.col("a.normalized_text").alias("normalized_text"), "sentiment"
    ).agg(F.count_distinct("id").alias("tweets"))


def mention_sentiment(timeline: DataFrame) -> DataFrame:
    """Tone toward each mentioned user: distinct tweets mentioning them, per lexicon label."""
    latest = latest_landing(
        timeline, "id", sentiment_label("text", "lang").alias("sentiment"),
        F.transform("entities.mentions", lambda m: m["id"]).alias("mentioned"),
    )
    uses = latest.select("id", "sentiment", F.explode(F.array_distinct("mentioned")).alias("mentioned_userid"))
    return uses.filter(F.col("mentioned_userid").isNotNull()).groupBy("mentioned_userid", "sentiment").agg(
        F.count(F.lit(1)).alias("tweets")
    )


def account_daily_volume(timeline: DataFrame, window_days: int = 7) -> DataFrame:
    """Tweets per account and UTC creation day, with the mean of the previous ``window_days`` days.

    Days without tweets count as zero; the window runs over one account's days,
    which are bounded by the calendar, not by its volume.
    """
    day = utc_date(iso_instant("created_at")).alias("day")
    latest = latest_landing(timeline, "id", "author_id", day).filter(F.col("day").isNotNull())
    daily = latest.groupBy("author_id", "day").agg(F.count(F.lit(1)).alias("tweets"))
    w = Window.partitionBy("author_id").orderBy(F.unix_date("day")).rangeBetween(-window_days, -1)
    return daily.withColumn(
        "prev_avg", F.coalesce(F.sum("tweets").over(w), F.lit(0)).cast("double") / window_days
    )


def hashtag_language_mix(timeline: DataFrame) -> DataFrame:
    """Distinct tweets per folded hashtag and language (null language is a group)."""
    from plumage.functions.text import fold_tags

    latest = latest_landing(timeline, "id", "lang",
                            F.transform("entities.hashtags", lambda h: h["tag"]).alias("raw_tags"))
    uses = latest.select("id", "lang", F.explode(F.array_distinct(fold_tags("raw_tags"))).alias("tag"))
    return uses.groupBy("tag", "lang").agg(F.count(F.lit(1)).alias("tweets"))

"""Hashtag reports over the timeline.

Reports that count tweets use each tweet's latest landing.  Tags are folded
(NFC, then lower-case) where the report compares tags, and kept exactly as
given where it lists them.  Aggregations are partial before the shuffle, so a
hot tag costs one row per task, not one row per use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.sentiment import sentiment_label
from plumage.functions.text import fold_tag, fold_tags
from plumage.functions.times import iso_instant, utc_date, utc_hour_start
from plumage.operators.components import component_roots
from plumage.operators.latest import latest_landing
from plumage.runtime import ensure_checkpoint_dir


def _tags_of(col: str = "entities.hashtags"):
    return F.transform(F.col(col), lambda h: h["tag"])


def daily_tag_counts(timeline: DataFrame) -> DataFrame:
    """Occurrences, tweets and authors per (UTC creation day, folded tag)."""
    day = utc_date(iso_instant("created_at")).alias("day")
    latest = latest_landing(timeline, "id", "author_id", day, _tags_of().alias("raw_tags"))
    uses = latest.filter(F.col("day").isNotNull()).select(
        "day", "id", "author_id", F.explode(fold_tags("raw_tags")).alias("tag")
    )
    return uses.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("id").alias("tweets"),
        F.count_distinct("author_id").alias("authors"),
    )


def trending_hashtags(daily: DataFrame, min_tweets: int = 10, factor: float = 3.0,
                      window_days: int = 7) -> DataFrame:
    """Days where a tag's tweets reach ``factor`` times its mean of the previous days.

    Days without use count as zero: the range frame over day numbers sums only
    the days present, and the sum is divided by the full window length.
    """
    day_no = F.unix_date("day")
    w = Window.partitionBy("tag").orderBy(day_no).rangeBetween(-window_days, -1)
    with_base = daily.select("day", "tag", "tweets").withColumn(
        "baseline", F.coalesce(F.sum("tweets").over(w), F.lit(0)).cast("double") / window_days
    )
    return with_base.filter(
        (F.col("tweets") >= min_tweets) & (F.col("tweets") >= factor * F.col("baseline"))
    ).select(
        "day",
        "tag",
        "tweets",
        "baseline",
        F.when(F.col("baseline") > 0, F.col("tweets") / F.col("baseline")).alias("ratio"),
    )


def hashtag_events(timeline: DataFrame, one_in: int = 10) -> DataFrame:
    """Trending tags put together into events: their days, tags, tweets and authors, and the day of their peak.

    A trending tag belongs with itself on the next day, and with another of its day if at least one in ``one_in``
    tweets with the rarer one uses both.  An event is all that is linked so, directly or through others.
    """
    ensure_checkpoint_dir(timeline.sparkSession)
    latest = latest_landing(timeline, "id", "author_id", utc_date(iso_instant("created_at")).alias("day"),
                            _tags_of().alias("raw_tags")).filter("day IS NOT NULL")
    uses = latest.select("id", "author_id", "day", F.explode(F.array_distinct(fold_tags("raw_tags"))).alias("tag"))
    trending = trending_hashtags(uses.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("tweets"))).select(
        "day", "tag", "tweets").checkpoint()
    taking_part = uses.join(trending, ["day", "tag"]).checkpoint()

    def place(day, tag):
        return F.struct(F.col(day).alias("day"), F.col(tag).alias("tag"))

    other = taking_part.select("id", F.col("tag").alias("other"), F.col("tweets").alias("other_tweets"))
    together = taking_part.join(other, "id").filter("tag < other").groupBy("day", "tag", "other").agg(
        F.count(F.lit(1)).alias("both"), F.min(F.least("tweets", "other_tweets")).alias("rarer"))
    following = trending.select("tag", F.date_sub("day", 1).alias("day"), F.col("day").alias("next_day"))
    links = together.filter(F.col("both") * one_in >= F.col("rarer")).select(
        place("day", "tag").alias("u"), place("day", "other").alias("v")).union(
        trending.join(following, ["day", "tag"]).select(place("day", "tag"), place("next_day", "tag")))
    members = trending.withColumn("u", place("day", "tag")).join(component_roots(links), "u", "left").select(
        "day", "tag", "tweets", F.coalesce("root", "u").alias("event"))
    spans = members.groupBy("event").agg(
        F.min(F.struct("day", -F.col("tweets"), "tag")).alias("first"), F.max("day").alias("last_day"),
        F.array_sort(F.collect_set("tag")).alias("tags"))
    tweets = taking_part.join(members.drop("tweets"), ["day", "tag"]).select("event", "day", "id", "author_id").distinct()
    # A tweet has one day, so the days of an event add up to its tweets.
    peaks = tweets.groupBy("event", "day").agg(F.count(F.lit(1)).alias("n")).groupBy("event").agg(
        F.sum("n").alias("tweets"), F.min(F.struct(-F.col("n"), "day")).alias("peak"))
    authors = tweets.groupBy("event").agg(F.count_distinct("author_id").alias("authors"))
    return spans.join(peaks, "event").join(authors, "event").select(
        F.col("first.day").alias("first_day"), F.col("first.tag").alias("first_tag"), "last_day", "tags", "tweets", "authors",
        F.col("peak.day").alias("peak_day"))


def hourly_bursts(timeline: DataFrame, min_tweets: int = 3, factor: int = 3, window_hours: int = 24) -> DataFrame:
    """Hours in which a tag's tweets reach ``factor`` times its hourly mean of the hours before."""
    hour = utc_hour_start(iso_instant("created_at")).alias("hour")
    latest = latest_landing(timeline, hour, _tags_of().alias("raw_tags")).filter("hour IS NOT NULL")
    hourly = latest.select("hour", F.explode(F.array_distinct(fold_tags("raw_tags"))).alias("tag")).groupBy(
        "hour", "tag").agg(F.count(F.lit(1)).alias("tweets"))
    before = Window.partitionBy("tag").orderBy(F.unix_seconds("hour")).rangeBetween(-3600 * window_hours, -1)
    known = hourly.withColumn("before", F.coalesce(F.sum("tweets").over(before), F.lit(0)))
    baseline = F.col("before") / window_hours
    return known.filter((F.col("tweets") >= min_tweets) & (F.col("tweets") * window_hours >= factor * F.col("before"))).select(
        "hour", "tag", "tweets", baseline.alias("baseline"),
        F.when(F.col("before") > 0, F.col("tweets") / baseline).alias("ratio"))


def hashtag_cooccurrence(timeline: DataFrame) -> DataFrame:
    """Tweets per unordered pair of different folded tags used together.

    Pairs are formed inside each tweet's own tag set, which is bounded by the
    tweet's length; they are then counted with a partial aggregation.
    """
    latest = latest_landing(timeline, "id", _tags_of().alias("raw_tags"))
    tag_sets = latest.select(F.array_sort(F.array_distinct(fold_tags("raw_tags"))).alias("tags"))
    def with_each(a):
        return F.transform("tags", lambda b: F.struct(a.alias("a"), b.alias("b")))

    all_pairs = F.flatten(F.transform("tags", with_each))
    pairs = tag_sets.filter(F.size("tags") >= 2).select(
        F.explode(F.filter(all_pairs, lambda p: p["a"] < p["b"])).alias("pair")
    )
    return pairs.groupBy(F.col("pair.a").alias("tag_a"), F.col("pair.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tweets")
    )


def hashtag_case_variants(timeline: DataFrame) -> DataFrame:
    """Folded tags written in two or more raw spellings, with every spelling."""
    # Count each raw spelling in the JVM first; only distinct spellings are folded in Python.
    spellings = timeline.select(F.explode(_tags_of()).alias("raw")).groupBy("raw").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_spelling = spellings.select("raw", "n", fold_tag("raw").alias("tag"))
    return (
        per_spelling.groupBy("tag")
        .agg(
            F.count("raw").alias("spellings"),
            F.array_sort(F.collect_list("raw")).alias("variants"),
            F.sum("n").alias("occurrences"),
        )
        .filter(F.col("spellings") >= 2)
        .select("tag", "spellings", "variants", F.col("occurrences").cast("long"))
    )


def hashtag_first_seen(timeline: DataFrame) -> DataFrame:
    """First use of each folded tag: time, tweet (smallest id on ties), author, tweets overall."""
    latest = latest_landing(
        timeline, "id", "author_id", iso_instant("created_at").alias("created_ts"),
        _tags_of().alias("raw_tags"),
    )
    uses = latest.filter(F.col("created_ts").isNotNull()).select(
        "id", "author_id", "created_ts", F.explode(fold_tags("raw_tags")).alias("tag")
    )
    first = F.min(
        F.struct(
            F.col("created_ts").alias("ts"),
            F.col("id").try_cast("decimal(38,0)").alias("num"),
            F.col("id").alias("id"),
            F.col("author_id").alias("author"),
        )
    ).alias("first")
    return uses.groupBy("tag").agg(first, F.count_distinct("id").alias("tweets")).select(
        "tag",
        F.col("first.ts").alias("first_seen"),
        F.col("first.id").alias("first_tweet_id"),
        F.col("first.author").alias("first_author_id"),
        "tweets",
    )


def author_top_hashtags(timeline: DataFrame, top: int = 3) -> DataFrame:
    """Each author's ``top`` folded tags by distinct tweets; ties by tag."""
    latest = latest_landing(timeline, "id", "author_id", _tags_of().alias("raw_tags"))
    uses = latest.select(
        "author_id", F.explode(F.array_distinct(fold_tags("raw_tags"))).alias("tag")
    )
    counts = uses.groupBy("author_id", "tag").agg(F.count(F.lit(1)).alias("tweets"))
    w = Window.partitionBy("author_id").orderBy(F.col("tweets").desc(), F.col("tag").asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("author_id", F.col("rank").cast("int"), "tag", "tweets")
    )


def hashtag_sentiment_leaderboard(timeline: DataFrame) -> DataFrame:
    """Occurrences, tweets and authors per raw tag and the tweet's sentiment label."""
    latest = latest_landing(
        timeline, "id", "author_id", sentiment_label("text", "lang").alias("sentiment"),
        _tags_of().alias("raw_tags"),
    )
    uses = latest.select("id", "author_id", "sentiment", F.explode("raw_tags").alias("hashtags"))
    return uses.groupBy("hashtags", "sentiment").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("id").alias("tweets"),
        F.count_distinct("author_id").alias("authors"),
    )


def approx_distinct_authors_per_tag(timeline: DataFrame, log_registers: int = 14) -> DataFrame:
    """Exact occurrences and a HyperLogLog estimate of distinct authors per folded tag, all rows.

    A sketch is built per raw spelling, which starts small and grows with its
    authors; sketches of one folded tag are then united.
    """
    raw = timeline.select("author_id", F.explode(_tags_of()).alias("raw")).groupBy("raw").agg(
        F.count(F.lit(1)).alias("n"), F.hll_sketch_agg("author_id", log_registers).alias("sketch"))
    return raw.select("n", "sketch", fold_tag("raw").alias("tag")).groupBy("tag").agg(
        F.sum("n").cast("long").alias("occurrences"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("authors"))


def top_hashtags(timeline: DataFrame, n: int = 20, spellings: int = 10_000, tracked: int = 100_000) -> DataFrame:
    """The ``n`` most used folded tags over every row, with estimated uses.

    One pass keeps a sketch of the most used raw spellings; ``tracked`` bounds
    its memory and so its error.  Only the spellings it names are folded and summed.
    """
    top = timeline.select(F.explode(_tags_of()).alias("raw")).filter(F.col("raw").isNotNull()).agg(
        F.expr(f"approx_top_k(raw, {spellings}, {tracked})").alias("top"))
    uses = top.select(F.explode("top").alias("t")).select(F.col("t.count").alias("n"), fold_tag("t.item").alias("tag"))
    return uses.groupBy("tag").agg(F.sum("n").cast("long").alias("occurrences")).orderBy(
        F.col("occurrences").desc(), F.col("tag")).limit(n)

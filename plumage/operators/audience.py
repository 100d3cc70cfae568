"""What accounts write about, who reacts to them, and whom they reach out to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.sentiment import sentiment_label
from plumage.functions.text import nfc
from plumage.functions.times import iso_instant
from plumage.operators.latest import latest_landing
from plumage.operators.percentiles import exact_percentiles

# Names, tags and links: parts between white space that are no words of the author.
NAMES_TAGS_LINKS = r"(?U)(^|\s)(@|#|https?://)\S*"


def author_keywords(timeline: DataFrame, min_tweets: int = 5, k: int = 10) -> DataFrame:
    """The ``k`` words of each author with the greatest share of all tweets that hold them.

    Words in fewer than ``min_tweets`` of the author's tweets are not considered.  Case and Unicode form do not matter.
    """
    own_text = F.regexp_replace("text", NAMES_TAGS_LINKS, " ").alias("text")
    texts = latest_landing(timeline, "author_id", own_text).select("author_id", F.lower(nfc("text")).alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))
    used = texts.select("author_id", F.explode(words).alias("word")).groupBy("author_id", "word").agg(
        F.count(F.lit(1)).alias("tweets"))
    everyone = used.groupBy("word").agg(F.sum("tweets").alias("all_tweets"))
    shares = used.filter(F.col("tweets") >= min_tweets).join(everyone, "word").withColumn(
        "share", F.col("tweets") / F.col("all_tweets"))
    best = Window.partitionBy("author_id").orderBy(F.desc("share"), F.desc("tweets"), "word")
    return shares.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= k).select(
        "author_id", "word", "position", "tweets", "share")


def _once(tweet_refs: DataFrame) -> DataFrame:
    """Each reply and quote once; a tweet has at most one of each."""
    return tweet_refs.filter("ref_type IN ('replied_to', 'quoted')").dropDuplicates(["tweet_id", "ref_type"]).select(
        F.col("tweet_id").alias("id"), "ref_type", F.col("referenced_tweet_id").alias("target"), "referenced_user_id")


def account_reactions(tweet_refs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Replies and quotes by others that each user draws: how many, by how many, in what tone and how soon.

    The median is that of the first reactions to the user's landed tweets.
    """
    created = F.unix_micros(iso_instant("created_at"))
    reacting = latest_landing(timeline, "id", F.col("author_id").alias("reactor"), created.alias("reacted"),
                              sentiment_label().alias("tone"))
    drawing = latest_landing(timeline, F.col("id").alias("target"), "author_id", created.alias("written"))
    reactions = _once(tweet_refs).join(reacting, "id").join(drawing, "target", "left").withColumn(
        "user_id", F.coalesce("author_id", "referenced_user_id")).filter("user_id != reactor")
    # One row per user and tweet first, so that a tweet with very many reactions is added up before the shuffle.
    first = reactions.groupBy("user_id", "target").agg((F.min("reacted") - F.first("written")).alias("delay"))
    return reactions.groupBy("user_id").agg(
        F.count_distinct("target").alias("tweets"), F.count_if(F.col("ref_type") == "replied_to").alias("replies"),
        F.count_if(F.col("ref_type") == "quoted").alias("quotes"), F.count_distinct("reactor").alias("reactors"),
        F.count_if(F.col("tone") == "POSITIVE").alias("positive"), F.count_if(F.col("tone") == "NEGATIVE").alias("negative"),
    ).join(exact_percentiles(first, "user_id", "delay", [50]), "user_id", "left").select(
        "user_id", "tweets", "replies", "quotes", "reactors", "positive", "negative", (F.col("p50") / 1e6).alias("median_first_s"))


def suggested_accounts(tracked: DataFrame, timeline: DataFrame, tweet_refs: DataFrame) -> DataFrame:
    """Users outside ``tracked(user_id)`` whom tracked accounts mention, answer or quote, and how many do so how often."""
    authors = latest_landing(timeline, "id", "author_id")
    named = F.transform("entities.mentions", lambda m: F.struct(m["id"].alias("user_id"), F.lower(m["username"]).alias("name")))
    own = latest_landing(timeline, "id", "author_id", F.array_distinct(named).alias("named")).join(
        tracked.select(F.col("user_id").alias("author_id")), "author_id", "left_semi")
    mentions = own.select("id", "author_id", F.inline("named"))
    answered = _once(tweet_refs).join(own.select("id", F.col("author_id").alias("by")), "id").join(
        authors.withColumnRenamed("id", "target"), "target", "left").select(
        "id", "by", F.coalesce("author_id", "referenced_user_id"))
    contacts = mentions.select("id", "author_id", "user_id").union(answered).filter("user_id IS NOT NULL").distinct().join(
        tracked, "user_id", "left_anti")
    names = mentions.filter("name IS NOT NULL").groupBy("user_id", "name").agg(F.count(F.lit(1)).alias("n")).groupBy(
        "user_id").agg(F.min(F.struct(-F.col("n"), "name")).alias("best"))
    by_account = contacts.groupBy("user_id", "author_id").agg(F.count(F.lit(1)).alias("tweets"))
    return by_account.groupBy("user_id").agg(F.count(F.lit(1)).alias("accounts"), F.sum("tweets").alias("tweets")).join(
        names, "user_id", "left").select("user_id", F.col("best.name").alias("username"), "accounts", "tweets")

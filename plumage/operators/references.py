"""Who answers, quotes and retweets whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.times import iso_instant, utc_date
from plumage.operators.latest import latest_landing
from plumage.runtime import ensure_checkpoint_dir

RETWEET = r"^RT @([A-Za-z0-9_]+): "


def _references(tweet_refs: DataFrame, kind: str) -> DataFrame:
    """Each reference of a kind once: ``id``, ``target`` and ``target_user``."""
    return tweet_refs.filter(F.col("ref_type") == kind).groupBy(F.col("tweet_id").alias("id")).agg(
        F.first("referenced_tweet_id").alias("target"), F.first("referenced_user_id").alias("target_user"))


def reply_roots(replies: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``steps`` up to it for each of ``replies(id, target)``.

    Every round doubles how far a reply looks up, so a thread of any length takes
    as many rounds as its length has binary digits.  Parents on the way to a
    root lie at every distance, so once a round settles no reply, those left
    lead into circles; they have no root and are left out.
    """
    ensure_checkpoint_dir(replies.sparkSession)
    current = replies.select("id", F.col("target").alias("up"), F.lit(1).cast("long").alias("steps")).checkpoint()
    before, left = None, current.count()
    while left != before:
        ahead = current.select(F.col("id").alias("up"), F.col("up").alias("further"), F.col("steps").alias("more"))
        current = current.join(ahead, "up", "left").select(
            "id", F.coalesce("further", "up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("further").isNotNull().alias("open")).checkpoint()
        before, left = left, current.filter("open").count()
    return current.filter("NOT open").select("id", F.col("up").alias("root"), "steps")


def conversation_threads(tweet_refs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per root of replies: whether it is landed, its replies, their depth and the authors who take part."""
    placed = reply_roots(_references(tweet_refs, "replied_to"))
    threads = placed.groupBy(F.col("root").alias("root_id")).agg(
        F.count(F.lit(1)).alias("replies"), F.max("steps").alias("depth"))
    members = placed.select("id", F.col("root").alias("root_id")).union(threads.select("root_id", "root_id"))
    landed = timeline.select("id", "author_id").distinct()
    taking_part = members.join(landed, "id").groupBy("root_id", "author_id").agg(
        F.bool_or(F.col("id") == F.col("root_id")).alias("of_root"))
    authors = taking_part.groupBy("root_id").agg(
        F.count("author_id").alias("authors"), F.bool_or("of_root").alias("root_landed"))
    return threads.join(authors, "root_id", "left").select(
        "root_id", F.coalesce("root_landed", F.lit(False)).alias("root_landed"), "replies", "depth",
        F.coalesce("authors", F.lit(0)).alias("authors"))


def quote_graph(tweet_refs: DataFrame, timeline: DataFrame) -> DataFrame:
    """Edges from quoting authors to quoted users: quotes, quoted tweets, and whether both quote each other."""
    authors = latest_landing(timeline, "id", "author_id")
    quotes = _references(tweet_refs, "quoted").join(authors, "id").join(
        authors.select(F.col("id").alias("target"), F.col("author_id").alias("target_author")), "target", "left")
    edges = quotes.withColumn("quoted_userid", F.coalesce("target_author", "target_user")).filter(
        "author_id IS NOT NULL AND quoted_userid IS NOT NULL").groupBy("author_id", "quoted_userid").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_distinct("target").alias("quoted_tweets"))
    back = edges.select(F.col("quoted_userid").alias("author_id"), F.col("author_id").alias("quoted_userid"),
                        F.lit(True).alias("mutual"))
    return edges.join(back, ["author_id", "quoted_userid"], "left").select(
        "author_id", "quoted_userid", "quotes", "quoted_tweets", F.coalesce("mutual", F.lit(False)).alias("mutual"))


def retweet_edges(timeline: DataFrame) -> DataFrame:
    """Retweets per UTC day, author and retweeted name, with the user id most often mentioned under that name."""
    name = F.lower(F.regexp_extract("text", RETWEET, 1))
    retweets = latest_landing(
        timeline, utc_date(iso_instant("created_at")).alias("day"), "author_id", name.alias("retweeted_username")
    ).filter("retweeted_username != ''").groupBy("day", "author_id", "retweeted_username").agg(
        F.count(F.lit(1)).alias("retweets"))
    mentioned = F.array_distinct(F.transform("entities.mentions", lambda m: F.struct(
        F.lower(m["username"]).alias("retweeted_username"), m["id"].alias("userid"))))
    uses = latest_landing(timeline, mentioned.alias("mentioned")).select(F.inline("mentioned")).filter("userid IS NOT NULL")
    ids = uses.groupBy("retweeted_username", "userid").agg(F.count(F.lit(1)).alias("tweets")).groupBy(
        "retweeted_username").agg(F.min(F.struct(-F.col("tweets"), "userid")).alias("best"))
    return retweets.join(ids, "retweeted_username", "left").select(
        "day", "author_id", "retweeted_username", F.col("best.userid").alias("retweeted_userid"), "retweets")

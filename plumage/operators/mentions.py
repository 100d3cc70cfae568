"""The who-mentions-whom graph and its analyses.

Edges come from each tweet's latest landing.  Iterative algorithms
(connected components by large-star/small-star rounds, PageRank by power
iteration) run as DataFrame joins and aggregations;
each step is written as a reliable checkpoint, so plans and lineage stay
short and a lost executor costs at most the current step.  Spark removes
superseded checkpoints when spark.cleaner.referenceTracking.cleanCheckpoints is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.components import component_roots
from plumage.operators.latest import latest_landing
from plumage.runtime import ensure_checkpoint_dir

def _materialize(df: DataFrame) -> DataFrame:
    """Write one iteration's table as a reliable checkpoint.

    Caching instead would keep the whole chain of steps in every plan, and
    planning time would grow with the number of iterations.
    """
    return df.checkpoint()


def _as_number(c):
    return F.col(c).try_cast("decimal(38,0)")


def mention_edges(timeline: DataFrame) -> DataFrame:
    """One row per (author, mentioned user id): mentions and distinct tweets."""
    latest = latest_landing(
        timeline, "id", "author_id",
        F.transform("entities.mentions", lambda m: m["id"]).alias("mentioned"),
    )
    uses = latest.select("id", "author_id", F.explode("mentioned").alias("mentioned_userid")).filter(
        F.col("mentioned_userid").isNotNull()
    )
    return uses.groupBy("author_id", "mentioned_userid").agg(
        F.count(F.lit(1)).alias("mentions"), F.count_distinct("id").alias("tweets")
    )


def reciprocal_mentions(edges: DataFrame) -> DataFrame:
    """Pairs of different users who mention each other, with the counts each way."""
    a = edges.select(
        F.col("author_id").alias("user_a"), F.col("mentioned_userid").alias("user_b"),
        F.col("mentions").alias("a_to_b"),
    ).filter(_as_number("user_a") < _as_number("user_b"))
    b = edges.select(
        F.col("mentioned_userid").alias("user_a"), F.col("author_id").alias("user_b"),
        F.col("mentions").alias("b_to_a"),
    )
    return a.join(b, ["user_a", "user_b"], "inner").select("user_a", "user_b", "a_to_b", "b_to_a")


def mentioned_user_names(timeline: DataFrame) -> DataFrame:
    """Per mentioned id: mentions, the usernames seen (sorted), their number and folded number."""
    m = timeline.select(F.explode("entities.mentions").alias("m")).select(
        F.col("m.id").alias("mentioned_userid"), F.col("m.username").alias("username")
    ).filter(F.col("mentioned_userid").isNotNull())
    per_name = m.groupBy("mentioned_userid", "username").agg(F.count(F.lit(1)).alias("n"))
    return per_name.groupBy("mentioned_userid").agg(
        F.sum("n").cast("long").alias("mentions"),
        F.array_sort(F.collect_list("username")).alias("usernames"),
        F.count("username").alias("spellings"),
        F.count_distinct(F.lower("username")).alias("folded_names"),
    )


def _nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("author_id").alias("user_id"))
        .union(edges.select(F.col("mentioned_userid").alias("user_id")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components by alternating large-star and small-star steps.

    Each node is keyed by (id as a number, id), so the component label is the
    smallest user id compared as a number.  The edge set shrinks to one star
    per component in O(log^2 n) rounds, independent of the graph's diameter;
    every round is checkpointed.  Self-mentions add no link, but their user is
    a node (a component of one when it has no other link).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)

    def key(c):
        return F.struct(_as_number(c).alias("num"), F.col(c).alias("id"))

    nodes = _nodes(edges).select(key("user_id").alias("n")).checkpoint()
    pairs = edges.select(key("author_id").alias("u"), key("mentioned_userid").alias("v")).filter(
        F.col("u") != F.col("v"))
    roots = component_roots(pairs)
    labelled = nodes.join(roots, nodes["n"] == roots["u"], "left").select(
        F.col("n.id").alias("user_id"), F.coalesce(F.col("root"), F.col("n")).alias("root"))
    comp = labelled.select("user_id", F.col("root.id").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("user_id", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank of the unweighted directed graph of distinct ``author -> mentioned`` pairs.

    rank(v) = (1 - d) / N + d * (sum of rank(u) / outdeg(u) over edges u -> v
    + sum of rank(u) / N over nodes u without out-edges).  Iterates until the
    largest relative change of a rank is below ``tol``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = _nodes(edges)
    links = (
        edges.select(F.col("author_id").alias("src"), F.col("mentioned_userid").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    links = links.join(outdeg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w")).checkpoint()
    flagged = (
        nodes.join(outdeg.select(F.col("src").alias("user_id")).withColumn("has_out", F.lit(True)),
                   "user_id", "left")
        .select("user_id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = flagged.count()
    if n == 0:
        return flagged.select("user_id", F.lit(0.0).alias("rank"))
    ranks = flagged.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.filter(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while True:  # each round shrinks the error by the damping factor, so this ends
        current = ranks.select("user_id", "rank")
        contrib = (
            links.join(current, links["src"] == current["user_id"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = _materialize(
            flagged.join(contrib, flagged["user_id"] == contrib["dst"], "left")
            .select("user_id", "has_out", (F.lit(base) + damping * F.coalesce("c", F.lit(0.0))).alias("rank"))
        )
        stats = new.join(ranks.select("user_id", F.col("rank").alias("old")), "user_id").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is None or stats["delta"] < tol:
            break
    return ranks.select("user_id", "rank")

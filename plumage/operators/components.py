"""Connected components of an undirected graph, for any orderable node key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.runtime import ensure_checkpoint_dir


def _star_step(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star step over symmetric edges ``(u, v)``.

    Large star links every larger neighbour of u to the smallest key around u;
    small star links u and its smaller neighbours to the smallest of them.  The
    per-node minimum is a partial aggregation joined back, so a node with a
    huge neighbourhood is never gathered into one task.
    """
    near = edges if large else edges.filter(F.col("v") < F.col("u"))
    mins = near.groupBy("u").agg(F.min("v").alias("m"))
    if large:
        linked = edges.filter(F.col("v") > F.col("u")).join(mins, "u").select(
            F.col("v").alias("a"), F.least("u", "m").alias("b"))
    else:
        picked = near.join(mins, "u").select("u", "v", F.least("u", "m").alias("m"))
        linked = picked.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            picked.select(F.col("u").alias("a"), F.col("m").alias("b")))
    both = linked.union(linked.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return both.filter(F.col("a") != F.col("b")).select(F.col("a").alias("u"), F.col("b").alias("v")).distinct()


def _edge_stats(edges: DataFrame) -> tuple:
    """Size and order-free checksum of an edge set, in one pass."""
    h = F.xxhash64("u", "v").cast("decimal(38,0)")
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("h")).first()
    return row["n"], row["h"]


def component_roots(pairs: DataFrame) -> DataFrame:
    """``(u, root)`` for every node of ``pairs(u, v)`` that has a link: the smallest key it reaches.

    Alternating large-star and small-star steps shrink the edge set to one star
    per component in O(log^2 n) rounds, whatever the diameter.  Every round is
    checkpointed; the loop ends only when a round changes nothing.  Links of a
    node to itself and links with a null end are ignored.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    links = pairs.filter(F.col("u") != F.col("v")).select("u", "v")
    current = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    seen = _edge_stats(current)
    while seen[0]:
        following = _star_step(_star_step(current, large=True), large=False).checkpoint()
        stats = _edge_stats(following)
        # Equal size and hash sum almost surely mean an unchanged edge set; confirm exactly.
        same = stats == seen and following.exceptAll(current).isEmpty()
        current, seen = following, stats
        if same:
            break
    return current.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("root"))

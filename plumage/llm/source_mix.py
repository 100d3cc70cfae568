"""Mixing text sources to target weights by weighted fair queueing.

Every source queues its documents in a hash-shuffled order and may send the
queue up to three times.  A document's virtual finish time is the number of
words its source has sent once it is through, divided by the source's target.
Sending in order of finish time keeps all sources near their targets at any
moment, and the mix is what is sent before the total budget is used up.

Running totals over a whole source, or over the whole queue, are taken in two
steps: totals per slice of the order, whose number follows the input, then
exact sums inside each slice.  A source with a third of all rows is therefore
spread over as many slices as its size asks for.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.runtime import ensure_checkpoint_dir
from plumage.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SLICE_ROWS = 20_000
WORD = r"[^\x20\x09-\x0D]+"


def fair_targets(sizes: Sequence[int], weights: Sequence[int], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source cannot take is shared again by weight among the rest,
    until none is above its cap.
    """
    targets, left, open_ = [Fraction(0)] * len(sizes), Fraction(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] > max_repeats * sizes[i] * total]
        for i in full or open_:
            targets[i] = Fraction(max_repeats * sizes[i]) if full else left * weights[i] / total
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return [float(t) for t in targets]


def mix_plan(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document.

    The budget is the number of words of all documents.  Sources in code-point
    order, null last, get the ``weights`` in turn.  Returns ``doc_id``,
    ``source``, ``size`` (words; 0 for null or blank texts), ``source_size``,
    ``target`` (of the source), ``copies`` (0 to ``max_repeats``) and ``taken``
    (``size * copies``), a row for every row of ``documents``.  The order rests
    on ids, sources and sizes alone, so reruns agree, and rows equal in all
    three are taken equally often.  An empty table gives an empty plan.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    sized = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        _words().alias("size"), F.xxhash64("doc_id", "source").alias("shuffle")).checkpoint()
    # One row a source: a list of names that people keep, not one that grows with the texts.
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = fair_targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))],
                           max_repeats)
    listed = spark.createDataFrame(
        [(i, r.source, r["size"], t) for i, (r, t) in enumerate(zip(sources, targets))],
        "source_no int, name string, source_size long, target double")
    slices = max(1, -(-sum(r.n for r in sources) // SLICE_ROWS))

    # Hashes are spread evenly, so equal ranges of them hold about equally many rows.
    place = F.shiftrightunsigned("shuffle", 33) / F.lit(2.0**31)
    rows = sized.join(F.broadcast(listed), F.col("source").eqNullSafe(F.col("name"))).drop("name").withColumn(
        "slice", F.floor(place * slices))
    # Hashes shift right without sign, so slices and hashes must be put in the same order.
    order = ["slice", F.shiftrightunsigned("shuffle", 1), "shuffle", "doc_id", "size"]
    ahead = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("source_no", "slice").agg(F.sum("size").alias("words")).select(
        "source_no", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "slice").orderBy(*order))
    queued = rows.withColumn("inside", inside).join(starts, ["source_no", "slice"]).withColumn(
        "through", F.col("before") + F.col("inside")).drop("before", "inside", "slice").checkpoint()

    last = _last_sent(queued, sum(r["size"] for r in sources), slices, max_repeats)
    copies = F.lit(max_repeats) if last is None else sum(
        ((_turn(F.lit(copy)) <= last).cast("int") for copy in range(max_repeats)), F.lit(0))
    return queued.withColumn("copies", F.when((F.col("size") > 0) & (F.col("target") > 0), copies).otherwise(0)).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


def _words():
    """Number of words of ``text``, split at ASCII white space."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _finish(copy):
    """Virtual time at which a source has sent its queue ``copy`` times and then up to this document."""
    return (F.col("through") + copy * F.col("source_size")) / F.col("target")


def _turn(copy):
    """Place of a copy in the order of sending; equal only for rows equal in id, source and size."""
    return F.struct(_finish(copy).alias("finish"), F.col("source_no").alias("source_no"), copy.alias("copy"),
                    F.col("shuffle").alias("shuffle"), F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"),
                    F.col("size").alias("size"))


def _last_sent(queued: DataFrame, budget: int, slices: int, max_repeats: int):
    """The last turn before the budget is passed, as a literal; None if all copies fit.

    Totals per slice of time show where the budget ends; only that slice is sorted.
    """
    turns = queued.filter("size > 0 AND target > 0").withColumn(
        "copy", F.explode(F.array(*map(F.lit, range(max_repeats))))).withColumn(
        "time_slice", F.floor(_finish(F.col("copy")) * slices))
    ahead = Window.orderBy("time_slice").rowsBetween(Window.unboundedPreceding, -1)
    crossed = turns.groupBy("time_slice").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(ahead), F.lit(0))).filter(
        F.col("before") + F.col("words") > budget).orderBy("time_slice").first()
    if crossed is None:
        return None
    # The slice before is looked at too, in case not even one turn of this one fits.
    near = turns.filter(F.col("time_slice") == crossed.time_slice).select("size", _turn(F.col("copy")).alias("turn"))
    sent = near.withColumn("sent", F.sum("size").over(Window.orderBy("turn")) + crossed.before)
    last = sent.filter(F.col("sent") <= budget).agg(F.max("turn").alias("turn")).first().turn
    if last is None:
        last = turns.filter(F.col("time_slice") < crossed.time_slice).agg(
            F.max(_turn(F.col("copy"))).alias("turn")).first().turn
    if last is None:
        return F.struct(F.lit(-1.0), F.lit(0), F.lit(0), F.lit(0).cast("long"), F.lit(0).cast("long"),
                        F.lit(0).cast("long"))
    return F.struct(F.lit(last.finish), F.lit(last.source_no), F.lit(last["copy"]),
                    F.lit(last.shuffle).cast("long"), F.lit(last.doc_id).cast("long"), F.lit(last.size).cast("long"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as mixed: each row as often as ``mix_plan`` takes it, all its columns kept.

    Documents without words are never taken.
    """
    plan = mix_plan(documents, **options).filter("copies > 0").select(
        F.col("doc_id").alias("plan_id"), F.col("source").alias("plan_source"), F.col("size").alias("plan_size"),
        "copies").distinct()
    keyed = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("long").alias("key_id"),
                             F.col("source").cast("string").alias("key_source"), _words().alias("key_size"))
    same = (F.col("key_id").eqNullSafe(F.col("plan_id")) & F.col("key_source").eqNullSafe(F.col("plan_source"))
            & (F.col("key_size") == F.col("plan_size")))
    return keyed.join(plan, same).select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each stored document the mix takes."""
    return mix_plan(read_table(spark, data_dir, "documents"))

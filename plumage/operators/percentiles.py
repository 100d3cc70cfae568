"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 20


def exact_percentiles(rows: DataFrame, key: str, value: str, percents: list[int], slice_bits: int = SLICE_BITS) -> DataFrame:
    """Per ``key`` and each of ``percents``: the smallest ``value`` that at least so many in 100 rows do not exceed.

    ``value`` holds whole numbers.  They are counted in slices of 2 to the ``slice_bits``; then only slices that
    hold a percentile are counted value by value.  A window thus sees one row for each slice of a key, or for each
    value of a slice, however many rows the key has.  Rows without key or value are left out.  The result has
    the key and a column such as ``p95`` for each percentage.
    """
    known = rows.select(key, F.col(value).alias("value"), F.shiftright(value, slice_bits).alias("slice")).filter(
        F.col(key).isNotNull() & F.col("value").isNotNull())
    slices = known.groupBy(key, "slice").agg(F.count(F.lit(1)).alias("n"))
    ranked = slices.select(
        key, "slice", "n", F.sum("n").over(Window.partitionBy(key).orderBy("slice")).alias("upto"),
        F.sum("n").over(Window.partitionBy(key)).alias("total"))
    holding = ranked.select("*", F.explode(F.array(*map(F.lit, percents))).alias("percent")).withColumn(
        "rank", F.expr("(total * percent + 99) div 100")).filter("rank > upto - n AND rank <= upto").select(
        key, "slice", "percent", F.expr("rank - upto + n").alias("rank"))
    values = known.join(holding, [key, "slice"]).groupBy(key, "percent", "rank", "value").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(key, "percent").orderBy("value"))
    return values.withColumn("upto", upto).filter("upto >= rank").groupBy(key).agg(
        *[F.min(F.when(F.col("percent") == p, F.col("value"))).alias(f"p{p}") for p in percents])

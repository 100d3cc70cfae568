"""Stored API response pages: parsing, fetch grouping and fetch outcomes.

A body is parsed once into a VARIANT; typed fields are read from it with
``try_variant_get``, so truncated or odd bodies give nulls instead of errors.
A fetch is the pages sharing account, start time and the UTC hour of the
request; its run time is its earliest request, cut to the second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.functions.times import truncate_to_second, utc_hour_start

KNOWN_OF_FETCH = ("user_id", "start_time", "run_hour", "run_time", "all_usable", "last", "pages", "elements")
TWEET_FIELDS = ("id", "author_id", "created_at", "lang", "text")


def parse_pages(api_pages: DataFrame) -> DataFrame:
    """Pages with the parsed body ``v`` and flags ``is_object`` and ``usable``."""
    v = F.expr("try_parse_json(body)")
    parsed = api_pages.withColumn("v", v)
    is_object = F.expr("try_variant_get(v, '$', 'map<string,variant>') IS NOT NULL")
    return (
        parsed.withColumn("is_object", F.coalesce(is_object, F.lit(False)))
        .withColumn("usable", (F.col("http_status") == 200) & F.col("is_object"))
        .withColumn("next_token", F.expr("try_variant_get(v, '$.meta.next_token', 'string')"))
        .withColumn("run_hour", utc_hour_start("run_ts"))
    )


def page_elements(pages: DataFrame) -> DataFrame:
    """One row per data element of usable pages: lineage, position and the raw element."""
    elements = F.expr("try_variant_get(v, '$.data', 'array<variant>')")
    return pages.filter("usable").select(
        "page_id", "user_id", "page_no", "start_time", "run_hour", "run_ts",
        F.posexplode(elements).alias("position", "e"),
    )


def element_fields(e: str = "e"):
    return [F.expr(f"try_variant_get({e}, '$.{f}', 'string')").alias(f) for f in TWEET_FIELDS]


def fetch_outcomes(pages: DataFrame, *more: Column) -> DataFrame:
    """One row per fetch: run time, success, pages and the tweet element count.

    A fetch succeeds when every page is usable and no stored copy of its last
    page still carries ``meta.next_token``.  The largest ``(page_no, more)``
    pair finds that last page in the same aggregation, which ``more`` columns can join.
    """
    data_size = F.coalesce(F.expr("array_size(try_variant_get(v, '$.data', 'array<variant>'))"), F.lit(0))
    last = F.max(F.struct(F.col("page_no").alias("no"), F.col("next_token").isNotNull().alias("more")))
    grouped = pages.groupBy("user_id", "start_time", "run_hour").agg(
        truncate_to_second(F.min("run_ts")).alias("run_time"),
        F.bool_and("usable").alias("all_usable"),
        last.alias("last"),
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.when(F.col("usable"), data_size).otherwise(0)).alias("elements"),
        *more,
    )
    return grouped.select(
        "user_id", "start_time", "run_hour", "run_time", "pages", "elements",
        F.col("last.no").alias("last_page_no"),
        "all_usable",
        F.col("last.more").alias("incomplete"),
        (F.col("all_usable") & ~F.col("last.more")).alias("succeeded"),
        *[c for c in grouped.columns if c not in KNOWN_OF_FETCH],
    )

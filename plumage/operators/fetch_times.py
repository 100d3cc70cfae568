"""What fetches covered, and how long their requests took."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.functions.times import cursor_instant, iso_instant, stamp_instant, utc_hour_start
from plumage.operators.percentiles import exact_percentiles
from plumage.sources.pages import element_fields, fetch_outcomes, page_elements

LOADER_TIMEOUT_S = 180
TOO_MANY_REQUESTS = 429


def fetch_gaps(pages: DataFrame) -> DataFrame:
    """Ranges of each account's log that no successful fetch spans, with the failed fetches that reach into them.

    Fetches whose start does not read as a whole second, or is not before their run time, are ignored.
    """
    start = F.when(F.length("start_time") == 20, cursor_instant("start_time", trim=False))
    fetches = fetch_outcomes(pages).select(
        "user_id", start.alias("begin"), F.col("run_time").alias("end"), "succeeded").filter("begin < end")
    logs = fetches.groupBy("user_id").agg(F.min("begin").alias("first"), F.max("end").alias("last"))
    # The end of the log closes its last gap.
    spans = fetches.filter("succeeded").select("user_id", "begin", "end").union(
        logs.select("user_id", "last", "last")).join(logs.select("user_id", "first"), "user_id")
    earlier = Window.partitionBy("user_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    gaps = spans.withColumn("gap_start", F.coalesce(F.max("end").over(earlier), "first")).filter(
        "gap_start < begin").select("user_id", "gap_start", F.col("begin").alias("gap_end"))
    # Fetches that began before a gap's end, less those that ended by its start.  At one time, ends come
    # first, then the bounds of gaps, then starts.
    failed = fetches.filter("NOT succeeded")
    none = F.lit(None).cast("timestamp")
    marks = failed.select("user_id", F.col("end").alias("at"), F.lit(0).alias("kind"), none.alias("gap_start"),
                          none.alias("gap_end")).union(
        failed.select("user_id", "begin", F.lit(2), none, none)).union(
        gaps.select("user_id", "gap_start", F.lit(1), "gap_start", "gap_end")).union(
        gaps.select("user_id", "gap_end", F.lit(1), "gap_start", "gap_end"))
    so_far = Window.partitionBy("user_id").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = marks.withColumn("ended", F.count_if(F.col("kind") == 0).over(so_far)).withColumn(
        "begun", F.count_if(F.col("kind") == 2).over(so_far))
    return counted.filter("kind = 1").groupBy("user_id", "gap_start", "gap_end").agg(
        (F.max("begun") - F.min("ended")).alias("failed_fetches"))


def request_latency(api_pages: DataFrame, page_responses: DataFrame) -> DataFrame:
    """Per UTC hour of request: how long requests took, and how long the rate limit kept any account waiting."""
    requests = api_pages.select("page_id", "run_ts", "http_status").join(page_responses, "page_id").select(
        utc_hour_start("run_ts").alias("run_hour"), (F.col("http_status") == TOO_MANY_REQUESTS).alias("limited"),
        (F.unix_micros("received_at") - F.unix_micros("run_ts")).alias("took"),
        F.unix_micros("received_at").alias("begin"), F.unix_micros("rate_limit_reset").alias("end"))
    taken = requests.groupBy("run_hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("took").alias("total"),
        F.max("took").alias("longest"), F.count_if("limited").alias("limited")).join(
        exact_percentiles(requests, "run_hour", "took", [50]), "run_hour")
    earlier = Window.partitionBy("run_hour").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    waits = requests.filter("limited AND end > begin").withColumn("until", F.max("end").over(earlier)).groupBy("run_hour").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("begin", F.coalesce("until", "begin")))).alias("blocked"))
    return taken.join(waits, "run_hour", "left").select(
        "run_hour", "requests", (F.col("total") / 1e6).alias("total_s"), (F.col("p50") / 1e6).alias("median_s"),
        (F.col("longest") / 1e6).alias("max_s"), (F.col("total") > LOADER_TIMEOUT_S * 1_000_000).alias("over_timeout"),
        "limited", (F.coalesce("blocked", F.lit(0)) / 1e6).alias("blocked_s"))


def fetch_latency(pages: DataFrame, timeline: DataFrame) -> DataFrame:
    """Per account: how long after their creation its tweets first arrived, by a successful fetch or a landing.

    Arrivals without a tweet id, or with a time that does not read, are left out.
    """
    fetch = ["user_id", "start_time", "run_hour"]
    runs = fetch_outcomes(pages).filter("succeeded").select(*fetch, "run_time")
    fetched = page_elements(pages).select(*fetch, *element_fields()).join(runs, fetch).select(
        "user_id", "id", "created_at", F.col("run_time").alias("arrived"))
    landed = timeline.select("author_id", "id", "created_at", stamp_instant("ingested_at_int"))
    arrivals = fetched.union(landed).select(
        "user_id", "id", F.unix_micros("arrived").alias("arrived"), F.unix_micros(iso_instant("created_at")).alias("created"),
    ).filter("id IS NOT NULL AND arrived IS NOT NULL AND created IS NOT NULL")
    delays = arrivals.groupBy("user_id", "id").agg(
        F.min(F.struct("arrived", (F.col("arrived") - F.col("created")).alias("delay"))).alias("first")).select(
        "user_id", "first.delay")
    return delays.groupBy("user_id").agg(F.count(F.lit(1)).alias("tweets"), F.max("delay").alias("longest")).join(
        exact_percentiles(delays, "user_id", "delay", [50, 95]), "user_id").select(
        "user_id", "tweets", (F.col("p50") / 1e6).alias("median_s"), (F.col("p95") / 1e6).alias("p95_s"),
        (F.col("longest") / 1e6).alias("max_s"))

"""Replies, quotes, gaps and waits against rows worked out by hand.  All input is made up for these tests."""

import datetime as dt

from plumage.operators.fetch_times import request_latency
from plumage.operators.references import conversation_threads, quote_graph
from plumage.streaming import landing_stream
from tests.timeline_rows import frame, tweet

REFS = "tweet_id string, ref_type string, referenced_tweet_id string, referenced_user_id string"


def test_threads_follow_parents_and_leave_out_circles(spark):
    chain = [(str(n), "replied_to", str(n - 1), None) for n in range(2001, 2012)]
    circle = [("a", "replied_to", "b", None), ("b", "replied_to", "a", None), ("c", "replied_to", "a", None)]
    more = [("2100", "replied_to", "2000", None), ("2100", "replied_to", "2000", None), ("2100", "quoted", "9", None)]
    refs = spark.createDataFrame(chain + circle + more, REFS)
    rows = frame(spark, [tweet(1000, 20240102031000, author="7"), tweet(1001, 20240102031000, author="8")])
    assert [tuple(r) for r in conversation_threads(refs, rows).collect()] == [("2000", True, 12, 11, 2)]
    nothing = conversation_threads(spark.createDataFrame([], REFS), rows)
    assert nothing.collect() == []


def test_quotes_prefer_the_landed_author_and_mark_both_ways(spark):
    refs = spark.createDataFrame([
        ("1001", "quoted", "1002", "hidden"), ("1002", "quoted", "1001", None), ("1003", "quoted", "5", None),
        ("1003", "quoted", "5", None), ("1004", "quoted", "6", "99")], REFS)
    rows = frame(spark, [tweet(n, 20240102031000, author=f"u{n}") for n in range(1, 5)])
    assert sorted(tuple(r) for r in quote_graph(refs, rows).collect()) == [
        ("u1", "u2", 1, 1, True), ("u2", "u1", 1, 1, True), ("u4", "99", 1, 1, False)]


def test_overlapping_waits_count_once(spark):
    def at(second):
        return dt.datetime(2024, 4, 1, 3, 10, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    pages = spark.createDataFrame([(1, at(0), 429), (2, at(5), 429), (3, at(9), 200), (4, at(9), 200)],
                                  "page_id long, run_ts timestamp, http_status int")
    answers = spark.createDataFrame([(1, at(1), at(11)), (2, at(7), at(21)), (3, at(109), None)],
                                    "page_id long, received_at timestamp, rate_limit_reset timestamp")
    row = request_latency(pages, answers).first()
    assert tuple(row)[1:] == (3, 103.0, 2.0, 100.0, False, 2, 20.0)


def test_first_landing_may_arrive_last(spark, tmp_path):
    source = str(tmp_path / "in")
    for number, stamp in enumerate((20240105031000, 20240102031000)):
        frame(spark, [tweet(1, stamp)]).coalesce(1).write.parquet(f"{source}/part-{number}")
        found = landing_stream.stream_dedupe_tweets(spark, source + "/*", str(tmp_path / "out"), str(tmp_path / "ck"))
    assert [(r.id, r.first_ingested_at_int) for r in found.collect()] == [("1001", 20240102031000)]

"""Percentiles, keywords, reactions and suggestions against rows worked out by hand.  All input is made up for these tests."""

import random

from plumage.operators.audience import account_reactions, author_keywords, suggested_accounts
from plumage.operators.percentiles import exact_percentiles
from tests.timeline_rows import frame, tweet

REFS = "tweet_id string, ref_type string, referenced_tweet_id string, referenced_user_id string"


def test_percentiles_equal_those_of_the_sorted_values(spark):
    draw = random.Random(5)
    groups = {"large": [draw.randrange(-10**9, 10**12) for _ in range(3000)], "close": [draw.randrange(40) for _ in range(997)],
              "one": [-7], "tied": [3] * 50, "both signs": [-1, 0]}
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), (None, 5), ("empty", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "k string, v long"), "k", "v", [1, 50, 95, 100], slice_bits=6)
    expected = {(k, *[sorted(values)[-(-len(values) * p // 100) - 1] for p in (1, 50, 95, 100)]) for k, values in groups.items()}
    assert {tuple(r) for r in found.collect()} == expected


def test_keywords_leave_out_names_tags_and_links(spark):
    own = ["Café x#y @bob #tag https://a.example/word", "café CAFÉ rail", "#one #two café"]
    rows = [tweet(n, 20240102031000, text=t, author="1") for n, t in enumerate(own)]
    rows += [tweet(n, 20240102031000, text="rail rail2rail", author="2") for n in (10, 11, 12)]
    found = author_keywords(frame(spark, rows), min_tweets=1, k=3).orderBy("author_id", "position").collect()
    assert [tuple(r) for r in found] == [("1", "café", 1, 3, 1.0), ("1", "x", 2, 1, 1.0), ("1", "y", 3, 1, 1.0),
                                         ("2", "rail", 1, 3, 0.75)]


def test_reactions_leave_out_oneself_and_take_the_first_of_each_tweet(spark):
    def at(n, author, time, text="plain"):
        return tweet(n, 20240102031000, author=author, created=f"2024-01-01T{time}Z", text=text)

    rows = frame(spark, [at(1, "a", "00:00:00"), at(2, "b", "00:01:00"), at(3, "c", "00:00:10"), at(4, "a", "00:00:01"),
                         at(5, "b", "03:00:00")])
    refs = spark.createDataFrame([
        ("1002", "replied_to", "1001", None), ("1002", "replied_to", "1001", None), ("1003", "quoted", "1001", "x"),
        ("1004", "replied_to", "1001", None), ("1005", "quoted", "77", "z"), ("1005", "replied_to", "78", None),
        ("99", "quoted", "1001", None)], REFS)
    assert {tuple(r) for r in account_reactions(refs, rows).collect()} == {
        ("a", 1, 1, 1, 2, 0, 0, 10.0), ("z", 1, 0, 1, 1, 0, 0, None)}


def test_suggestions_count_a_tweet_once_however_it_contacts_a_user(spark):
    rows = frame(spark, [tweet(1, 20240102031000, author="t1", mentions=(7, 7)), tweet(2, 20240102031000, author="t2", mentions=(7,)),
                         tweet(3, 20240102031000, author="7"), tweet(4, 20240102031000, author="9", mentions=(8,))])
    refs = spark.createDataFrame([("1001", "quoted", "1003", None), ("1002", "replied_to", "5", "6"),
                                  ("1002", "quoted", "1001", None)], REFS)
    tracked = spark.createDataFrame([("t1",), ("t2",)], "user_id string")
    assert {tuple(r) for r in suggested_accounts(tracked, rows, refs).collect()} == {("7", "u7", 2, 2), ("6", None, 1, 1)}

"""Events of trending tags, from made-up tweets."""

import datetime as dt

from pyspark.sql import functions as F

from plumage.operators.hashtags import hashtag_events
from tests.timeline_rows import frame, tweet


def test_tags_join_by_shared_tweets_and_following_days(spark):
    def tweets(first, many, day, tags):
        return [tweet(n, 20240301031000, tags=tags, author=str(n % 5), created=f"2024-02-{day:02}T05:00:00Z")
                for n in range(first, first + many)]

    rows = tweets(0, 9, 1, ("Storm",)) + tweets(20, 2, 1, ("storm", "Flood")) + tweets(40, 12, 1, ("flood",))
    rows += tweets(60, 40, 2, ("Flood",)) + tweets(110, 10, 2, ("Cup",)) + tweets(130, 9, 2, ("quiet",))
    found = {tuple(r) for r in hashtag_events(frame(spark, rows)).select("first_day", "first_tag", "last_day", F.array_join("tags", " "), "tweets",
                                                                       "authors", "peak_day").collect()}
    one, two = dt.date(2024, 2, 1), dt.date(2024, 2, 2)
    assert found == {(one, "flood", two, "flood storm", 63, 5, two), (two, "cup", two, "cup", 10, 5, two)}

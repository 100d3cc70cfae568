"""Hashtag jobs: each reads a data folder and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import hashtags as ops
from plumage.plans.sql_parts import LATEST, fold, iso_ts, label
from plumage.sources.tables import timeline


def hashtag_sentiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which hashtags are used most, and with what sentiment."""
    return ops.hashtag_sentiment_leaderboard(timeline(spark, data_dir))


def hashtag_daily_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC creation day and folded tag: hashtag uses, distinct tweets and distinct authors
    (each tweet at its latest landing; unreadable times left out).
    """
    return ops.daily_tag_counts(timeline(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a tag's tweets reach 10 and three times its mean of the previous seven days
    (missing days count 0).
    """
    return ops.trending_hashtags(ops.daily_tag_counts(timeline(spark, data_dir)))


def hashtag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events behind trending hashtags: their tags, days, peak and how many took part."""
    return ops.hashtag_events(timeline(spark, data_dir))


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets per unordered pair of different folded tags used together (tag_a < tag_b)."""
    return ops.hashtag_cooccurrence(timeline(spark, data_dir))


def hashtag_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded tags seen in two or more raw spellings, with every spelling and the number of uses."""
    return ops.hashtag_case_variants(timeline(spark, data_dir))


def hashtag_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded tag: first use time, its tweet (smallest numeric id on ties) and author, and
    distinct tweets overall.
    """
    return ops.hashtag_first_seen(timeline(spark, data_dir))


def author_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's three folded tags with the most distinct tweets (ties by tag)."""
    return ops.author_top_hashtags(timeline(spark, data_dir))


def approx_distinct_authors_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folded tag over every row: exact uses and a HyperLogLog estimate of distinct authors."""
    return ops.approx_distinct_authors_per_tag(timeline(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most used folded tags over every row, with their use counts."""
    return ops.top_hashtags(timeline(spark, data_dir), 20)


def hashtag_hourly_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a tag has three times its hourly tweets of the day before."""
    return ops.hourly_bursts(timeline(spark, data_dir))


# ----- the results stated in DuckDB SQL, over the tables registered as views -----

_DAILY = (
    f"SELECT CAST({iso_ts('l.created_at')} AS DATE) AS day, {fold('h.tag')} AS tag, "
    f"count(*) AS occurrences, count(DISTINCT l.id) AS tweets, count(DISTINCT l.author_id) AS authors "
    f"FROM {LATEST} AS l, unnest(l.entities.hashtags) AS u(h) "
    f"WHERE {iso_ts('l.created_at')} IS NOT NULL GROUP BY ALL"
)

HASHTAG_SENTIMENT_LEADERBOARD_SQL = (
    f"SELECT h.tag AS hashtags, l.sentiment, count(*) AS occurrences, count(DISTINCT l.id) AS tweets, "
    f"count(DISTINCT l.author_id) AS authors "
    f"FROM (SELECT id, author_id, entities, {label()} AS sentiment FROM {LATEST}) AS l, "
    f"unnest(l.entities.hashtags) AS u(h) GROUP BY ALL"
)

HASHTAG_DAILY_TRENDS_SQL = _DAILY

TRENDING_HASHTAGS_SQL = (
    f"WITH d AS ({_DAILY}), b AS (SELECT d1.day, d1.tag, d1.tweets, "
    f"coalesce((SELECT sum(d2.tweets) FROM d AS d2 WHERE d2.tag IS NOT DISTINCT FROM d1.tag "
    f"AND d2.day BETWEEN d1.day - 7 AND d1.day - 1), 0) / 7.0 AS baseline FROM d AS d1) "
    f"SELECT day, tag, tweets, CAST(baseline AS DOUBLE) AS baseline, "
    f"CASE WHEN baseline > 0 THEN tweets / baseline END AS ratio "
    f"FROM b WHERE tweets >= 10 AND tweets >= 3 * baseline"
)

HASHTAG_COOCCURRENCE_SQL = (
    f"WITH s AS (SELECT id, list_distinct(list_transform(entities.hashtags, lambda h: {fold('h.tag')})) AS tags "
    f"FROM {LATEST}), p AS (SELECT DISTINCT s.id, a.x AS tag_a, b.y AS tag_b "
    f"FROM s, unnest(s.tags) AS a(x), unnest(s.tags) AS b(y) WHERE a.x < b.y) "
    f"SELECT tag_a, tag_b, count(*) AS tweets FROM p GROUP BY ALL"
)

HASHTAG_CASE_VARIANTS_SQL = (
    f"SELECT {fold('h.tag')} AS tag, count(DISTINCT h.tag) AS spellings, "
    f"list_sort(list_distinct(list(h.tag))) AS variants, count(*) AS occurrences "
    f"FROM timeline AS t, unnest(t.entities.hashtags) AS u(h) GROUP BY 1 HAVING count(DISTINCT h.tag) >= 2"
)

HASHTAG_FIRST_SEEN_SQL = (
    f"WITH u AS (SELECT l.id, l.author_id, {iso_ts('l.created_at')} AS ts, {fold('h.tag')} AS tag "
    f"FROM {LATEST} AS l, unnest(l.entities.hashtags) AS x(h) WHERE {iso_ts('l.created_at')} IS NOT NULL), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ts, CAST(id AS HUGEINT)) AS rn FROM u), "
    f"c AS (SELECT tag, count(DISTINCT id) AS tweets FROM u GROUP BY tag) "
    f"SELECT r.tag, r.ts AS first_seen, r.id AS first_tweet_id, r.author_id AS first_author_id, c.tweets "
    f"FROM r JOIN c ON r.tag IS NOT DISTINCT FROM c.tag WHERE r.rn = 1"
)

AUTHOR_TOP_HASHTAGS_SQL = (
    f"WITH u AS (SELECT DISTINCT l.author_id, l.id, {fold('h.tag')} AS tag "
    f"FROM {LATEST} AS l, unnest(l.entities.hashtags) AS x(h)), "
    f"c AS (SELECT author_id, tag, count(*) AS tweets FROM u GROUP BY ALL), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY author_id "
    f"ORDER BY tweets DESC, tag ASC NULLS LAST) AS rk FROM c) "
    f"SELECT author_id, CAST(rk AS INTEGER) AS rank, tag, tweets FROM r WHERE rk <= 3"
)

APPROX_TOP_HASHTAGS_SQL = (
    f"SELECT {fold('h.tag')} AS tag, count(*) AS occurrences FROM timeline AS t, unnest(t.entities.hashtags) AS u(h) "
    "GROUP BY 1 ORDER BY occurrences DESC, tag ASC LIMIT 20"
)

HASHTAG_HOURLY_BURSTS_SQL = (
    f"WITH d AS (SELECT date_trunc('hour', {iso_ts('l.created_at')}) AS hour, {fold('h.tag')} AS tag, "
    f"count(DISTINCT l.id) AS tweets FROM {LATEST} AS l, unnest(l.entities.hashtags) AS u(h) "
    f"WHERE {iso_ts('l.created_at')} IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT d.hour, d.tag, d.tweets, coalesce(sum(p.tweets), 0) AS before FROM d LEFT JOIN d AS p "
    "ON p.tag IS NOT DISTINCT FROM d.tag AND p.hour < d.hour AND p.hour >= d.hour - INTERVAL 24 HOUR GROUP BY ALL) "
    "SELECT hour, tag, tweets, before / 24.0 AS baseline, CASE WHEN before > 0 THEN tweets * 24.0 / before END AS ratio "
    "FROM b WHERE tweets >= 3 AND tweets * 24 >= 3 * before"
)

HASHTAG_EVENTS_SQL = (
    f"WITH RECURSIVE u AS (SELECT DISTINCT l.id, l.author_id, CAST({iso_ts('l.created_at')} AS DATE) AS day, "
    f"{fold('x.h.tag')} AS tag FROM {LATEST} AS l, unnest(l.entities.hashtags) AS x(h) "
    f"WHERE {iso_ts('l.created_at')} IS NOT NULL), "
    f"h AS (SELECT day, tag, tweets, day || ' ' || tag AS k FROM ({TRENDING_HASHTAGS_SQL})), "
    "w AS (SELECT u.id, h.* FROM u JOIN h USING (day, tag)), "
    "e AS (SELECT a.k AS a, z.k AS z FROM w AS a JOIN w AS z ON a.id = z.id AND a.k <> z.k GROUP BY a.k, z.k "
    "HAVING 10 * count(*) >= min(least(a.tweets, z.tweets)) "
    "UNION SELECT a.k, z.k FROM h AS a JOIN h AS z ON a.tag = z.tag AND abs(a.day - z.day) = 1), "
    "r(k, root) AS (SELECT k, k FROM h UNION SELECT e.z, r.root FROM r JOIN e ON r.k = e.a), "
    "p AS (SELECT h.*, m.event FROM h JOIN (SELECT k, min(root) AS event FROM r GROUP BY k) AS m USING (k)), "
    "t AS (SELECT DISTINCT p.event, u.day, u.id, u.author_id FROM p JOIN u USING (day, tag)), "
    "f AS (SELECT event, day, tag FROM p QUALIFY row_number() OVER (PARTITION BY event ORDER BY day, tweets DESC, tag) = 1), "
    "g AS (SELECT event, day FROM t GROUP BY event, day "
    "QUALIFY row_number() OVER (PARTITION BY event ORDER BY count(*) DESC, day) = 1), "
    "s AS (SELECT event, max(day) AS last_day, list_sort(list_distinct(list(tag))) AS tags FROM p GROUP BY event), "
    "n AS (SELECT event, count(DISTINCT id) AS tweets, count(DISTINCT author_id) AS authors FROM t GROUP BY event) "
    "SELECT f.day AS first_day, f.tag AS first_tag, last_day, tags, tweets, authors, g.day AS peak_day "
    "FROM f JOIN g USING (event) JOIN s USING (event) JOIN n USING (event)"
)

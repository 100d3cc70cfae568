"""Timeline jobs: each reads a data folder and returns one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import activity, entities, latest, mentions, references, relationalize
from plumage.plans.sql_parts import LATEST, fold, iso_ts, label, stamp_ts
from plumage.runtime import fresh_dir
from plumage.sources.increments import add_increment, read_increments
from plumage.sources.tables import read_table, table_path, timeline, timeline_with_row_key


def merge_into_current(spark: SparkSession, state_root: str, increment: DataFrame, number: int | None = None) -> DataFrame:
    """Add one increment to the stored current-tweets state and return the current table.

    Increments are reduced to one row per landing and merged in tiers, so adding
    one costs about what it brings.  A replay names its ``number`` and replaces its
    own rows, and what a crash has left unfinished is not read.
    """
    state = latest.landing_state(increment)
    add_increment(state, state_root, number, latest.merged_states)
    return latest.current_tweets(read_increments(spark, state_root, state.schema))


def tweets_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored timeline into an empty current table, one increment per landing month."""
    root, rows = f"{fresh_dir(spark, 'tweets-latest')}/state", timeline(spark, data_dir)
    month = F.floor(F.col("ingested_at_int") / 10**8)
    months = [r.month for r in rows.select(month.alias("month")).distinct().orderBy("month").collect()]
    for m in months[:-1]:
        merge_into_current(spark, root, rows.filter(month == m))
    return merge_into_current(spark, root, rows.filter(month == months[-1]) if months else rows)


def duplicate_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets stored two or more times: rows, distinct landings, exact copies, first and last
    landing stamp.
    """
    return latest.duplicate_landings(timeline(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings (distinct id and stamp) that arrived 24 hours or more after creation, with the
    delay in hours.
    """
    return latest.late_arrivals(timeline(spark, data_dir))


def tweets_by_created_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct tweets per UTC creation date; unreadable times form the null date."""
    return latest.tweets_by_created_date(timeline(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: rows used and approximate median, 90th and 99th percentile landing delay in
    seconds.
    """
    return latest.ingest_lag_quantiles(timeline(spark, data_dir))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: rows, tweets, first and last creation time, languages, tweets with entities and
    retweets.
    """
    # Whether there are entities shows in any one field of theirs, so no other is read.
    columns = ("author_id string, id string, created_at string, lang string, text string, "
               "entities struct<hashtags: array<struct<start: bigint>>>")
    return activity.author_activity(spark.read.schema(columns).parquet(table_path(data_dir, "timeline")))


def posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets per author, ISO weekday and UTC hour of creation."""
    return activity.posting_hour_profile(timeline(spark, data_dir))


def url_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link domain: links, tweets, authors and links that resolved with status 200."""
    return activity.url_domain_counts(timeline(spark, data_dir))


def url_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HTTP status (null included): links, tweets and links redirected to another address."""
    return activity.url_status_report(timeline(spark, data_dir))


def annotation_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per annotation type and normalized text: uses, tweets, mean and minimum detection
    probability.
    """
    return activity.annotation_entity_counts(timeline(spark, data_dir))


def top_annotations_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five named entities with the most tweets in each annotation type."""
    return activity.top_annotations_by_type(activity.annotation_entity_counts(timeline(spark, data_dir)))


def annotation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets per named entity and the lexicon label of the tweets naming it."""
    return activity.annotation_sentiment(timeline(spark, data_dir))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mention graph: one edge per author and mentioned user id, with mentions and distinct
    tweets.
    """
    return mentions.mention_edges(timeline(spark, data_dir))


def reciprocal_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who mention each other, with the mention counts in each direction."""
    return mentions.reciprocal_mentions(mentions.mention_edges(timeline(spark, data_dir)))


def mentioned_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned user id: mentions, the usernames it was written as, their number and folded
    number.
    """
    return mentions.mentioned_user_names(timeline(spark, data_dir))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user of the undirected mention graph with its community (smallest id) and the community
    size.
    """
    return mentions.connected_components(mentions.mention_edges(timeline(spark, data_dir)))


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every user in the mention graph (damping 0.85, dangling mass spread evenly)."""
    return mentions.pagerank(mentions.mention_edges(timeline(spark, data_dir)))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets mentioning each user id, per lexicon label of the tweet."""
    return activity.mention_sentiment(timeline(spark, data_dir))


def account_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per account and UTC creation day, with the mean of its previous seven days."""
    return activity.account_daily_volume(timeline(spark, data_dir))


def hashtag_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets per folded hashtag and language."""
    return activity.hashtag_language_mix(timeline(spark, data_dir))


def url_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per image inside each link, keyed by tweet, link position and image position."""
    return entities.url_images(timeline(spark, data_dir))


def timeline_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flattened root table: one row per stored row, each entity array replaced by its child-
    table key.
    """
    return entities.timeline_root(timeline_with_row_key(spark, data_dir))


def relationalize_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the whole timeline generically and write every table; returns where each lies, and its size."""
    root = f"{fresh_dir(spark, 'relational')}/tables"
    tables = relationalize.write_flat_tables(timeline_with_row_key(spark, data_dir), "row_key", root)
    rows = {r.table_name: r.rows for r in spark.read.parquet(root).groupBy("table_name").agg(F.count(F.lit(1)).alias("rows")).collect()}
    written = [(name, f"{root}/table_name={name}", len(t.columns), rows.get(name, 0)) for name, t in tables.items()]
    return spark.createDataFrame(written, "table_name string, path string, columns int, rows bigint")


def rebuilt_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the timeline into tables, then join every child table to its parent again; equals the timeline."""
    rows = timeline_with_row_key(spark, data_dir)
    tables = relationalize.write_flat_tables(rows, "row_key", f"{fresh_dir(spark, 'rebuilt')}/tables")
    return relationalize.rebuild(tables, rows.schema).drop("row_key")


def conversation_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies put together into conversations: root, size, depth and number of authors."""
    return references.conversation_threads(read_table(spark, data_dir, "tweet_refs"), timeline(spark, data_dir))


def quote_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who quotes whom, how often, and whether both quote each other."""
    return references.quote_graph(read_table(spark, data_dir, "tweet_refs"), timeline(spark, data_dir))


def retweet_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who retweets whom, and how often per day."""
    return references.retweet_edges(timeline(spark, data_dir))


# ----- the results stated in DuckDB SQL, over the tables registered as views -----

REBUILT_TIMELINE_SQL = "SELECT * FROM timeline"

TWEETS_LATEST_SQL = (
    f"SELECT l.id, l.author_id, l.text, l.lang, l.created_at, l.ingested_at_int, c.landings, "
    f"c.first_ingested_at_int FROM {LATEST} AS l JOIN (SELECT id, count(*) AS landings, "
    f"min(ingested_at_int) AS first_ingested_at_int FROM timeline GROUP BY id) AS c USING (id)"
)

DUPLICATE_LANDINGS_SQL = (
    f"SELECT l.id, l.author_id, c.n AS rows, c.landings, c.n - c.landings AS exact_copies, "
    f"c.f AS first_ingested_at_int, c.m AS last_ingested_at_int FROM {LATEST} AS l JOIN "
    f"(SELECT id, count(*) AS n, count(DISTINCT ingested_at_int) AS landings, min(ingested_at_int) AS f, "
    f"max(ingested_at_int) AS m FROM timeline GROUP BY id HAVING count(*) >= 2) AS c USING (id)"
)

LATE_ARRIVALS_SQL = (
    f"SELECT DISTINCT id, author_id, created_ts, ingested_ts, "
    f"(epoch_us(ingested_ts) - epoch_us(created_ts)) / 3600000000.0 AS lag_hours FROM "
    f"(SELECT id, author_id, {iso_ts('created_at')} AS created_ts, {stamp_ts('ingested_at_int')} AS ingested_ts "
    f"FROM timeline) WHERE created_ts IS NOT NULL "
    f"AND (epoch_us(ingested_ts) - epoch_us(created_ts)) / 3600000000.0 >= 24"
)

TWEETS_BY_CREATED_DATE_SQL = (
    f"SELECT CAST({iso_ts('created_at')} AS DATE) AS created_date, count(*) AS rows, "
    f"count(DISTINCT id) AS tweets FROM timeline GROUP BY 1"
)

AUTHOR_ACTIVITY_SQL = (
    f"SELECT author_id, count(*) AS rows, count(DISTINCT id) AS tweets, "
    f"min({iso_ts('created_at')}) AS first_created, max({iso_ts('created_at')}) AS last_created, "
    f"list_sort(list_distinct(list(lang))) AS languages, "
    f"count(DISTINCT CASE WHEN entities IS NOT NULL THEN id END) AS with_entities, "
    f"count(DISTINCT CASE WHEN starts_with(text, 'RT @') THEN id END) AS retweets "
    f"FROM timeline GROUP BY author_id"
)

POSTING_HOUR_PROFILE_SQL = (
    f"SELECT author_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, "
    f"count(*) AS tweets FROM (SELECT author_id, {iso_ts('created_at')} AS ts FROM {LATEST}) "
    f"WHERE ts IS NOT NULL GROUP BY ALL"
)


def _domain(c: str) -> str:
    rest = f"substr({c}, strpos({c}, '://') + 3)"
    host = f"lower(regexp_extract({rest}, '^([^/:?#]*)', 1))"
    return f"(CASE WHEN strpos({c}, '://') > 0 THEN regexp_replace({host}, '^www\\.', '') END)"


URL_DOMAIN_COUNTS_SQL = (
    f"SELECT domain, count(*) AS links, count(DISTINCT id) AS tweets, count(DISTINCT author_id) AS authors, "
    f"count(*) FILTER (WHERE status = 200) AS ok_links FROM (SELECT l.id, l.author_id, "
    f"{_domain('x.u.expanded_url')} AS domain, x.u.status AS status "
    f"FROM {LATEST} AS l, unnest(l.entities.urls) AS x(u)) GROUP BY domain"
)

URL_STATUS_REPORT_SQL = (
    f"SELECT x.u.status AS url_status, count(*) AS links, count(DISTINCT l.id) AS tweets, "
    f"count(*) FILTER (WHERE x.u.unwound_url IS NOT NULL AND x.u.unwound_url IS DISTINCT FROM x.u.expanded_url) "
    f"AS redirected FROM {LATEST} AS l, unnest(l.entities.urls) AS x(u) GROUP BY 1"
)

ANNOTATION_ENTITY_COUNTS_SQL = (
    f"SELECT x.a.type AS type, x.a.normalized_text AS normalized_text, count(*) AS occurrences, "
    f"count(DISTINCT l.id) AS tweets, avg(x.a.probability) AS avg_probability, "
    f"min(x.a.probability) AS min_probability FROM {LATEST} AS l, unnest(l.entities.annotations) AS x(a) "
    f"GROUP BY 1, 2"
)

TOP_ANNOTATIONS_BY_TYPE_SQL = (
    f"SELECT type, CAST(rk AS INTEGER) AS rank, normalized_text, tweets FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY type ORDER BY tweets DESC, normalized_text ASC NULLS LAST) AS rk FROM "
    f"({ANNOTATION_ENTITY_COUNTS_SQL})) WHERE rk <= 5"
)

ANNOTATION_SENTIMENT_SQL = (
    f"SELECT x.a.type AS type, x.a.normalized_text AS normalized_text, l.sentiment, "
    f"count(DISTINCT l.id) AS tweets FROM (SELECT id, entities, {label()} AS sentiment FROM {LATEST}) AS l, "
    f"unnest(l.entities.annotations) AS x(a) GROUP BY 1, 2, 3"
)

MENTION_EDGES_SQL = (
    f"SELECT l.author_id, x.m.id AS mentioned_userid, count(*) AS mentions, count(DISTINCT l.id) AS tweets "
    f"FROM {LATEST} AS l, unnest(l.entities.mentions) AS x(m) WHERE x.m.id IS NOT NULL GROUP BY ALL"
)

RECIPROCAL_MENTIONS_SQL = (
    f"WITH e AS ({MENTION_EDGES_SQL}) SELECT a.author_id AS user_a, a.mentioned_userid AS user_b, "
    f"a.mentions AS a_to_b, b.mentions AS b_to_a FROM e AS a JOIN e AS b "
    f"ON a.author_id = b.mentioned_userid AND a.mentioned_userid = b.author_id "
    f"WHERE TRY_CAST(a.author_id AS HUGEINT) < TRY_CAST(a.mentioned_userid AS HUGEINT)"
)

MENTIONED_USER_NAMES_SQL = (
    "SELECT x.m.id AS mentioned_userid, count(*) AS mentions, "
    "list_sort(list_distinct(list(x.m.username))) AS usernames, count(DISTINCT x.m.username) AS spellings, "
    "count(DISTINCT lower(x.m.username)) AS folded_names "
    "FROM timeline AS t, unnest(t.entities.mentions) AS x(m) WHERE x.m.id IS NOT NULL GROUP BY 1"
)

URL_IMAGES_SQL = (
    "WITH u AS (SELECT t.id AS tweet_id, t.ingested_at_int, a.i AS url_index, t.entities.urls[a.i + 1] AS link "
    "FROM timeline AS t, unnest(range(coalesce(len(t.entities.urls), 0))) AS a(i)) "
    "SELECT tweet_id, ingested_at_int, CAST(url_index AS INTEGER) AS url_index, CAST(b.j AS INTEGER) AS image_index, "
    "link.images[b.j + 1].url AS image_url, link.images[b.j + 1].width AS width, "
    "link.images[b.j + 1].height AS height FROM u, unnest(range(coalesce(len(u.link.images), 0))) AS b(j)"
)

MENTION_SENTIMENT_SQL = (
    f"SELECT x.m AS mentioned_userid, l.sentiment, count(*) AS tweets FROM (SELECT id, {label()} AS sentiment, "
    f"list_distinct(list_transform(entities.mentions, lambda m: m.id)) AS ids FROM {LATEST}) AS l, "
    f"unnest(l.ids) AS x(m) WHERE x.m IS NOT NULL GROUP BY ALL"
)

ACCOUNT_DAILY_VOLUME_SQL = (
    f"WITH d AS (SELECT author_id, CAST({iso_ts('created_at')} AS DATE) AS day, count(*) AS tweets "
    f"FROM {LATEST} WHERE {iso_ts('created_at')} IS NOT NULL GROUP BY ALL) "
    f"SELECT d1.author_id, d1.day, d1.tweets, CAST(coalesce((SELECT sum(d2.tweets) FROM d AS d2 "
    f"WHERE d2.author_id = d1.author_id AND d2.day BETWEEN d1.day - 7 AND d1.day - 1), 0) AS DOUBLE) / 7 "
    f"AS prev_avg FROM d AS d1"
)

HASHTAG_LANGUAGE_MIX_SQL = (
    f"SELECT x.t AS tag, l.lang, count(*) AS tweets FROM (SELECT id, lang, "
    f"list_distinct(list_transform(entities.hashtags, lambda h: {fold('h.tag')})) AS tags FROM {LATEST}) AS l, "
    f"unnest(l.tags) AS x(t) GROUP BY ALL"
)

MENTION_COMPONENTS_SQL = (
    f"WITH RECURSIVE edges AS ({MENTION_EDGES_SQL}), "
    "links AS (SELECT author_id AS s, mentioned_userid AS d FROM edges WHERE author_id <> mentioned_userid "
    "UNION SELECT mentioned_userid, author_id FROM edges WHERE author_id <> mentioned_userid), "
    "nodes AS (SELECT author_id AS node FROM edges UNION SELECT mentioned_userid FROM edges), "
    "reach(node, label) AS (SELECT node, node FROM nodes UNION "
    "SELECT links.d, reach.label FROM reach JOIN links ON reach.node = links.s), "
    "comp AS (SELECT node, arg_min(label, TRY_CAST(label AS HUGEINT)) AS component FROM reach GROUP BY node) "
    "SELECT node AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"
)

CONVERSATION_THREADS_SQL = (
    "WITH RECURSIVE r AS (SELECT DISTINCT tweet_id AS id, referenced_tweet_id AS parent FROM tweet_refs "
    "WHERE ref_type = 'replied_to'), "
    "t(id, root, depth) AS (SELECT id, parent, CAST(1 AS BIGINT) FROM r WHERE parent NOT IN (SELECT id FROM r) "
    "UNION ALL SELECT r.id, t.root, t.depth + 1 FROM t JOIN r ON r.parent = t.id), "
    "m AS (SELECT root, id FROM t UNION SELECT root, root FROM t), "
    "a AS (SELECT m.root, count(DISTINCT author_id) AS authors FROM m JOIN timeline USING (id) GROUP BY m.root) "
    "SELECT t.root AS root_id, t.root IN (SELECT id FROM timeline) AS root_landed, count(*) AS replies, "
    "max(t.depth) AS depth, coalesce(any_value(a.authors), 0) AS authors FROM t LEFT JOIN a USING (root) GROUP BY t.root"
)

QUOTE_GRAPH_SQL = (
    f"WITH l AS {LATEST}, q AS (SELECT DISTINCT tweet_id, referenced_tweet_id AS target, referenced_user_id AS u "
    "FROM tweet_refs WHERE ref_type = 'quoted'), "
    "e AS (SELECT a.author_id, coalesce(b.author_id, q.u) AS quoted_userid, count(*) AS quotes, "
    "count(DISTINCT target) AS quoted_tweets FROM q JOIN l AS a ON a.id = q.tweet_id LEFT JOIN l AS b ON b.id = q.target "
    "WHERE a.author_id IS NOT NULL AND coalesce(b.author_id, q.u) IS NOT NULL GROUP BY ALL) "
    "SELECT *, EXISTS (SELECT 1 FROM e AS o WHERE o.author_id = e.quoted_userid AND o.quoted_userid = e.author_id) AS mutual "
    "FROM e"
)

RETWEET_EDGES_SQL = (
    f"WITH l AS {LATEST}, n AS (SELECT lower(u.m.username) AS name, u.m.id AS userid, count(DISTINCT l.id) AS n "
    "FROM l, unnest(l.entities.mentions) AS u(m) WHERE u.m.id IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT name, userid FROM n QUALIFY row_number() OVER (PARTITION BY name ORDER BY n DESC, userid) = 1), "
    f"r AS (SELECT CAST({iso_ts('created_at')} AS DATE) AS day, author_id, "
    "lower(regexp_extract(text, '^RT @([A-Za-z0-9_]+): ', 1)) AS name FROM l) "
    "SELECT day, author_id, name AS retweeted_username, userid AS retweeted_userid, count(*) AS retweets "
    "FROM r LEFT JOIN b USING (name) WHERE name <> '' GROUP BY ALL"
)

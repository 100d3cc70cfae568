"""Reports on accounts and their audience; each reads a data folder and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.operators import audience, ingest
from plumage.plans.sql_parts import LATEST, TRACKED, iso_ts, label
from plumage.sources.tables import read_table, timeline


def author_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words most particular to each account, next to all other accounts."""
    return audience.author_keywords(timeline(spark, data_dir))


def account_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many replies and quotes each user draws from others, how soon and in what tone."""
    return audience.account_reactions(read_table(spark, data_dir, "tweet_refs"), timeline(spark, data_dir))


def suggested_accounts(spark: SparkSession, data_dir: str, env: str = "prod") -> DataFrame:
    """Users not tracked yet whom tracked accounts mention, answer or quote."""
    tracked = ingest.tracked_accounts(read_table(spark, data_dir, "account_lists")).filter(f"env = '{env}'").select("user_id")
    return audience.suggested_accounts(tracked, timeline(spark, data_dir), read_table(spark, data_dir, "tweet_refs"))


# ----- the results stated in DuckDB SQL, over the tables registered as views -----

AUTHOR_KEYWORDS_SQL = (
    r"WITH t AS (SELECT id, author_id, list_distinct(regexp_extract_all(lower(nfc_normalize(regexp_replace(text, "
    rf"'(^|\s)(@|#|https?://)\S*', ' ', 'g'))), '\p{{L}}+')) AS words FROM {LATEST}), "
    "u AS (SELECT author_id, x.w AS word, count(*) AS tweets FROM t, unnest(words) AS x(w) GROUP BY ALL), "
    "s AS (SELECT *, tweets / sum(tweets) OVER (PARTITION BY word) AS share FROM u), "
    "p AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY share DESC, tweets DESC, word) AS position FROM s "
    "WHERE tweets >= 5) SELECT author_id, word, position, tweets, share FROM p WHERE position <= 10"
)

ACCOUNT_REACTIONS_SQL = (
    f"WITH l AS {LATEST}, r AS (SELECT DISTINCT tweet_id, ref_type, referenced_tweet_id AS target, "
    "referenced_user_id AS hint FROM tweet_refs), "
    "e AS (SELECT coalesce(t.author_id, r.hint) AS user_id, r.target, r.ref_type, a.author_id AS reactor, "
    f"{label('a.text', 'a.lang')} AS tone, {iso_ts('a.created_at')} AS reacted, {iso_ts('t.created_at')} AS written "
    "FROM r JOIN l AS a ON a.id = r.tweet_id LEFT JOIN l AS t ON t.id = r.target "
    "WHERE a.author_id <> coalesce(t.author_id, r.hint)), "
    "f AS (SELECT user_id, target, epoch_us(min(reacted)) - epoch_us(min(written)) AS d FROM e GROUP BY ALL), "
    "o AS (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY d) AS i, count(*) OVER "
    "(PARTITION BY user_id) AS n FROM f WHERE d IS NOT NULL), "
    "m AS (SELECT user_id, min(d) / 1e6 AS median_first_s FROM o WHERE 2 * i >= n GROUP BY user_id) "
    "SELECT user_id, count(DISTINCT target) AS tweets, count(*) FILTER (ref_type = 'replied_to') AS replies, "
    "count(*) FILTER (ref_type = 'quoted') AS quotes, count(DISTINCT reactor) AS reactors, "
    "count(*) FILTER (tone = 'POSITIVE') AS positive, count(*) FILTER (tone = 'NEGATIVE') AS negative, "
    "any_value(median_first_s) AS median_first_s FROM e LEFT JOIN m USING (user_id) GROUP BY user_id"
)

SUGGESTED_ACCOUNTS_SQL = (
    f"WITH l AS {LATEST}, p AS (SELECT user_id FROM {TRACKED} WHERE env = 'prod'), "
    "o AS (SELECT * FROM l WHERE author_id IN (SELECT user_id FROM p)), "
    "m AS (SELECT DISTINCT o.id, o.author_id, x.m.id AS user_id, lower(x.m.username) AS name "
    "FROM o, unnest(o.entities.mentions) AS x(m)), "
    "c AS (SELECT id, author_id, user_id FROM m UNION SELECT o.id, o.author_id, coalesce(t.author_id, r.referenced_user_id) "
    "FROM tweet_refs AS r JOIN o ON o.id = r.tweet_id LEFT JOIN l AS t ON t.id = r.referenced_tweet_id), "
    "n AS (SELECT user_id, name FROM m WHERE name IS NOT NULL GROUP BY user_id, name "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, name) = 1) "
    "SELECT c.user_id, any_value(n.name) AS username, count(DISTINCT author_id) AS accounts, count(DISTINCT id) AS tweets "
    "FROM c LEFT JOIN n USING (user_id) WHERE c.user_id IS NOT NULL AND c.user_id NOT IN (SELECT user_id FROM p) "
    "GROUP BY c.user_id"
)

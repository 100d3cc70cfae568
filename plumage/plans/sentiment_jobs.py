"""Sentiment jobs: labels, scores, the SQL function, batched scoring and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumage.functions.sentiment import register_sql_function
from plumage.operators import sentiment as ops
from plumage.plans.sql_parts import LATEST, hits, iso_ts, label
from plumage.sources.tables import read_table, timeline


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon label of every stored row (id, lang, sentiment), unsupported languages marked."""
    return ops.label_rows(timeline(spark, data_dir))


def sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four lexicon scores of every stored row; null for unsupported languages or null text."""
    return ops.score_rows(timeline(spark, data_dir))


def batched_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row labelled through the plug-in scorer interface (built-in lexicon plugged in)."""
    rows = timeline(spark, data_dir).select("id", "text", "lang")
    return ops.batched_sentiment(rows).select("id", "sentiment")


def sentiment_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``get_sentiment(text, lang)`` and label the timeline through SQL."""
    name = register_sql_function(spark)
    return timeline(spark, data_dir).selectExpr("id", f"{name}(text, lang) AS sentiment")


def sentiment_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """English rows with 10 < length < 4500 code points: id, author and length."""
    return ops.eligible_for_scoring(timeline(spark, data_dir))


def eligibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and rows eligible for scoring, in one row."""
    return ops.eligibility_counts(timeline(spark, data_dir))


def scoring_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 100 eligible English rows (id and text) for a trial scoring run."""
    return ops.scoring_sample(timeline(spark, data_dir), 100)


def sentiment_by_language_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tweets per UTC creation day, language and lexicon label."""
    return ops.sentiment_by_language_day(timeline(spark, data_dir))


def sentiment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet counts rolled up from (language, label, day) to (language, label), language and total.

    """
    return ops.sentiment_cube(timeline(spark, data_dir))


def author_sentiment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: tweets, scored tweets, tweets per label and the positive share."""
    return ops.author_sentiment_profile(timeline(spark, data_dir))


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweets per language, hosted-scorer label and lexicon label, over tweets with both."""
    return ops.sentiment_label_agreement(timeline(spark, data_dir), read_table(spark, data_dir, "service_scores"))



def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the hosted labels (held-out ids excluded), report accuracy, predict every tweet.

    The held-out accuracy is logged and kept in the session view
    ``sentiment_model_evaluation``.
    """
    import logging

    from plumage.operators import sentiment_model as sm

    tl = timeline(spark, data_dir)
    trained = sm.train(tl, read_table(spark, data_dir, "service_scores"))
    logging.getLogger("plumage.sentiment_model").warning(
        "held-out accuracy %.4f over %d tweets", trained.held_out_accuracy or float("nan"), trained.held_out_rows
    )
    # The evaluation is also kept as a session view for SQL users.
    spark.createDataFrame(
        [(trained.held_out_accuracy, trained.held_out_rows)], "held_out_accuracy double, held_out_tweets bigint"
    ).createOrReplaceTempView("sentiment_model_evaluation")
    return sm.predict(trained, tl)


# ----- the results stated in DuckDB SQL, over the tables registered as views -----

_LANGS = "('en', 'de', 'fr', 'es', 'ar')"

SENTIMENT_LABEL_SQL = f"SELECT id, lang, {label()} AS sentiment FROM timeline"

SENTIMENT_SCORES_SQL = (
    f"SELECT id, lang, CASE WHEN ok THEN (p - least(p, n)) / d END AS positive, "
    f"CASE WHEN ok THEN (n - least(p, n)) / d END AS negative, "
    f"CASE WHEN ok THEN (CASE WHEN p + n = 0 THEN 1.0 ELSE 0.0 END) END AS neutral, "
    f"CASE WHEN ok THEN 2 * least(p, n) / d END AS mixed FROM (SELECT id, lang, "
    f"(lang IN {_LANGS} AND text IS NOT NULL) AS ok, {hits('text', 'lang', 0)} AS p, "
    f"{hits('text', 'lang', 1)} AS n, CAST(greatest({hits('text', 'lang', 0)} + {hits('text', 'lang', 1)}, 1) "
    f"AS DOUBLE) AS d FROM timeline)"
)

BATCHED_SENTIMENT_SQL = f"SELECT id, {label()} AS sentiment FROM timeline"

SENTIMENT_SQL_FUNCTION_SQL = BATCHED_SENTIMENT_SQL

SENTIMENT_ELIGIBLE_SQL = (
    "SELECT id, author_id, CAST(length(text) AS INTEGER) AS text_len FROM timeline "
    "WHERE lang = 'en' AND length(text) > 10 AND length(text) < 4500"
)

ELIGIBILITY_COUNTS_SQL = (
    "SELECT count(*) AS n_input, count(*) FILTER (WHERE lang = 'en' AND length(text) > 10 "
    "AND length(text) < 4500) AS n_eligible FROM timeline"
)

_LABELLED = (
    f"(SELECT id, author_id, lang, text, {label()} AS sentiment, "
    f"CAST({iso_ts('created_at')} AS DATE) AS day FROM {LATEST})"
)

SENTIMENT_BY_LANGUAGE_DAY_SQL = (
    f"SELECT day, lang, sentiment, count(*) AS tweets FROM {_LABELLED} GROUP BY ALL"
)

SENTIMENT_CUBE_SQL = (
    f"WITH l AS {_LABELLED} "
    "SELECT 0 AS grouping_level, lang, sentiment, day, count(*) AS tweets FROM l GROUP BY lang, sentiment, day "
    "UNION ALL SELECT 1, lang, sentiment, NULL, count(*) FROM l GROUP BY lang, sentiment "
    "UNION ALL SELECT 2, lang, NULL, NULL, count(*) FROM l GROUP BY lang "
    "UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM l"
)

AUTHOR_SENTIMENT_PROFILE_SQL = (
    "SELECT author_id, tweets, scored, positive, negative, neutral, mixed, "
    "CASE WHEN scored > 0 THEN positive / scored END AS positive_share FROM (SELECT author_id, "
    "count(*) AS tweets, count(*) FILTER (WHERE sentiment IN ('POSITIVE', 'NEGATIVE', 'NEUTRAL', 'MIXED')) "
    "AS scored, count(*) FILTER (WHERE sentiment = 'POSITIVE') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'NEGATIVE') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'NEUTRAL') AS neutral, "
    f"count(*) FILTER (WHERE sentiment = 'MIXED') AS mixed FROM {_LABELLED} GROUP BY author_id)"
)

SENTIMENT_LABEL_AGREEMENT_SQL = (
    "WITH s AS (SELECT tweet_id, sentiment FROM service_scores QUALIFY row_number() OVER "
    "(PARTITION BY tweet_id ORDER BY scored_at DESC, sentiment ASC) = 1) "
    f"SELECT l.lang, s.sentiment AS service_sentiment, {label('l.text', 'l.lang')} AS lexicon_sentiment, "
    f"count(*) AS tweets FROM s JOIN {LATEST} AS l ON l.id = s.tweet_id GROUP BY ALL"
)

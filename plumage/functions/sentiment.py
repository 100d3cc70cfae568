"""Language-routed lexicon sentiment, as native Spark expressions.

The built-in scorer counts, per supported language, the tokens equal to that
language's positive and negative word.  Tokens are maximal runs of Unicode
letters in the lower-cased text (no normalisation).  With ``p`` positive and
``n`` negative hits and ``m = min(p, n)`` the weights are MIXED ``2m``,
POSITIVE ``p - m``, NEGATIVE ``n - m`` and NEUTRAL ``1`` when there is no hit.
The label is the largest weight; ties go to MIXED, POSITIVE, NEGATIVE, then
NEUTRAL.  Unsupported languages (null and upper-case codes included) get
``Language not supported``; null text in a supported language gives null.

The expression is built once as SQL text, so the DataFrame column, the SQL
function ``get_sentiment`` and the batched Python scorer agree by design.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Languages the scorer supports, with their (positive, negative) words.
LEXICON = {
    "en": ("good", "bad"),
    "de": ("gut", "schlecht"),
    "fr": ("bon", "mauvais"),
    "es": ("bueno", "malo"),
    "ar": ("جيد", "سيء"),
}
SUPPORTED_LANGUAGES = tuple(LEXICON)
NOT_SUPPORTED = "Language not supported"
LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
SQL_FUNCTION_NAME = "get_sentiment"


def _check_languages(languages) -> tuple[str, ...]:
    languages = tuple(languages)
    unknown = [lang for lang in languages if lang not in LEXICON]
    if unknown:
        raise ValueError(f"no lexicon for languages {unknown}")
    return languages


def _word_hits_sql(lowered: str, word: str) -> str:
    # A token equals `word` exactly when no letter touches either end.
    return f"regexp_count({lowered}, r'(?<!\\p{{L}})\\Q{word}\\E(?!\\p{{L}})')"


def _hits_sql(text: str, lang: str, which: int, languages) -> str:
    lowered = f"lower({text})"
    branches = " ".join(
        f"WHEN '{lg}' THEN {_word_hits_sql(lowered, LEXICON[lg][which])}" for lg in languages
    )
    return f"(CASE {lang} {branches} ELSE 0 END)"


def label_sql(text: str = "text", lang: str = "lang", languages=SUPPORTED_LANGUAGES) -> str:
    """SQL text of the sentiment label for columns (or parameters) ``text``, ``lang``."""
    languages = _check_languages(languages)
    p = _hits_sql(text, lang, 0, languages)
    n = _hits_sql(text, lang, 1, languages)
    in_list = ", ".join(f"'{lg}'" for lg in languages)
    # The label as a function of (p, n), written without repeating the counts.
    decide = (
        "(hits -> CASE"
        " WHEN hits.p + hits.n = 0 THEN 'NEUTRAL'"
        " WHEN 2 * least(hits.p, hits.n) >= greatest(hits.p, hits.n) - least(hits.p, hits.n) THEN 'MIXED'"
        " WHEN hits.p > hits.n THEN 'POSITIVE'"
        " ELSE 'NEGATIVE' END)"
    )
    counted = f"named_struct('p', {p}, 'n', {n})"
    return (
        f"CASE WHEN {lang} IS NULL OR {lang} NOT IN ({in_list}) THEN '{NOT_SUPPORTED}'"
        f" WHEN {text} IS NULL THEN CAST(NULL AS STRING)"
        f" ELSE element_at(transform(array({counted}), {decide}), 1) END"
    )


def sentiment_label(text="text", lang="lang", languages=SUPPORTED_LANGUAGES) -> Column:
    """The lexicon label of each row, routed by language."""
    return F.expr(label_sql(_name(text), _name(lang), languages))


def _name(c) -> str:
    if isinstance(c, str):
        return f"`{c}`" if "." not in c else c
    raise TypeError("pass column names; the label is built as SQL text")


def hit_counts(text="text", lang="lang", languages=SUPPORTED_LANGUAGES) -> Column:
    """Struct ``(p, n)`` of positive and negative word hits in the row's language."""
    languages = _check_languages(languages)
    t, lg = _name(text), _name(lang)
    return F.expr(
        f"named_struct('p', {_hits_sql(t, lg, 0, languages)}, 'n', {_hits_sql(t, lg, 1, languages)})"
    )


def sentiment_scores(text="text", lang="lang", languages=SUPPORTED_LANGUAGES) -> Column:
    """Struct of the four scores; null for unsupported languages or null text."""
    languages = _check_languages(languages)

    def of(hits: Column) -> Column:
        p, n = hits["p"], hits["n"]
        m = F.least(p, n)
        d = F.greatest(p + n, F.lit(1)).cast("double")
        return F.struct(
            ((p - m) / d).alias("positive"),
            ((n - m) / d).alias("negative"),
            F.when(p + n == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("neutral"),
            ((2 * m) / d).alias("mixed"),
        )

    # Through a one-element array the words are counted once, not once for each score.
    scores = F.transform(F.array(hit_counts(text, lang, languages)), of)[0]
    lg, t = F.col(lang), F.col(text)
    return F.when(lg.isin(*languages) & t.isNotNull(), scores)


def register_sql_function(spark: SparkSession, name: str = SQL_FUNCTION_NAME,
                          languages=SUPPORTED_LANGUAGES) -> str:
    """Register ``name(text, lang)`` returning the label, as a session SQL function.

    The body is the native expression, so SQL callers keep whole-stage codegen.
    """
    body = label_sql(f"{name}.text", f"{name}.lang", languages)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING, lang STRING) "
        f"RETURNS STRING RETURN {body}"
    )
    return name


# ----- the same scorer for Python callers (plug-in interface) -----

def python_label(text, lang, languages=SUPPORTED_LANGUAGES):
    """The same label computed in plain Python, for plug-in use and tests."""
    if lang is None or lang not in languages:
        return NOT_SUPPORTED
    if text is None:
        return None
    pos, neg = LEXICON[lang]
    tokens = "".join(c if c.isalpha() else " " for c in text.lower()).split(" ")
    p = sum(1 for t in tokens if t == pos)
    n = sum(1 for t in tokens if t == neg)
    return label_from_hits(p, n)


def label_from_hits(p: int, n: int) -> str:
    m = min(p, n)
    weights = (("MIXED", 2 * m), ("POSITIVE", p - m), ("NEGATIVE", n - m),
               ("NEUTRAL", 1 if p + n == 0 else 0))
    best = max(w for _, w in weights)
    return next(label for label, w in weights if w == best)


class LexiconScorer:
    """Batch scorer with the interface plug-in scorers implement.

    ``score(texts, lang)`` receives up to a batch of texts of one language and
    returns one label per text, in order.
    """

    def score(self, texts: list[str], lang: str) -> list[str]:
        return [python_label(t, lang) for t in texts]

import random

import pandas as pd
import pytest

from plumage.functions.sentiment import (
    NOT_SUPPORTED,
    python_label,
    register_sql_function,
    sentiment_label,
    sentiment_scores,
)
from plumage.operators.sentiment import _score_frames, batched_sentiment, eligibility_counts, eligible_for_scoring

CASES = [
    ("good", "en", "POSITIVE"),
    ("GOOD day", "en", "POSITIVE"),
    ("bad", "en", "NEGATIVE"),
    ("good bad", "en", "MIXED"),
    ("good good good bad", "en", "MIXED"),
    ("good good good good bad", "en", "POSITIVE"),
    ("good good bad", "en", "MIXED"),
    ("goodness badly", "en", "NEUTRAL"),
    ("", "en", "NEUTRAL"),
    (None, "en", None),
    ("good", "EN", NOT_SUPPORTED),
    ("good", None, NOT_SUPPORTED),
    ("good", "pl", NOT_SUPPORTED),
    ("gut gut schlecht", "de", "MIXED"),
    ("good", "de", "NEUTRAL"),
    ("c'est bon!", "fr", "POSITIVE"),
    ("muy malo", "es", "NEGATIVE"),
    ("جيد جدا", "ar", "POSITIVE"),
    ("x_good_1", "en", "POSITIVE"),
    ("góod", "en", "NEUTRAL"),
]


def _frame(spark, rows):
    return spark.createDataFrame([(str(i), t, lg) for i, (t, lg, _) in enumerate(rows)],
                                 "id string, text string, lang string")


def test_label_cases(spark):
    df = _frame(spark, CASES).select("id", sentiment_label("text", "lang").alias("s"))
    got = {r["id"]: r["s"] for r in df.collect()}
    for i, (text, lang, want) in enumerate(CASES):
        assert got[str(i)] == want, (text, lang)
        assert python_label(text, lang) == want, (text, lang)


def test_scores_sum_to_one(spark):
    df = _frame(spark, CASES).select("lang", "text", sentiment_scores("text", "lang").alias("s"))
    for r in df.collect():
        if r["s"] is None:
            assert r["lang"] not in ("en", "de", "fr", "es", "ar") or r["text"] is None
        else:
            assert abs(sum(r["s"]) - 1.0) < 1e-12


def test_sql_function_matches(spark):
    register_sql_function(spark)
    df = _frame(spark, CASES)
    got = df.selectExpr("id", "get_sentiment(text, lang) AS s").collect()
    want = df.select("id", sentiment_label("text", "lang").alias("s")).collect()
    assert sorted(got) == sorted(want)


def test_random_texts_agree_with_python(spark):
    rng = random.Random(7)
    words = ["good", "bad", "Good", "gut", "schlecht", "bon", "mauvais", "bueno", "malo", "جيد", "سيء",
             "goodbad", "x", "é", "!", "good.", "BAD"]
    rows = [(" ".join(rng.choice(words) for _ in range(rng.randint(0, 6))),
             rng.choice(["en", "de", "fr", "es", "ar", "EN", None])) for _ in range(300)]
    df = spark.createDataFrame([(str(i), t, lg) for i, (t, lg) in enumerate(rows)], "id string, text string, lang string")
    got = {r["id"]: r["s"] for r in df.select("id", sentiment_label("text", "lang").alias("s")).collect()}
    for i, (t, lg) in enumerate(rows):
        assert got[str(i)] == python_label(t, lg)


class RecordingScorer:
    calls: list = []

    def __init__(self):
        RecordingScorer.instances += 1

    def score(self, texts, lang):
        RecordingScorer.calls.append((len(texts), lang))
        return [python_label(t, lang) for t in texts]


@pytest.mark.parametrize("n", [0, 1, 25, 26, 226, 251])
def test_batches_are_small_and_single_language(n):
    RecordingScorer.calls, RecordingScorer.instances = [], 0
    langs = ["en", "de", "pl", None, "en"]
    pdf = pd.DataFrame({"id": [str(i) for i in range(n)],
                        "text": [("good" if i % 3 else None) for i in range(n)],
                        "lang": [langs[i % len(langs)] for i in range(n)]})
    frames = [pdf.iloc[: n // 2], pdf.iloc[n // 2:]]
    out = pd.concat(list(_score_frames(iter(frames), RecordingScorer, ("en", "de", "fr", "es", "ar"), 25)),
                    ignore_index=True) if n else pd.DataFrame(columns=["id", "sentiment"])
    assert len(out) == n and list(out["id"]) == list(pdf["id"])
    assert all(0 < size <= 25 for size, _ in RecordingScorer.calls)
    assert RecordingScorer.instances <= 1
    for i, row in out.iterrows():
        assert row["sentiment"] == python_label(pdf.loc[i, "text"], pdf.loc[i, "lang"])


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_batched_equals_native_under_any_partitioning(spark, parts):
    rows = [(str(i), ["good", "bad", "good bad", "", None][i % 5], ["en", "fr", "de", "xx", None][i % 5 if i % 7 else 0])
            for i in range(130)]
    df = spark.createDataFrame(rows, "id string, text string, lang string").repartition(parts)
    got = batched_sentiment(df).select("id", "sentiment").collect()
    want = df.select("id", sentiment_label("text", "lang").alias("sentiment")).collect()
    assert sorted(got) == sorted(want) and len(got) == 130


def test_length_bounds_are_strict(spark):
    rows = [("a", "x" * 10, "en"), ("b", "x" * 11, "en"), ("c", "x" * 4499, "en"), ("d", "x" * 4500, "en"),
            ("e", None, "en"), ("f", "x" * 20, "EN"), ("g", "é" * 6, "en")]
    df = spark.createDataFrame([(i, "u", t, lg) for i, t, lg in rows], "id string, author_id string, text string, lang string")
    assert sorted(r["id"] for r in eligible_for_scoring(df).collect()) == ["b", "c", "g"]
    counts = eligibility_counts(df).first()
    assert (counts["n_input"], counts["n_eligible"]) == (7, 3)

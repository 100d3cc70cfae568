"""Quality rules and classifier on made-up good and junk texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from plumage.llm import factorisation_quality, quality_ratio

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(n=300):
    pick, vowels = random.Random(5), "aeiou"
    words = ["".join(pick.choice("bcdfglmnprst") + pick.choice(vowels) for _ in range(pick.randint(1, 4))) for _ in range(900)]
    rows = []
    for i in range(n):
        text = pick.choices(words, k=pick.randint(60, 200))
        good = i % 3 != 0
        rows.append((i, " ".join(text if good else [w.upper() + pick.choice(["***", "$$$", "!!"]) for w in text]), int(good)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = corpus()
    odd = [(1000, None, 0), (1001, "", 0), (1002, "long words " * 20_000, 0), (1003, "a b c a b c\nx\n\nx\n é# |", 0)]
    documents = spark.createDataFrame(
        [(i, t, "src", "clash") for i, t, _ in rows + odd], "doc_id long, text string, source string, words string")
    return documents, spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int"), rows + odd


def brute_figures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    uses, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if uses[window] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_rules(tables):
    documents, labels, rows = tables
    found = {r.doc_id: r for r in quality_ratio.quality_rules(
        documents, quality_ratio.trusted_texts(documents, labels)).collect()}
    for i, text, good in rows:
        r = found[i]
        figures = brute_figures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures
        assert r.base_failed == (figures[0] < 50 or 100 * figures[4] > 50 * figures[0])
        assert i >= 1000 or r.kept == bool(good)


def test_classifier_on_texts_it_has_not_seen(tables):
    documents, labels, rows = tables
    seen = Observation()  # jobs that observe metrics may have run in the session before
    documents.observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == len(rows)
    model = factorisation_quality.train(documents, labels)
    found = {r.doc_id: r for r in factorisation_quality.score(documents, model).collect()}
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found.values())
    unseen = [(found[i].predicted, good) for i, _, good in rows if i < 1000 and found[i].held_out]
    assert len(unseen) > 30 and sum(p == g for p, g in unseen) >= 0.95 * len(unseen)
    kept = factorisation_quality.accept(documents, model)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.predicted}


def test_without_labels_everything_stays(tables):
    documents, labels, _ = tables
    assert factorisation_quality.train(documents, labels.limit(0)) is None
    assert factorisation_quality.accept(documents, None).count() == documents.count()
    assert quality_ratio.quality_rules(documents.limit(0), documents.limit(0)).collect() == []

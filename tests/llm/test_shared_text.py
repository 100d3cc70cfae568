"""Benchmark passages and recurring lines in made-up documents."""

import random
import re

from plumage.llm.latent_decontamination import SECTION_WORDS, benchmark_leaks, common_words, drop_leaks
from plumage.llm.line_templates import drop_recurring_lines


def vocabulary():
    pick = random.Random(9)
    return pick, ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(3000)]


def test_common_words_equals_the_table_method():
    pick = random.Random(4)
    for _ in range(200):
        a, b = ([pick.choice([b"a", b"b", b"c", b"d"]) for _ in range(pick.randint(0, 15))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            last = row
            row = [0]
            for j, y in enumerate(b):
                row.append(last[j] + 1 if x == y else max(last[j + 1], row[j]))
        assert common_words(a, b) == row[-1]


def test_passages_are_found_word_for_word_and_changed(spark):
    pick, words = vocabulary()
    items = [(i, " ".join(pick.choices(words, k=pick.randint(15, 60)))) for i in range(60)]
    docs, want = [], set()
    for i in range(400):
        body = pick.choices(words, k=pick.randint(1, 400))
        if i % 8 == 0:
            item, text = pick.choice(items)
            passage = text.split()
            if i % 16 == 0:  # every eighth word changed, as in a paraphrase
                passage = [pick.choice(words) if j % 8 == 3 else w for j, w in enumerate(passage)]
            at = pick.randint(0, len(body))
            body[at:at] = [w.upper() + "," for w in passage]
            want.add((i, item))
        docs.append((i, " ".join(body), 1.0))
    docs += [(1000, None, 1.0), (1001, "", 1.0), (1002, "...", 1.0), (None, "x", 1.0)]
    documents = spark.createDataFrame(docs, "doc_id long, text string, overlap double")
    benchmark = spark.createDataFrame([*items, (100, None), (101, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == want
    left = drop_leaks(documents, benchmark)
    assert left.columns == documents.columns and left.count() == len(docs) - len({d for d, _ in want})
    assert benchmark_leaks(documents, benchmark.limit(0)).collect() == []
    assert benchmark_leaks(documents.limit(0), benchmark).collect() == []


def test_passages_are_found_however_many_documents_hold_them(spark):
    pick, words = vocabulary()
    passage = " ".join(pick.choices(words, k=18))
    benchmark = spark.createDataFrame([(5, passage)], "item_id long, text string")
    for copies, others in ((1, 0), (60, 0), (60, 30)):
        docs = [(i, " ".join([*pick.choices(words, k=pick.randint(0, 99)), *[passage] * (i < copies), *pick.choices(words, k=99)]))
                for i in range(copies + others)]
        found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
        assert sorted(r.doc_id for r in found.collect()) == list(range(copies))


def test_short_passages_are_found_among_thousands(spark):
    pick, words = vocabulary()
    often = [1 / (rank + 3) for rank in range(len(words))]  # few words are common, as in prose
    items = [(i, " ".join(pick.choices(words, often, k=pick.randint(15, 20)))) for i in range(4000)]
    docs = []
    for i in range(300):
        passage = items[i][1].split()
        if i % 3 == 1:  # a word of six left out
            passage = [w for j, w in enumerate(passage) if j % 6 != 3]
        if i % 3 == 2:  # a word put in after every third
            passage = [w for j, w in enumerate(passage) for w in [w, *pick.choices(words, k=j % 3 == 2)]]
        docs.append((i, " ".join([*pick.choices(words, often, k=pick.randint(0, 200)), *passage, *pick.choices(words, often, k=200)])))
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i in range(300)} - {(r.doc_id, r.item_id) for r in found.collect()} == set()


def test_lines_that_differ_in_fields_are_dropped_once(spark):
    names = [f"{a}{b}" for a in "abcde" for b in "fghij"]
    docs = [(i, f"{name} own words of {name * 3} alone\n"
                f"the user of this page is {name} since 20{i}0 and stays here\nshort line\n\nshort line", "x")
            for i, name in enumerate(names)]
    docs += [(97, None, "x"), (98, "", "x"), (None, docs[0][1], "x"), (99, "same words here as there\n" * 3, "x"), (100, "many words " * 9999, "x")]
    table = spark.createDataFrame(docs, "doc_id long, text string, line string")
    got = {r.doc_id: r for r in drop_recurring_lines(table).collect()}
    assert {i: r.dropped_lines for i, r in got.items() if r.dropped_lines} == {i: [1, 2, 4] for i in range(1, 25)}
    for i, text, _ in docs:
        lines = (text or "").split("\n")
        assert got[i].text == (text if i not in range(1, 25) else "\n".join([lines[0], lines[3]]))
    assert drop_recurring_lines(table.limit(0)).collect() == []


def test_families_of_lines_in_one_leaf_have_their_own_templates(spark):
    names = [f"{a}{b}" for a in "abcdefgh" for b in "uvwxyz"]
    families = ["the user of this page is {} since last year", "the user of this {} has left us for good"]
    docs = [(i, families[i % 2].format(name)) for i, name in enumerate(names)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id for r in drop_recurring_lines(table).collect() if r.dropped_lines} == set(range(2, 48))


def test_unrelated_documents_change_nothing(spark):
    names = [f"{a}{b}" for a in "abcd" for b in "uvwxyz"]
    docs = spark.createDataFrame([(i, f"the user of this page is {name} since last year") for i, name in enumerate(names)],
                                 "doc_id long, text string")
    others = spark.range(1000, 151_000).selectExpr("id AS doc_id", "concat('x', id) AS text")
    for table in (docs, docs.union(others)):
        assert {r.doc_id for r in drop_recurring_lines(table).filter("size(dropped_lines) > 0").collect()} == set(range(1, 24))


def test_sentences_of_the_same_kind_stay(spark):
    texts = ["We went to the doctor", "We went to the lake", "It is one of the worst meals I have eaten",
             "It is one of the best films I have seen", "one two three four five", "one two three four six"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.text == texts[r.doc_id] and not r.dropped_lines for r in drop_recurring_lines(table).collect())


def test_long_copies_with_a_changed_word_are_dropped(spark):
    words = [f"word{'abcdefghijklmnopqrstuvwxyz'[i % 26] * (1 + i // 26)}" for i in range(60)]
    copies = [" ".join([*words[:30], new, *words[31:]]) for new in ("here", "there", "nowhere")]
    table = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {r.doc_id for r in drop_recurring_lines(table).collect() if r.dropped_lines} == {1, 2}


def test_few_documents_against_a_search_line_by_line(spark):
    """With rows that share ids, repeated rows and numbers; no family is large enough for fields here."""
    pick, lines = random.Random(3), ["a b", "total 5 of 9 items", "total 6 of 7 items", "we went to the lake", "we went to the sea", "", "x"]
    rows = [(pick.randint(0, 9), "\n".join(pick.choices(lines, k=pick.randint(0, 5)))) for _ in range(14)]
    rows += [rows[0], (3, "only here and nowhere else\nx"), (3, "x\nx\nalone in this row too")]
    mask = {x: re.sub(r"\S*\d\S*", "#", x) if len(x.split()) > 4 else x for _, text in rows for x in text.split("\n")}
    got = sorted((r.doc_id, r.text) for r in drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert len(got) == len(rows)
    for line in {m for m in mask.values() if m}:
        holders = [i for i, text in set(rows) if line in [mask[x] for x in text.split("\n")]]
        left = {(i, text) for i, text in got if line in [mask.get(x, x) for x in text.split("\n")]}
        assert {i for i, _ in left} == {min(holders)} and len(left) == 1, line


def test_short_lines_are_dropped_if_they_recur_exactly(spark):
    texts = ["All rights reserved.\nPage 3\n\n这是一个没有空格的段落。", "All  rights reserved.\nPage 4\n\n这是一个没有空格的段落。"]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.dropped_lines, r.text) for r in got} == {0: ([], texts[0]), 1: ([0, 3], "Page 4\n")}


def test_passages_are_found_anywhere_in_a_very_long_text(spark):
    pick, words = vocabulary()
    items = [(i, " ".join(pick.choices(words, k=40))) for i in range(30)]
    body = pick.choices(words, k=1_000_000)
    for i, _, at in ((*item, SECTION_WORDS * (item[0] + 1) - 20) for item in items[:20]):  # most lie across two sections
        body[at:at + 40] = items[i][1].split()
    documents = spark.createDataFrame([(1, " ".join(body)), (1, "short"), (2, "short")], "doc_id long, text string")
    found = benchmark_leaks(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, i) for i in range(20)}

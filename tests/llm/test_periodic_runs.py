"""Periodic runs against a search that tries every period at every word."""

import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plumage.llm.periodic_runs import collapse_runs, find_runs, run_digests


def runs_by_trial(words, min_length, min_repeats):
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        begin = 0
        while begin + period < len(words):
            end = begin
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - begin >= period:
                smallest.setdefault((begin, end - begin + period), period)
            begin = end + 1
    found = [(b, n, p) for (b, n), p in smallest.items() if n >= max(min_length, min_repeats * p)]
    return sorted(found, key=lambda run: (run[0], run[2]))


LOOPS = st.tuples(st.lists(st.integers(0, 2), max_size=12), st.lists(st.integers(0, 3), min_size=1, max_size=5),
                  st.integers(0, 30), st.lists(st.integers(0, 2), max_size=12))


@settings(max_examples=300, deadline=None)
@given(st.lists(LOOPS, max_size=3), st.sampled_from([(2, 2), (6, 4), (1, 3)]))
def test_all_runs_are_found(parts, limits):
    words = [w for a, loop, n, z in parts for w in [*a, *[loop[i % len(loop)] for i in range(n)], *z]]
    assert find_runs(np.array(words, np.int64), *limits) == runs_by_trial(words, *limits)


def test_long_texts_of_one_word():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_rows_of_any_kind(spark):
    loop = "so on " * 5 + "and on"
    rows = [(1, loop), (1, loop), (None, " x  a a a a a a"), (2, None), (3, " \n\t "), (4, "a a a a a"),
            (5, "b a a a a a a"), (6, "a c")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(table).collect()), key=repr)
    assert got == sorted([
        (1, [(0, 10, 2)], "so on and on"), (1, [(0, 10, 2)], "so on and on"), (None, [(1, 6, 1)], " x  a"),
        (2, [], ""), (3, [], ""), (4, [], "a a a a a"), (5, [(1, 6, 1)], "b a"), (6, [], "a c")], key=repr)
    assert collapse_runs(table.limit(0)).collect() == []


def test_figures_of_runs(spark):
    table = spark.createDataFrame([(1, "a a a a a a b c b c b c b c d d d d d d d d"), (2, "a")], "doc_id long, text string")
    one, two = sorted(run_digests(collapse_runs(table)).collect())
    assert one[:6] == (1, 3, 6, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,6,1\n6,8,2\n14,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c d").hexdigest()
    assert two[:6] == (2, 0, None, None, None, None) and two.runs_sha256 == hashlib.sha256(b"").hexdigest()

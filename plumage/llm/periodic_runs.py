"""Stretches of text in which the same few words come again and again.

A run is a stretch of words with period ``p``, words ``p`` apart being equal,
that can't be made longer on either side.  Texts that loop hold a few long
runs, which are cut down to their first period here.

Runs are found from squares, a piece of ``p`` words that stands twice in a row,
in a suffix array.  Suffixes that share ``d`` words lie next to each other in
it.  Where such an interval falls in two, the suffixes of the smaller part are
looked up: does the suffix ``d`` words further on, or before, lie in the other
part?  Then a square of period ``d`` begins there that can't be shifted to the
right.  Shifting it to the left gives its run.  Smaller parts add up to
n log n suffixes at most, however repetitive a text is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
MIN_REPEATS = 4
# Texts are taken together until they have so many words; a longer text is taken alone.
BATCH_WORDS = 200_000
EXPANDED = 4_000_000


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in order, their ranks, and the words that each shares with the one before it."""
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    places = np.arange(n)
    first = np.concatenate([[True], np.diff(codes[order]) != 0]) if n else np.zeros(0, bool)
    rank = np.empty(n + 1, np.int64)
    rank[order], rank[n] = np.maximum.accumulate(np.where(first, places, 0)), -1
    levels, step = [rank.astype(np.int32)], 1
    while True:
        # Only suffixes that share a rank with a neighbour still need an order.
        tied = np.flatnonzero(~first | ~np.append(first[1:], True))
        if not len(tied):
            break
        suffixes = order[tied]
        keys = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + step, n)] + 1
        by_key = np.argsort(keys)
        keys, suffixes = keys[by_key], suffixes[by_key]
        order[tied] = suffixes
        new = np.concatenate([[True], np.diff(keys) != 0])
        first[tied] = new
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        levels.append(rank.astype(np.int32))
        step *= 2
    shared = np.zeros(n, np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    one, other = order[pairs - 1], order[pairs]
    for level in range(len(levels) - 1, -1, -1):
        same = levels[level][one] == levels[level][other]
        step = same.astype(np.int64) << level
        shared[pairs] += step
        one, other = one + step, other + step
    return order, rank[:n], shared


def _parts(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place where neighbours share words: the interval that shares as many, which falls in two there."""
    lengths = shared.tolist()
    begin, end, open_places = [0] * len(lengths), [0] * len(lengths), []
    for place, length in enumerate(lengths):
        while open_places and lengths[open_places[-1]] > length:
            end[open_places.pop()] = place
        if length:
            begin[place] = open_places[-1]
            open_places.append(place)
        else:  # nothing is shared with what stands before, so every interval ends here
            open_places = [place]
    for place in open_places:
        end[place] = len(lengths)
    places = np.flatnonzero(shared)
    return places, np.array(begin, np.int64)[places], np.array(end, np.int64)[places]


def squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and period of every square that can't be shifted to the right."""
    n = len(codes)
    order, rank, shared = suffix_array(codes)
    places, begin, end = _parts(shared)
    left = places - begin <= end - places
    low, high = np.where(left, begin, places), np.where(left, places, end)
    other_low, other_high = np.where(left, places, begin), np.where(left, end, places)
    sizes = high - low
    chunks = np.searchsorted(np.cumsum(sizes), np.arange(EXPANDED, sizes.sum() + EXPANDED, EXPANDED), "right")
    begins, periods, done = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for until in [*chunks, len(sizes)]:
        part = slice(done, max(done, until))
        done = part.stop
        node = np.repeat(np.arange(part.start, part.stop), sizes[part])
        if not len(node):
            continue
        within = np.arange(len(node)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        suffix, period = order[low[node] + within], shared[places[node]]
        for partner, square in ((suffix + period, suffix), (suffix - period, suffix - period)):
            inside = (partner >= 0) & (partner < n)
            at = rank[np.where(inside, partner, 0)]
            found = inside & (at >= other_low[node]) & (at < other_high[node])
            begins.append(square[found])
            periods.append(period[found])
    return np.concatenate(begins), np.concatenate(periods)


def _run_begin(codes: np.ndarray, begin: int, period: int) -> int:
    """Where the run of a square begins: it is shifted to the left as long as words agree."""
    width = 64
    while begin:
        low = max(0, begin - width)
        differ = np.flatnonzero(codes[low:begin] != codes[low + period:begin + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        begin, width = low, width * 2
    return 0


def find_runs(codes: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Begin, length and smallest period of all runs of at least ``min_repeats`` periods (two or more), in order."""
    begins, periods = squares(codes)
    ends = begins + 2 * periods
    far = ends - min_repeats * periods
    # A run that is long enough has its period at this place too.
    enough = (far >= 0) & (codes[np.maximum(far, 0)] == codes[np.minimum(np.maximum(far, 0) + periods, len(codes) - 1)])
    ends, periods = ends[enough], periods[enough]
    known, runs = defaultdict(list), []
    by_period = np.argsort(periods, kind="stable")
    for end, period in zip(ends[by_period].tolist(), periods[by_period].tolist()):
        # Squares of a multiple of the period belong to the same run.
        if any(period % p == 0 and b <= end - 2 * period for b, p in known[end]):
            continue
        begin = _run_begin(codes, end - 2 * period, period)
        known[end].append((begin, period))
        if end - begin >= max(min_length, min_repeats * period):
            runs.append((begin, end - begin, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists begin, length and period, in words from 0, of all runs of at
    least ``min_length`` words and ``min_repeats`` periods.  ``collapsed`` holds the
    text's words, joined by single spaces, without those that stand in a run
    behind its first period.  Words are what ASCII white space separates.  Null
    and blank texts have no runs and an empty ``collapsed``.  Repeated rows each
    give a row; other columns are ignored.  A text is held by one task as a
    whole, in memory in proportion to its length.
    """

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, codes, ends, last = [], [], [], [], count()

        def results() -> pa.RecordBatch:
            all_codes = np.array(codes, np.int64)
            found, kept = [[] for _ in texts], np.ones(len(codes), bool)
            for begin, length, period in find_runs(all_codes, min_length, min_repeats):
                text = int(np.searchsorted(ends, begin, "right"))
                kept[begin + period:begin + length] = False
                found[text].append({"begin": begin - (ends[text] - len(texts[text])), "length": length, "period": period})
            collapsed, at = [], 0
            for words, runs in zip(texts, found):
                if runs:
                    words = [w for w, keep in zip(words, kept[at:at + len(words)].tolist()) if keep]
                collapsed.append(b" ".join(words))
                at = ends[len(collapsed) - 1]
            run_type = pa.list_(pa.struct([("begin", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, id_type), pa.array(found, run_type), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = (text.as_py() or b"").split()
                # Every text has codes of its own, so nothing is shared between texts.
                code = defaultdict(last.__next__)
                ids.append(doc_id)
                texts.append(words)
                codes.extend(map(code.__getitem__, words))
                ends.append(len(codes))
                if len(codes) >= BATCH_WORDS:
                    yield results()
                    ids, texts, codes, ends, last = [], [], [], [], count()
        if ids:
            yield results()

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        collapse, f"doc_id {id_type}, runs array<struct<begin: long, length: long, period: long>>, collapsed string")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, by document.

    Of equally long runs the first counts, then the one with the smaller period.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.begin AS begin, -r.period AS period)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.begin, ',', r.length, ',', r.period, '\n')), '')")
    found = collapsed.select("*", longest.alias("longest"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.begin")).alias("start"),
        length.alias("length"), period.alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

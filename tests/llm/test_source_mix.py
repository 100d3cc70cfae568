"""The mix against its targets and against a plain queue."""

import random

from pyspark.sql import functions as F

from plumage.llm import source_mix
from plumage.llm.source_mix import fair_targets, mix_plan, mix_sources


def test_targets_stop_at_three_times_the_source():
    assert fair_targets([100, 100, 100], [5, 2, 1]) == [187.5, 75, 37.5]
    assert fair_targets([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert fair_targets([10, 0, 500], [5, 2, 1]) == [30, 0, 480]
    assert fair_targets([], []) == []


def documents(spark):
    pick = random.Random(1)
    rows = [(i, "w " * pick.randint(1, 60), pick.choice(["a", "b", "b", "b", "c", None]), 1.5) for i in range(2000)]
    rows += [(2000, None, "a", 0.0), (2001, "", "b", 0.0), (2002, "one two", "b", 0.0), (2002, "one two", "b", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target double")


def test_sources_come_near_their_targets(spark):
    plan = mix_plan(documents(spark)).collect()
    total = sum(r["size"] for r in plan)
    sources = {r.source: (r.target, r.source_size) for r in plan}
    assert len(plan) == 2004 and abs(sum(t for t, _ in sources.values()) - total) < 1
    for source, (target, size) in sources.items():
        taken = sum(r.taken for r in plan if r.source == source)
        assert abs(taken - target) <= 200 and target <= 3 * size
    assert all(r.taken in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in plan)
    assert total - 200 <= sum(r.taken for r in plan) <= total
    again = mix_plan(documents(spark).repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))


def test_mixed_rows_keep_their_columns(spark):
    docs = documents(spark)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mix_plan(docs).collect())
    assert mix_sources(docs.limit(0)).collect() == []


def test_equals_a_plain_queue(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLICE_ROWS", 150)
    docs = documents(spark).filter("doc_id < 2002")
    plan = mix_plan(docs).withColumn("shuffle", F.xxhash64("doc_id", "source")).collect()
    names = sorted({r.source for r in plan}, key=lambda name: (name is None, name or ""))
    turns = []
    for number, name in enumerate(names):
        through = 0
        queue = sorted((r for r in plan if r.source == name), key=lambda r: (r.shuffle % 2**64 >> 1, r.shuffle))
        for copy in range(3):
            for r in queue:
                through += r["size"]
                if r["size"]:
                    turns.append((through / r.target, number, copy, r.shuffle, r.doc_id, r["size"]))
    taken, left = dict.fromkeys((r.doc_id for r in plan), 0), sum(r["size"] for r in plan)
    for *_, doc_id, size in sorted(turns):
        left -= size
        if left < 0:
            break
        taken[doc_id] += size
    assert {r.doc_id: r.taken for r in plan} == taken

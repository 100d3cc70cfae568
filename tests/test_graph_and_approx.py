"""Graph jobs against brute force; approximate reports within their stated bounds."""

import numpy as np
from pyspark.sql import functions as F

from plumage.operators import hashtags, latest, mentions
from plumage.sources.tables import timeline


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, 1, 1) for a, b in pairs],
                                 "author_id string, mentioned_userid string, mentions long, tweets long")


# Mention pairs made up for the test: a cycle, a tail, self-mentions and a reciprocal pair.
PAIRS = [("1", "2"), ("2", "3"), ("3", "1"), ("4", "1"), ("5", "5"), ("6", "7"), ("7", "6"), ("8", "2"),
         ("2", "9"), ("10", "10"), ("11", "12")]


def _brute_pagerank(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p}, key=int)
    idx = {n: i for i, n in enumerate(nodes)}
    links = {(a, b) for a, b in pairs if a != b}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in links:
        out[idx[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, (1 - d) / n) + d * r[out == 0].sum() / n
        for a, b in links:
            new[idx[b]] += d * r[idx[a]] / out[idx[a]]
        r = new
    return {k: r[i] for k, i in idx.items()}


def test_pagerank_matches_power_iteration(spark):
    got = {r["user_id"]: r["rank"] for r in mentions.pagerank(_edges(spark, PAIRS)).collect()}
    want = _brute_pagerank(PAIRS)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-4


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in PAIRS:
        parent[find(a)] = find(b)
    groups = {}
    for x in {x for p in PAIRS for x in p}:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g, key=int), len(g)) for g in groups.values() for x in g}
    got = {r["user_id"]: (r["component"], r["size"]) for r in mentions.connected_components(_edges(spark, PAIRS)).collect()}
    assert got == want


def test_reciprocal_pairs(spark):
    got = sorted(tuple(r) for r in mentions.reciprocal_mentions(_edges(spark, PAIRS)).collect())
    assert got == [("6", "7", 1, 1)]


def test_top_hashtags_within_bounds(spark, data_dir):
    tl = timeline(spark, data_dir)
    top = {r["tag"]: r["occurrences"] for r in hashtags.top_hashtags(tl, 20).collect()}
    uses = tl.select(F.explode(F.transform("entities.hashtags", lambda h: h["tag"])).alias("t"))
    from plumage.functions.text import fold_tag
    exact = {r["tag"]: r["n"] for r in uses.groupBy(fold_tag("t").alias("tag")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    assert len(top) == 20
    for tag, n in top.items():
        assert abs(n - exact[tag]) <= 0.005 * total
    cutoff = sorted(exact.values(), reverse=True)[19]
    assert all(tag in top for tag, n in exact.items() if n > cutoff + 0.01 * total)


def test_distinct_authors_within_bounds(spark, data_dir):
    tl = timeline(spark, data_dir)
    approx = {r["tag"]: r["authors"] for r in hashtags.approx_distinct_authors_per_tag(tl).collect()}
    from plumage.functions.text import fold_tag
    uses = tl.select("author_id", F.explode(F.transform("entities.hashtags", lambda h: h["tag"])).alias("t"))
    exact = {r["tag"]: r["n"] for r in uses.groupBy(fold_tag("t").alias("tag"))
             .agg(F.count_distinct("author_id").alias("n")).collect()}
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= (1 if n < 20 else 0.05 * n)


def test_lag_quantiles_within_rank_bound(spark, data_dir):
    tl = timeline(spark, data_dir)
    got = {r["lang"]: r for r in latest.ingest_lag_quantiles(tl).collect()}
    from plumage.functions.times import iso_instant, stamp_instant
    lags = tl.select("lang", ((F.unix_micros(stamp_instant("ingested_at_int")) - F.unix_micros(iso_instant("created_at")))
                              / 1e6).alias("lag")).filter("lag IS NOT NULL").collect()
    by_lang = {}
    for r in lags:
        by_lang.setdefault(r["lang"], []).append(r["lag"])
    for lang, values in by_lang.items():
        values.sort()
        row = got[lang]
        assert row["rows"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (lang, col)
            assert min(abs(rk - q * len(values)) for rk in ranks) <= max(0.01 * len(values), 1)


def test_components_on_long_chains_and_random_graphs(spark):
    import random

    rng = random.Random(3)
    chain = [(str(i), str(i + 1)) for i in range(1, 60)]
    noise = [(str(rng.randint(100, 160)), str(rng.randint(100, 160))) for _ in range(80)]
    pairs = chain + noise + [("999", "999")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[find(a)] = find(b)
    groups = {}
    for x in {x for p in pairs for x in p}:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g, key=int), len(g)) for g in groups.values() for x in g}
    got = {r["user_id"]: (r["component"], r["size"])
           for r in mentions.connected_components(_edges(spark, pairs)).collect()}
    assert got == want

"""SimHash groups against a comparison of all pairs."""

import random
import re

import xxhash

from plumage.llm.simhash_dedup import drop_near_duplicates, near_duplicates


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def rows():
    """Made-up texts: copies with a changed word, short, blank, null, long and non-ASCII ones."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["École", "ÉTÉ", "日本"]
    texts = []
    for _ in range(25):
        base = pick.choices(words, k=400)
        for _ in range(4):
            copy = list(base)
            copy[pick.randrange(400)] = pick.choice(words)
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "One", "one", "One two", "a b c", "A b c", "x " * 30_000, texts[0], texts[0]]
    return [(i, t, "extra") for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    data = rows()
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(
        spark.createDataFrame(data, "doc_id long, text string, fingerprint string")).collect()}
    prints = {i: fingerprint(t) for i, t, _ in data}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 10


def test_one_of_each_group_stays(spark):
    data = [(3, "same text here", 1), (2, "same text here", 2), (2, "same text here", 2), (5, "quite another one", 3),
            (None, "same text here", 4)]
    docs = spark.createDataFrame(data, "doc_id long, text string, node int")
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        spark.createDataFrame([data[1], data[3], data[4]], docs.schema).collect(), key=str)
    assert near_duplicates(docs.limit(0)).collect() == []

"""Repairs against a search through all edits, cheapest and alphabetically first."""

import hashlib
import heapq
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from plumage.llm.conversation_repair import AT_END, LAST, NOTHING, repair_conversations, repair_digests, settle


def repair_by_search(turns):
    """Cost and edits of the least (cost, edits) over all sequences, tried in that order."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        key = at, roles[-1:], roles == "s"
        if key in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add(key)
        for role in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if fault in (None, "truncated"):
                more = int(fault == "truncated")
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 2, edits + "R", at + 1, roles + role))


def repair_by_prices(turns):
    prices, steps = AT_END[0], []
    for initial, fault in reversed(turns):
        prices, choices = settle(initial, fault, prices)
        steps.append(choices)
    last, edits = NOTHING, ""
    for choices in [*reversed(steps), AT_END[1]]:
        edits, last = edits + choices[last][:-1], int(choices[last][-1])
    return prices[NOTHING], edits


TURNS = st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from([None, None, "blank", "duplicate", "truncated"])), max_size=9)


@settings(max_examples=1500, deadline=None)
@given(TURNS)
def test_prices_lead_to_the_cheapest_edits(turns):
    assert repair_by_prices(turns) == repair_by_search(turns)


def test_few_cases_are_priced():
    """Prices in front of a turn depend on few things, so long conversations need no more work per turn."""
    settle.cache_clear()
    prices = AT_END[0]
    for i in range(20_000):
        prices, _ = settle("suat"[i * i % 7 % 4], [None, "blank", "truncated"][i % 11 % 3], prices)
        prices = tuple(p - min(prices) for p in prices)
    assert settle.cache_info().misses < 300 and len(prices) == len(LAST)


def test_repaired_conversations(spark):
    # Made-up turns with a fault each: repeated, blank, cut off, of the wrong role, without number.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 2, "user", "How are you"),
            (1, 5, "assistant", "Fine. \n"), (2, 0, "assistant", " \t"), (2, None, None, None), (3, 3, "user", "Why?"),
            (None, 1, "user", "Who?"), (None, 2, "assistant", "I."), (4, 0, "tool", "x" * 1_000_000 + ".")]
    table = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, edit string")
    repaired = repair_conversations(table).persist()
    got = {r.conv_id: r for r in repair_digests(repaired).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    sha = {k: hashlib.sha256(v.encode()).hexdigest() for k, v in {
        1: "system:Be kind.\nuser:Hello!\nassistant:How are you\nuser:\nassistant:Fine. \n", 2: "", 3: "user:Why?\nassistant:"}.items()}
    assert got[2][1:] == (0, 2, 0, 0, 1, 6, "DD", sha[2])
    assert got[3][1:] == (0, 0, 0, 0, 0, 2, "KI", sha[3])
    assert got[None].audit == "KK" and got[4].audit == "D"
    turns = [("s", None), ("u", None), ("u", "duplicate"), ("u", "truncated"), ("a", None)]
    cost, edits = repair_by_search(turns)
    assert got[1][1:8] == (2, 0, 1, 1, 2, cost, edits)
    for conv_id, one in got.items():
        parts = sorted((r.place, r.edit, r.role, r.text) for r in repaired.collect() if r.conv_id == conv_id)
        assert [p for p, *_ in parts] == list(range(len(parts)))
        text = "\n".join(f"{role}:{text}" for _, edit, role, text in parts if edit != "D")
        assert one.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    repaired.unpersist()
    assert repair_digests(repair_conversations(table.limit(0))).collect() == []

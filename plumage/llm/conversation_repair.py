"""Damaged conversations, repaired with the cheapest edits.

A repaired conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns are kept, given another role or deleted, and empty ones
are inserted.  Every way to repair a conversation is a path through a lattice:
a node is a place between two turns and the role last written, and an arc is an
edit with its cost.

Prices come from the auction algorithm for shortest paths.  A path starts at a
node and is extended along the arc that is cheapest together with the price at
its end.  If even that costs more than the node's own price, the price is raised
to it and the path contracted.  Paths start from the last place backwards and
end where they meet a node whose price is final.  Then every price is the exact
cost of the rest, and the arcs whose cost equals the difference of their two
prices lead along all cheapest repairs.  Of these the one comes out whose edits,
written as letters, stand first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
# What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = LAST = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (NOTHING, ASSISTANT)
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"


def next_role(last: int) -> int:
    """What has to follow, apart from a system turn at the very beginning."""
    return ASSISTANT if last == USER else USER


def edits(last: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """The edits of one turn: letter, cost and what is written last after it."""
    yield DELETE, COSTS[DELETE], last
    if fault in (BLANK, DUPLICATE):
        return
    more = TRUNCATED_COST if fault == TRUNCATED else 0
    follows = next_role(last)
    if initial == "s" and last == NOTHING:
        yield KEEP, COSTS[KEEP] + more, SYSTEM
    elif initial == ROLE_NAMES[follows][0]:
        yield KEEP, COSTS[KEEP] + more, follows
    yield REROLE, COSTS[REROLE] + more, follows


@cache
def settle(initial: str | None, fault: str | None, behind: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Final prices in front of a turn, and the edits to take there, for everything that can be written last.

    ``behind`` has the final prices behind the turn.  The edits are letters, any
    insertions first, followed by the number of what they leave written last.
    Without ``initial`` it is the end of the conversation, where 0 stands behind.
    """
    arcs = {}
    for last in LAST:
        if initial is not None:
            ahead = [(letter, cost + behind[after], after, True) for letter, cost, after in edits(last, initial, fault)]
        else:
            ahead = [("", 0, last, True)] if last in COMPLETE else []
        arcs[last] = [*ahead, (INSERT, COSTS[INSERT], next_role(last), False)]

    # Prices may start at any value that no arc undercuts.
    prices, final = [min(behind)] * len(LAST), set()

    def length(arc: tuple) -> int:
        return arc[1] if arc[3] else arc[1] + prices[arc[2]]

    for origin in LAST:
        path = [origin]
        while path[-1] not in final:
            best = min(arcs[path[-1]], key=length)
            if prices[path[-1]] < length(best):
                prices[path[-1]] = length(best)
                if len(path) > 1:
                    path.pop()
            elif best[3]:
                break
            else:
                path.append(best[2])
        final.update(path)

    def cheapest_edits(last: int) -> str:
        letters = ""
        while True:
            letter, _, last, leaves = min(arc for arc in arcs[last] if length(arc) == prices[last])
            letters += letter
            if leaves:
                return letters + str(last)

    return tuple(prices), tuple(map(cheapest_edits, LAST))


AT_END = settle(None, None, (0,) * len(LAST))


def _priced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last turn to the first: the edits to take at each, for everything that can be written last."""
    conversation, prices = object(), None
    for batch in batches:
        found = []
        for conv_id, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault"))):
            if conv_id != conversation:
                conversation, prices = conv_id, AT_END[0]
            prices, choices = settle(role[:1], fault, prices)
            # Only differences matter; small numbers meet again and again.
            least = min(prices)
            prices = tuple(p - least for p in prices)
            found.append(",".join(choices))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, "choices"])


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first turn to the last: the edits taken, inserted turns included."""
    names = ["conv_id", "place", "edit", "role", "text", "turn", "old_role", "fault"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    conversation, last, place = None, None, 0

    def insertions(letters: str) -> Iterator[tuple]:
        nonlocal last, place
        for _ in letters:
            last = next_role(last)
            yield conversation, place, INSERT, ROLE_NAMES[last], "", None, None, None
            place += 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        rows = []
        for conv_id, turn, role, text, fault, choices in zip(
                *(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "choices"))):
            if last is None or conv_id != conversation:
                if last is not None:
                    rows.extend(insertions(AT_END[1][last][:-1]))
                conversation, last, place = conv_id, NOTHING, 0
            *inserted, letter, after = choices.split(",")[last]
            rows.extend(insertions("".join(inserted)))
            last = int(after)
            new_role = {KEEP: role, DELETE: None}.get(letter, ROLE_NAMES.get(last))
            rows.append((conv_id, place, letter, new_role, text, turn, role, fault))
            place += 1
        if rows:
            yield batch_of(rows)
    if last is not None and (rows := list(insertions(AT_END[1][last][:-1]))):
        yield batch_of(rows)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with the edit that repairs its conversation, and the turns inserted.

    Returns ``conv_id``, ``place`` (order of the edits, from 0), ``edit`` (K keep, R
    another role, D delete, I insert), ``role`` after the edit (null if deleted),
    ``text``, and of stored turns ``turn``, ``old_role`` and ``fault``: ``blank``,
    ``duplicate`` (role and text stand earlier), ``truncated`` (the last character
    is no ``.``, ``!`` or ``?``) or null.  Blank and repeated turns are always deleted.

    Turns stand in order of ``turn``, nulls first, then role and text.  Null roles
    and texts count as one space, so repeated rows are duplicates.  Rows without
    ``conv_id`` form one conversation; other columns are ignored.  A conversation
    passes through one task in order, but is never held there as a whole.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(trimmed == "", BLANK).when(seen, DUPLICATE).when(~F.right(trimmed, F.lit(1)).isin(*".!?"), TRUNCATED)
    rows = rows.repartition("conv_id").withColumn("fault", fault)
    # Of equal rows the first to stand is the one that is no duplicate.
    order = ["conv_id", "turn", "role", "text", F.col("fault") == DUPLICATE]
    backwards = rows.sortWithinPartitions("conv_id", *[F.desc_nulls_last(c) for c in order[1:4]],
                                          F.coalesce(order[4], F.lit(False)).desc())
    kinds = "conv_id long, turn long, role string, text string, fault string"
    priced = backwards.mapInArrow(_priced, f"{kinds}, choices string")
    # The rows of a conversation are still in one task, so sorting them again moves nothing.
    return priced.sortWithinPartitions(*order[:4], F.coalesce(order[4], F.lit(False))).mapInArrow(
        _repaired, "conv_id long, place long, edit string, role string, text string, turn long, old_role string, fault string")


def repair_digests(repaired: DataFrame) -> DataFrame:
    """Faults, costs, edits and a checksum of the repaired text, by conversation.

    ``gaps`` counts turn numbers missing between the least and the greatest,
    ``illegal`` neighbouring stored turns whose roles may not follow each other.
    """
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, done = None, []

        def close() -> None:
            if one:
                first, latest, distinct = one.pop("turns")
                one.pop("initial")
                gaps = latest - first + 1 - distinct if distinct else 0
                done.append(one | {"gaps": gaps, "audit": "".join(one["audit"]), "repaired_sha256": one["repaired_sha256"].hexdigest()})

        def results() -> pa.RecordBatch:
            types = [pa.int64()] * 7 + [pa.string()] * 2
            return pa.RecordBatch.from_pylist(done, pa.schema(list(zip(names, types))))

        for batch in batches:
            for row in batch.to_pylist():
                if one is None or row["conv_id"] != one["conv_id"]:
                    close()
                    one = {"conv_id": row["conv_id"], BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, "illegal": 0, "cost": 0, "audit": [],
                           "repaired_sha256": hashlib.sha256(), "turns": (None, None, 0), "initial": None}
                    between = ""
                edit, fault, turn = row["edit"], row["fault"], row["turn"]
                one["audit"].append(edit)
                one["cost"] += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
                if fault:
                    one[fault] += 1
                if edit != INSERT:
                    initial = row["old_role"][:1]
                    if one["initial"] is not None and one["initial"] + initial not in ("su", "ua", "au"):
                        one["illegal"] += 1
                    one["initial"] = initial
                if turn is not None:
                    first, latest, distinct = one["turns"]
                    one["turns"] = (turn if first is None else first, turn, distinct + (turn != latest))
                if edit != DELETE:
                    one["repaired_sha256"].update(f"{between}{row['role']}:{row['text']}".encode())
                    between = "\n"
            yield results()
            done.clear()
        close()
        yield results()

    schema = ", ".join(f"{n} {'long' if i < 7 else 'string'}" for i, n in enumerate(names))
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, schema)

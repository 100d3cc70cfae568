"""Conversations as training text that a parser can take apart again.

A turn is written as ``### role: text``, a line break and ``</turn>``.  Every
turn is read back by the parser at once.  If what comes back differs, because
the text holds such signs itself, each of them gets a backslash in front, and
the turn is read again.  Texts without such signs stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.files import new_folder

HEADER = re.compile(r"### ([\w.~%-]*): ", re.ASCII)
# Signs that begin or end a turn, with the backslashes in front of them.
SIGN = re.compile(r"(\\*)(### (?=[\w.~%-]*: )|</turn>)", re.ASCII)
END = "\n</turn>\n"
LEARNED_ROLE = "assistant"
PART_CHARS = 1_000_000


def unescape(text: str) -> str:
    return SIGN.sub(lambda m: m[0].removeprefix("\\"), text)


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text.  A sign without a backslash ends the turn it stands in."""
    turns, at = [], 0
    while at < len(text):
        header = HEADER.match(text, at)
        if not header:
            raise ValueError(f"no turn begins at {at}")
        end = next((m for m in SIGN.finditer(text, header.end()) if not m[1]), None)
        if not end or text[end.start() - 1: end.start() - 1 + len(END)] != END or end.start() <= header.end():
            raise ValueError(f"the turn that begins at {at} has no end")
        turns.append((unquote(header[1]), unescape(text[header.end(): end.start() - 1])))
        at = end.start() - 1 + len(END)
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text begins and ends in it."""
    head, body = f"### {quote(role, safe='')}: ", text
    while True:
        written = head + body + END
        try:
            if parse(written) == [(role, text)]:
                return written, len(head), len(head) + len(body)
        except ValueError:
            pass
        if body != text:
            raise ValueError("a turn can't be read back")
        body = SIGN.sub(r"\\\g<0>", text)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as text, in parts of about a million characters.

    Returns ``conv_id``, ``part`` (from 0), ``text`` and ``learned``: begin and end
    in ``text`` of what the assistant says, which training counts in its loss.
    Turns stand in order of ``turn``, then role and text.  Null roles and texts
    count as empty; repeated rows are turns of their own; rows without
    ``conv_id`` form one conversation.  A conversation passes through one task
    in order but is never held there as a whole.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("learned", pa.list_(
            pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
        now, part, texts, size, learned, ready = None, 0, [], 0, [], []
        for batch in batches:
            for row in batch.to_pylist():
                if texts and (row["conv_id"] != now or size >= PART_CHARS):
                    ready.append({"conv_id": now, "part": part, "text": "".join(texts), "learned": learned})
                    part, texts, size, learned = part + 1, [], 0, []
                if row["conv_id"] != now:
                    now, part = row["conv_id"], 0
                written, begin, end = format_turn(row["role"], row["text"])
                if row["role"] == LEARNED_ROLE:
                    learned.append({"begin": size + begin, "end": size + end})
                texts.append(written)
                size += len(written)
            yield pa.RecordBatch.from_pylist(ready, schema)
            ready = []
        if texts:
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": now, "part": part, "text": "".join(texts), "learned": learned}], schema)

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select(
        "conv_id", "role", "text").mapInArrow(
        write, "conv_id long, part int, text string, learned array<struct<begin: int, end: int>>")


def conversation_digests(parts: DataFrame) -> DataFrame:
    """Figures of each conversation, read from its formatted parts.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_chars`` and ``loss_sha256`` cover what the assistant says.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        done, one, turns, loss = [], None, None, None

        def close() -> None:
            if one:
                done.append(one | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()})

        for batch in batches:
            for row in batch.to_pylist():
                if one is None or row["conv_id"] != one["conv_id"]:
                    close()
                    one = {"conv_id": row["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text in parse(row["text"]):
                    turns.update(f"{role}\n{text}\n".encode())
                    one["n_turns"] += 1
                for span in row["learned"]:
                    said = unescape(row["text"][span["begin"]:span["end"]])
                    loss.update(said.encode())
                    one["loss_chars"] += len(said)
                one["formatted_chars"] += len(row["text"])
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
        close()
        yield pa.RecordBatch.from_pylist(done, schema)

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Write the formatted conversations to a new shared folder and give each one's figures as read back."""
    spark = conversations.sparkSession
    folder = new_folder(spark, "conversations") + "/parts"
    format_conversations(conversations).write.parquet(folder)
    return conversation_digests(spark.read.parquet(folder))

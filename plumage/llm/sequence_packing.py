"""Documents packed into token sequences of one length, for training without padding.

Pieces are placed one by one, longest first, by the sum-of-squares rule.  Of
all gaps that open sequences have left, the rule looks at how many sequences
have that gap, and puts the piece where the sum of the squares of these counts
becomes smallest.  So the sequences keep gaps of many different sizes, and later
pieces find one that they fill.  A new sequence begins only where no open one
has room.

Pieces are dealt at random into groups of about the same number, however large
the corpus is, and every group is packed by itself.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.files import new_folder
from plumage.llm.token_files import TOKENIZER_FILE, WordIds
from plumage.llm.workers import kept
from plumage.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0
# Enough pieces for a tight packing, few enough for many tasks.
GROUP_PIECES = 20_000
BATCH_PIECES = 1_000


class Packer:
    """Places pieces into sequences of ``length`` tokens, each as soon as it comes."""

    def __init__(self, length: int):
        self.length, self.sequences = length, 0
        self.counts = np.zeros(length + 1, np.int64)  # open sequences by gap; full ones don't count
        self.open: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``size`` tokens, and where in it the piece begins."""
        before = self.counts[size:]
        # How the sum of squares changes if the piece goes to a sequence with this gap.
        change = 2 * (self.counts[:len(before)] - before) + 2
        change[0] -= 1
        change[before == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(change))
        if before[best]:
            gap = size + best
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.length, self.sequences
            self.sequences += 1
        if gap > size:
            self.open[gap - size].append(sequence)
            self.counts[gap - size] += 1
        return sequence, self.length - gap


def token_pieces(documents: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """The token ids of every text with ``end_id`` behind them, cut where they are longer than ``length``.

    ``ids`` holds them in as many bytes each as the vocabulary needs.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(("word ids", tokenizer_path), lambda: WordIds(tokenizer_path))
        end = np.array([end_id], f"<u{words.width}").tobytes()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int32(), pa.int64(), pa.int32(), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])

        rows = []
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                for piece, at in enumerate(range(0, len(ids), length * words.width)):
                    part = ids[at:at + length * words.width]
                    rows.append((doc_id, piece, piece * length, len(part) // words.width, part))
                    if len(rows) == BATCH_PIECES:
                        yield batch_of(rows)
                        rows = []
        if rows:
            yield batch_of(rows)

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length int, ids binary")


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Every document's tokens, with their place in a sequence of at most ``length`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids`` (4 bytes each, lowest first), ``sequence_id`` and
    ``offset``.  Only documents longer than a sequence are cut.  Null texts count
    as empty and give ``end_id`` alone.  Repeated rows are packed as often as they
    occur; other columns are ignored; an empty table gives no row.  The
    tokenizer is by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, packer = None, None
        for batch in batches:
            places = []
            for g, size in zip(batch.column("group").to_pylist(), batch.column("length").to_pylist()):
                if g != group:
                    group, packer = g, Packer(length)
                sequence, offset = packer.place(size)
                places.append((g << 32 | sequence, offset))
            ids = [np.frombuffer(ids.as_buffer(), f"<u{ids.as_buffer().size // size}").astype("<u4").tobytes()
                   for ids, size in zip(batch.column("ids"), batch.column("length").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("piece"), batch.column("start"), batch.column("length").cast(pa.int64()),
                 pa.array(ids, pa.binary()), *[pa.array(x, pa.int64()) for x in (zip(*places) if places else ([], []))]],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark, folder = documents.sparkSession, new_folder(documents.sparkSession, "pieces") + "/ids"
    token_pieces(documents, path, length, end_id).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = -(-pieces.count() // group_pieces) or 1
    # The place in the files is the same however often a task runs.
    group = F.pmod(F.xxhash64("_metadata.file_name", "_metadata.row_index"), F.lit(groups)).cast("int").alias("group")
    dealt = pieces.select("*", group).repartitionById(groups, "group").sortWithinPartitions("group", F.desc("length"), "doc_id", "piece")
    id_type = pieces.schema["doc_id"].dataType.simpleString()
    return dealt.mapInArrow(
        place, f"doc_id {id_type}, piece int, start long, length long, ids binary, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id``, ``ids`` and ``ends`` of every sequence; its documents end at ``ends``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts")
    return pieces.groupBy("sequence_id").agg(parts).select(
        "sequence_id", F.expr("aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))").alias("ids"),
        F.expr("transform(parts, part -> part.offset + part.length)").alias("ends"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every stored document lie in the packed sequences, and checksums of their ids."""
    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

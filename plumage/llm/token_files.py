"""Token ids of a corpus in binary files, in order of document.

A file holds the ids of its documents one after another, as 2-byte numbers
where the vocabulary allows it, then the documents' ends and their ids in
Elias-Fano code, and last the lengths of these parts.  A reader finds any
document from the end of the file and reads its ids alone.

Files are written under names of their own.  The list of files names those of
successful tasks only, so tasks can be repeated at any time.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.elias_fano import EliasFano, encode
from plumage.llm.files import file_system, new_folder
from plumage.llm.workers import kept
from plumage.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHE_WORDS = 400_000
LONGEST_CACHED = 40
# The tokenizer's own pattern for its pre-tokens.
PIECE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
READ_DOCUMENTS = 2048
MAGIC = b"TOKENS01"
# Width of an id in bytes, documents without doc_id, smallest doc_id, lengths of the two coded parts.
TRAILER = "<BQqQQ8s"
MANIFEST = "shard int, path string, documents long, ids long"


class Recent(dict):
    """A cache of about ``limit`` entries: when it is full, those not used since it was last full go."""

    def __init__(self, find: Callable[[str], bytes], limit: int):
        super().__init__()
        self.find, self.limit, self.older = find, limit, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.find(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class WordIds:
    """Token ids of texts, as bytes, from those of their words.

    The tokenizer drops white space and never joins what it separates, so a
    text's ids are those of its words in order.  Words of Latin-1 letters and
    signs, whose lower case and composed form are the same everywhere, are cut
    as the tokenizer cuts them, and only pieces not met lately go through its
    merges; all others go through the whole tokenizer.
    """

    def __init__(self, tokenizer_path: str):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.code = "H" if self.tokenizer.get_vocab_size() <= 2**16 else "I"
        self.width = array(self.code).itemsize
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge, self.cut = self.tokenizer.model.tokenize, regex.compile(PIECE).findall
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.letters = {b: 256 + i for i, b in enumerate(others)}  # how the vocabulary writes bytes that don't print
        self.plain, self.signs = Recent(self._plain, CACHE_WORDS), Recent(self._piece, CACHE_WORDS)
        self.other = Recent(self._other, CACHE_WORDS)

    def _plain(self, word: str) -> bytes:
        """Ids of a word in lower-case Latin-1."""
        if word.isalpha():
            return self._piece(word)
        if word.isprintable():
            return b"".join([(self.plain if piece.isalpha() else self.signs)[piece] for piece in self.cut(word)])
        return self._whole(word)

    def _piece(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [token.id for token in self.merge(written)]).tobytes()

    def _other(self, word: str) -> bytes:
        return self.plain[word.lower()] if self._is_plain(word) else self._whole(word)

    def _whole(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _is_plain(self, text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return False
        lower = text.lower()
        return not any(token in lower for token in self.special)

    def encode(self, text: str) -> bytes:
        if self._is_plain(text):
            text, ids = text.lower(), self.plain
        else:
            ids = self.other
        return b"".join(map(ids.__getitem__, text.replace("\n", " ").split(" ")))


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    Null texts count as empty and hold the end id alone.  Rows without
    ``doc_id`` come first; rows that share one stand in order of their text.
    Returns the list of files: ``shard`` (their order), ``path``, ``documents``,
    ``ids``.  An empty table gives no file.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept(("word ids", tokenizer_path), lambda: WordIds(tokenizer_path))
        end = np.array([end_id], f"<u{words.width}").tobytes()
        shard, out, sizes, names, nameless = TaskContext.get().partitionId(), None, [], [], 0
        for batch in batches:
            if out is None and batch.num_rows:
                path = f"{folder}/{shard:06d}-{uuid.uuid4().hex}.tokens"
                system, inner = file_system(path)
                out = system.open_output_stream(inner)
                out.write(MAGIC)
            nameless += batch.column("doc_id").null_count
            names.append(batch.column("doc_id").drop_null().to_numpy())
            for text in batch.column("text"):
                ids = words.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                out.write(ids)
                sizes.append(len(ids) // words.width)
        if out is None:
            return
        ends, named = encode(np.cumsum(sizes)), np.concatenate(names)
        first = int(named[0]) if len(named) else 0
        # Differences of 64-bit numbers may pass 2^63; unsigned arithmetic keeps them.
        coded = encode(named.astype(np.int64).view(np.uint64) - np.array(first, np.int64).view(np.uint64))
        out.write(ends + coded + struct.pack(TRAILER, words.width, nameless, first, len(ends), len(coded), MAGIC))
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard, "path": path, "documents": len(sizes), "ids": sum(sizes)}],
            pa.schema([("shard", pa.int32()), ("path", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())]))

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    spark = documents.sparkSession
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/files")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/files")


def _documents(path: str) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """The doc_ids, ends and ids of a file's documents, a few thousand at a time."""
    system, inner = file_system(path)
    with system.open_input_file(inner) as file:
        size = file.size()
        tail = struct.calcsize(TRAILER)
        width, nameless, first, ends_size, names_size, magic = struct.unpack(
            TRAILER, file.read_at(tail, size - tail))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        start = size - tail - names_size - ends_size
        ends = EliasFano(file.read_at(ends_size, start))
        names = EliasFano(file.read_at(names_size, start + ends_size))
        begin = 0
        for at in range(0, len(ends), READ_DOCUMENTS):
            until = ends.select(at, at + READ_DOCUMENTS).astype(np.int64)
            ids = np.frombuffer(file.read_at((int(until[-1]) - begin) * width, len(MAGIC) + begin * width),
                                f"<u{width}")
            known = names.select(max(0, at - nameless), max(0, at + len(until) - nameless))
            named = (known + np.array(first, np.int64).view(np.uint64)).view(np.int64).tolist()
            yield [None] * (len(until) - len(named)) + named, until, np.split(ids, until[:-1] - begin)
            begin = int(until[-1])


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document in the listed files.

    ``start`` is the number of ids of all documents before it.  ``ids_crc32`` is
    the CRC-32 of the document's ids as 4-byte numbers, lowest byte first.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for names, ends, ids in _documents(file["path"]):
                    sizes = np.array(list(map(len, ids)), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names, pa.int64()), pa.array(ends - sizes + file["before"]), pa.array(sizes),
                         pa.array([zlib.crc32(x.astype("<u4")) for x in ids], pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One short row a file, each of which holds a whole partition of documents.
    listed, before = [], 0
    for f in sorted(files.collect(), key=lambda f: f.shard):
        listed.append((f.path, before))
        before += f.ids
    spark = files.sparkSession
    spread = spark.createDataFrame(listed, "path string, before long").repartition(max(1, len(listed)))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Write all texts as token files in a new shared folder and read them back.

    ``tokenizer_path`` is by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_token_files(write_token_files(documents, new_folder(documents.sparkSession, "tokens"), path))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every stored document's token ids."""
    return tokenized(read_table(spark, data_dir, "documents"))

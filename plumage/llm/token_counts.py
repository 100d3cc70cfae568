"""Token counts of whole texts by a two-tier table of pre-token lengths.

The tokenizer's pieces never span a space that follows other text, nor a line
break, so a text's count is the sum over its pre-tokens: the runs between line
breaks, cut before each run of spaces.  Lengths of frequent pre-tokens come
from a table broadcast to every task, made from a small sample of the texts; the
others are encoded once per task and kept in a bounded cache.  Pre-tokens are
never shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MAX_TOKENS = 4096
TABLE_ENTRIES = 32_768
# The sample: beginnings of so many texts.  It decides what is looked up quickly, not what is counted.
SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 10_000
CACHE_ENTRIES = 200_000
SPACE = "▁"  # the tokenizer's own sign for a space
# A line break, or spaces and what follows them up to the next space or line break.
PRE_TOKEN = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
LONGEST_CACHED = 64


def pre_tokens(text: str) -> list[str]:
    """The pieces of a text that are tokenized independently, spaces as the tokenizer writes them."""
    return PRE_TOKEN.findall(SPACE + text.replace(" ", SPACE)) if text else []


class PieceLengths(dict):
    """Number of tokens by pre-token: the frequent ones, and those met lately.

    When the cache is full it starts again from the frequent ones.
    """

    def __init__(self, model_path: str, frequent: dict[str, int], limit: int = CACHE_ENTRIES):
        import sentencepiece

        super().__init__(frequent)
        self.frequent, self.limit = frequent, limit + len(frequent)
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
        # A line break in front keeps the tokenizer from adding its own leading space to the pre-token.
        self.lead = len(self.processor.encode("\n"))

    def __missing__(self, piece: str) -> int:
        length = len(self.processor.encode("\n" + piece)) - self.lead
        if len(self) >= self.limit:
            self.clear()
            self.update(self.frequent)
        if len(piece) <= LONGEST_CACHED:
            self[piece] = length
        return length

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, pre_tokens(text)))


def frequent_pre_tokens(texts: DataFrame, entries: int = TABLE_ENTRIES) -> list[str]:
    """The most frequent pre-tokens of a bounded sample of the texts, at most ``entries``.

    Which are found affects speed only.
    """
    seen: Counter[str] = Counter()
    for row in texts.select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).limit(SAMPLE_TEXTS).collect():
        seen.update(pre_tokens(row.text or ""))
    return [piece for piece, _ in seen.most_common() if len(piece) <= LONGEST_CACHED][:entries]


def token_counts(documents: DataFrame, model_path: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    Counts are those of the SentencePiece model at ``model_path`` (by default
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``) for whole texts, without begin
    and end tokens.  Null texts count as empty: 0 bytes and 0 tokens.  Repeated
    rows each get a row; further columns are ignored.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    lengths = PieceLengths(path, {})
    table = documents.sparkSession.sparkContext.broadcast(
        {piece: lengths[piece] for piece in frequent_pre_tokens(documents)})

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = PieceLengths(path, table.value)
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            counts = [known.count(text.decode("utf-8", "replace")) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    counted = documents.select("doc_id", F.col("text").cast("binary"))
    id_type = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(per_batch, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every stored document."""
    return token_counts(read_table(spark, data_dir, "documents"))

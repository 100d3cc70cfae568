"""Quality rules: repetition and length, then a likelihood ratio of hashed n-grams.

Two multinomial models over hashed runs of four bytes are counted, one from
texts people marked as good and one from the whole corpus.  A text's score is
the mean, over all its runs, of the log ratio of the two.  Junk is made of runs
that the corpus has far more often than good text.  A text stays if its score
reaches a fixed threshold; nothing is drawn at random.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.sources.tables import read_table

GRAM = 4
BUCKET_BITS = 15
TARGET_DOCUMENTS = 20_000
THRESHOLD = -0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The hashed buckets of all runs of four bytes, in four parts."""
    for start in range(min(GRAM, len(text) - GRAM + 1)):
        grams = np.frombuffer(text, "<u4", (len(text) - start) // GRAM, start)
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in the text, all occurrences counted."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    uses = Counter(windows)
    often = np.fromiter((uses[w] > 1 for w in windows), bool, len(windows))
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(windows)] |= often
    return int(inside.sum())


def text_figures(text: bytes) -> tuple[int, ...]:
    """Number of words, their code points, symbols, repeated lines and words in repeated windows."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    points = int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))  # bytes that don't continue a character
    blank = len(text) - len(text.translate(None, WHITE_SPACE))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(words), points - blank, symbols, len(lines) - len(set(lines)), repeated_words(words)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts.  Each task sends one row a bucket at most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for buckets in gram_buckets(text or b""):
                    # A long text is counted whole; a short one only where it has runs.
                    if len(buckets) > len(total) // 8:
                        total += np.bincount(buckets, minlength=len(total))
                    else:
                        np.add.at(total, buckets, 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "uses"])

    counts = np.zeros(2**BUCKET_BITS)
    found = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket int, uses long")
    for row in found.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        counts[row.bucket] = row.uses
    return counts


def log_ratios(documents: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log of the chance of each bucket in ``trusted`` texts over that in all ``documents``, with add-one smoothing."""
    target, corpus = (np.log1p(c) - np.log(c.sum() + len(c)) for c in map(gram_counts, (trusted, documents)))
    return (target - corpus).astype(np.float32)


def trusted_texts(documents: DataFrame, labels: DataFrame, limit: int = TARGET_DOCUMENTS) -> DataFrame:
    """Texts labelled as good, at most ``limit`` of them, chosen by a hash of their ids."""
    good = labels.filter("quality = 1").select("doc_id").distinct()
    return documents.join(F.broadcast(good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)), "doc_id", "left_semi")


def quality_rules(documents: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The figures, ``ratio`` and verdict of every row.

    ``base_failed`` marks texts of fewer than 50 words and those of which more
    than half lie in repeated three-word windows.  ``ratio`` is the mean log
    ratio of the text's runs (0 for texts without any), and ``kept`` is true
    from ``threshold`` on unless ``base_failed``.  Null texts count as empty.
    Repeated rows each get a row; further columns are ignored.
    """
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, trusted))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ratios.value
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").to_pylist()]
            figures = np.array([text_figures(text) for text in texts], np.int64).reshape(-1, len(FIELDS))
            sums = [sum(float(table[buckets].sum(dtype=np.float64)) for buckets in gram_buckets(text)) for text in texts]
            means = [s / max(1, len(text) - GRAM + 1) for s, text in zip(sums, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, figures.T.copy()), pa.array(means, pa.float64())],
                ["doc_id", *FIELDS, "ratio"])

    texts = documents.select("doc_id", F.col("text").cast("binary"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    judged = texts.mapInArrow(judge, f"doc_id {kind}, {', '.join(f'{f} long' for f in FIELDS)}, ratio double")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.select("doc_id", *FIELDS, failed.alias("base_failed"),
                         (~failed & (F.col("ratio") >= threshold)).alias("kept"), "ratio")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of every stored document, with the texts labelled good as the trusted target."""
    documents = read_table(spark, data_dir, "documents")
    return quality_rules(documents, trusted_texts(documents, read_table(spark, data_dir, "labels")))

"""Near-duplicate documents by SimHash, compared exactly in tiles.

A fingerprint has 64 bits, each the majority vote of the XXH64 hashes of the
text's word shingles.  Distinct fingerprints are cut into tiles by the bit
counts of their four 16-bit words.  Two fingerprints within the radius have
bit counts that differ by no more than the radius in total, so only tiles that
close are compared: every pair inside such a tile pair, by exclusive-or and
bit count in numpy.  No link is lost, and tiles have a fixed size, so a crowded
bit count is split over tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.components import component_roots
from plumage.runtime import ensure_checkpoint_dir
from plumage.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
TILE_FINGERPRINTS = 4096
WORDS, WORD_BITS = 4, 16
# Set bits of every byte value, lowest bit first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(float)
BYTE_ROWS = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer; 0 without words.

    Words are split at ASCII white space and A-Z is lower-cased.  A text shorter
    than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    width = min(shingle_words, len(words))
    starts = (ends - lengths)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[width - 1:].tolist())), "<u8", len(starts))
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_ROWS).ravel(), minlength=2048)
    votes = (per_byte.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(text or b"", shingle_words) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        per_batch, "doc_id long, fingerprint long")


def _cell(fingerprint: str):
    """The bit counts of the four words, each in five bits of one number, with room for the radius."""
    counts = (F.bit_count(F.shiftrightunsigned(fingerprint, WORD_BITS * i).bitwiseAND(2**WORD_BITS - 1))
              for i in range(WORDS))
    return sum(((c + RADIUS).cast("long") * 32**i for i, c in enumerate(counts)), F.lit(0).cast("long"))


def _near_cells(radius: int) -> list[int]:
    """Steps from a cell to those within the radius, one of each opposite pair."""
    steps = (s for s in itertools.product(range(-radius, radius + 1), repeat=WORDS) if sum(map(abs, s)) <= radius)
    codes = (sum(d * 32**i for i, d in enumerate(s)) for s in steps)
    return sorted(c for c in codes if c >= 0)


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Enough of the links (a, b) to connect what all of them connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    return kept


def links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(u, v)`` between ``nodes(node, fingerprint)`` at most ``radius`` bits apart.

    Fingerprints must be distinct.  Of the links inside a pair of tiles only a
    spanning forest is returned, which connects the same nodes.
    """
    if not 0 <= radius <= RADIUS:
        raise ValueError(f"the radius must be from 0 to {RADIUS}")

    celled = nodes.withColumn("cell", _cell("fingerprint"))
    # At most 17^4 cells exist, so their sizes can be broadcast whatever the input.
    sizes = celled.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_FINGERPRINTS).alias("tiles"))
    tiles = celled.join(F.broadcast(sizes), "cell").groupBy(
        "cell", F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")).agg(
        F.collect_list("fingerprint").alias("prints"), F.collect_list("node").alias("nodes"))
    left = tiles.select(
        F.col("cell").alias("own"), F.col("tile").alias("tile_a"), F.col("prints").alias("prints_a"),
        F.col("nodes").alias("nodes_a"),
        F.explode(F.array(*[F.col("cell") + step for step in _near_cells(radius)])).alias("cell"))
    pairs = left.join(tiles, "cell").filter(
        (F.col("own") != F.col("cell")) | (F.col("tile_a") <= F.col("tile"))).select(
        "prints_a", "nodes_a", "prints", "nodes")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
            return column.offsets.to_numpy(), column.values.to_numpy()

        for batch in batches:
            (at, prints_a), (_, na), (bt, prints_b), (_, nb) = map(lists, batch.columns)
            prints_a, prints_b = prints_a.view(np.uint64), prints_b.view(np.uint64)  # numpy counts bits of absolute values
            found: list[tuple[int, int]] = []
            for i in range(batch.num_rows):
                a, b = prints_a[at[i]:at[i + 1]], prints_b[bt[i]:bt[i + 1]]
                for low in range(0, len(a), 256):  # keeps the matrix of differences near 8 MB
                    x, y = np.nonzero(np.bitwise_count(a[low:low + 256, None] ^ b) <= radius)
                    if len(x):
                        u, v = na[at[i] + low + x], nb[bt[i] + y]
                        apart = u != v
                        found += _forest(u[apart], v[apart])
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["u", "v"])

    return pairs.mapInArrow(compare, "u long, v long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every document with its ``fingerprint`` and the ``component_id`` of its group.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Null and blank texts have fingerprint 0 and are
    linked like others.  Repeated rows stay, rows that share a ``doc_id`` count
    as one document, and a row without ``doc_id`` joins the group of its
    fingerprint without linking others.  Further columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    hashed = fingerprints(documents, shingle_words).checkpoint()
    nodes = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    roots = component_roots(links(nodes.filter(F.col("node").isNotNull()), radius))
    groups = nodes.join(roots.withColumnRenamed("u", "node"), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id"))
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Of rows that repeat a ``doc_id``, one stays.  Rows without ``doc_id`` stay.
    """
    groups = near_duplicates(documents, **options)
    dropped = groups.filter(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti")
    named = kept.filter(F.col("doc_id").isNotNull()).dropDuplicates(["doc_id"])
    return named.unionByName(kept.filter(F.col("doc_id").isNull())).select(documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))

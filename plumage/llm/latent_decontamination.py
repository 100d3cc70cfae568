"""Benchmark passages inside documents, found by latent semantic retrieval.

Terms are hashed words, weighted by how rare they are in the whole corpus.  A
randomised singular value decomposition of the benchmark's weighted passages,
whose products Spark sums over all of them, gives a small space in which every
window of every document is compared with every passage by cosine.

A stretch of text that has enough of a passage's rarest words comes near too.
How many is reckoned from the words that a copy may lack, so no copy escapes
that is at most half as long again as its passage, however common its words and
however many passages there are.

What comes near is checked word by word: the longest common subsequence must
cover most of the passage, and the passage's answer must be there too.  So
changed, added or left-out words don't hide a copy.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.sources.tables import read_table

TERM_BITS = 15
TERMS = 2**TERM_BITS
DIMENSIONS, OVERSAMPLED = 128, 8
ROUNDS = 2
STEP = 16
WINDOW_STEPS = 3
# Words of a long text that are compared at a time.
SECTION_WORDS = 16_384
COSINE, HELD = 0.6, 0.5
OVERLAP = 0.7
ANSWER_WORDS, ANSWER_OVERLAP = 6, 0.5
ITEMS_AT_ONCE = 20_000
SEED = 11
# Everything in ASCII but letters and digits parts words.
PARTS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").decode("utf-8", "replace").lower().encode().translate(PARTS).split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def terms_of(words: list[bytes]) -> np.ndarray:
    return hashes_of(words) & (TERMS - 1)


def common_words(first: list[bytes], second: list[bytes]) -> int:
    """Length of the longest common subsequence, a bit for each word of ``first``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << i
    full = open_ = (1 << len(first)) - 1
    for word in second:
        if hit := open_ & places.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & full
    return len(first) - open_.bit_count()


def term_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term, over all documents; 1 for a term that all have."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            found[TERMS] += batch.num_rows
            for text in batch.column("text").to_pylist():
                seen = np.zeros(TERMS, bool)
                seen[terms_of(words_of(text))] = True
                found[:TERMS] += seen
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["term", "n"])

    texts = documents.select(F.col("text").cast("binary"))
    sums = texts.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(TERMS + 1)
    counts[sums["term"].to_numpy(np.int64)] = sums["n"]
    return (1 + np.log((counts[TERMS] + 1) / (counts[:TERMS] + 1))).astype(np.float32)


def _vector(text: bytes | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a passage and their weights, of length 1 together."""
    terms, uses = np.unique(terms_of(words_of(text)), return_counts=True)
    values = uses * weights[terms]
    return terms, values / max(float(np.linalg.norm(values)), 1e-9)


def latent_space(passages: DataFrame, weights: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The leading right singular vectors of the weighted passages, a row for each term.

    Starts from random directions; each round multiplies them by the passages'
    matrix and its transpose.  Tasks sum over their passages and Spark over
    the tasks, so only rows for the passages' own terms reach the driver.
    """
    context = passages.sparkSession.sparkContext
    width = dimensions + OVERSAMPLED
    columns = [f"d{i}" for i in range(width)]

    def product(terms: np.ndarray | None, basis: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        sent = context.broadcast((terms, basis, weights))

        def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, rows, idf = sent.value
            if known is None:
                directions = np.random.default_rng(SEED).standard_normal((TERMS, width), np.float32)
            else:
                directions = np.zeros((TERMS, width), np.float32)
                directions[known] = rows
            total = np.zeros((TERMS, width), np.float32)
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    found, values = _vector(text, idf)
                    total[found] += np.outer(values, values @ directions[found])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), *map(pa.array, total[used].T.copy())], ["term", *columns])

        parts = passages.select(F.col("text").cast("binary")).mapInArrow(
            multiply, "term int, " + ", ".join(f"{c} float" for c in columns))
        sums = parts.groupBy("term").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("term").toPandas()
        sent.destroy()
        return sums["term"].to_numpy(np.int64), sums[columns].to_numpy(np.float64)

    space = np.zeros((TERMS, dimensions), np.float32)
    terms, image = product(None, None)
    if not len(terms):
        return space
    for _ in range(ROUNDS):
        basis = np.zeros((len(terms), width))
        directions = np.linalg.qr(image)[0]  # fewer than asked for if the passages have fewer terms
        basis[:, :directions.shape[1]] = directions
        # Terms whose sums cancel out leave the image; their part of the basis is nought from then on.
        found, part = product(terms, basis.astype(np.float32))
        image = np.zeros((len(terms), width))
        image[np.searchsorted(terms, found)] = part
    values, turns = np.linalg.eigh(basis.T @ image)
    leading = basis @ turns[:, np.argsort(-values)[:dimensions]]
    space[terms, :leading.shape[1]] = leading
    return space


def rare_words(passages: list[list[bytes]], weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rarest words of every passage, to find the stretches of a text that may hold a copy.

    A copy lacks at most ``missing`` words of its passage.  Of the passage's
    ``missing + n`` rarest words it therefore has ``n`` or more.  Which words
    count as rare changes only how many stretches are found in vain.

    Returns, for ``stretches``: the hashed words, where the uses of each start
    and how many they are; passage and count of every use; and for every
    passage how many words a copy has at least and how wide it may be.
    """
    uses, least = [], []
    for item, words in enumerate(passages):
        missing = len(words) - math.ceil(OVERLAP * len(words) - 1e-9)
        counts = Counter(hashes_of(words).tolist())
        taken = 0
        for word in sorted(counts, key=lambda w: (-weights[w & (TERMS - 1)], w)):
            if taken > missing + len(words) // 3:
                break
            uses.append((word, item, counts[word]))
            taken += counts[word]
        least.append(taken - missing)
    used, items, counts = np.array(sorted(uses), np.int64).T.copy()
    return (*np.unique(used, return_index=True, return_counts=True), items, counts, np.array(least),
            np.array([len(words) + len(words) // 2 for words in passages]))


def stretches(hashes: np.ndarray, rare: tuple[np.ndarray, ...]) -> Iterator[tuple[int, int, int]]:
    """Passage, start and end of every stretch of a text with enough of the passage's rarest words."""
    known, starts, lengths, items, counts, least, widths = rare

    def uses_of(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = lengths[found]
        places = np.repeat(np.arange(len(found)), n)
        return np.arange(len(places)) + np.repeat(starts[found] - np.cumsum(n) + n, n), places

    found = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    at = np.flatnonzero(known[found] == hashes)
    found = found[at]
    uses, _ = uses_of(np.unique(found))
    wanted = np.bincount(items[uses], counts[uses], len(least)) >= least
    if not wanted.any():
        return
    uses, places = uses_of(found)
    near = wanted[items[uses]]
    uses, places = uses[near], at[places[near]]
    # A copy is no wider than a block, so it lies in two neighbouring ones; a word counts once in each.
    blocks = len(hashes) + 1
    uses, block = np.divmod(np.unique(uses * blocks + places // widths[items[uses]]), blocks)
    keys, which = np.unique(items[uses] * blocks + block, return_inverse=True)
    sums = np.bincount(which, counts[uses])
    after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
    both = sums + np.where(keys[after] == keys + 1, sums[after], 0)
    for i in np.flatnonzero(both >= least[keys // blocks]):
        item, first = divmod(int(keys[i]), blocks)
        width = int(widths[item])
        # A block with enough of the words may hold the end of a copy that starts in the one before.
        yield item, max(0, first - int(sums[i] >= least[item])) * width, (first + 2) * width


def sections(words: list[bytes], overlap: int) -> Iterator[list[bytes]]:
    """A text in parts of bounded length; each begins with the last ``overlap`` words of the one before."""
    for start in range(0, max(1, len(words) - overlap) if words else 0, SECTION_WORDS):
        yield words[start:start + SECTION_WORDS + overlap]


def _matches(documents: DataFrame, items: list, weights: np.ndarray, space: np.ndarray) -> DataFrame:
    directions = space * weights[:, None]
    passages = [(r.item_id, words_of(r.text), words_of(r.answer)) for r in items]
    queries = np.stack([directions[terms_of(words)].sum(axis=0) for _, words, _ in passages])
    lengths = np.maximum(np.linalg.norm(queries, axis=1), 1e-9)
    # How far a window must reach along a passage's direction: half of the passage, or of as much as a window holds.
    whole = np.minimum(1, STEP * (WINDOW_STEPS - 0.5) / np.array([len(words) for _, words, _ in passages]))
    sent = documents.sparkSession.sparkContext.broadcast(
        (directions, (queries / lengths[:, None]).T.copy(), (HELD * lengths * whole).astype(np.float32), passages,
         rare_words([words for _, words, _ in passages], weights)))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions, wanted, least, passages, rare = sent.value
        # Wide enough for a copy of any passage with what is looked at around it.
        repeated = 4 * max(len(passage) + len(answer) for _, passage, answer in passages) + WINDOW_STEPS * STEP

        def compare(words: list[bytes], best: dict[int, tuple]) -> None:
            hashes = hashes_of(words)
            steps = np.add.reduceat(directions[hashes & (TERMS - 1)], np.arange(0, len(words), STEP))
            windows = steps.copy()
            for ahead in range(1, WINDOW_STEPS):
                windows[:-ahead] += steps[ahead:]
            reach = windows @ wanted
            cosines = reach / np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            # A passage that a window lies in or holds starts and ends within its own length of it.
            near = [(item, at * STEP - len(passages[item][1]), (at + WINDOW_STEPS) * STEP + len(passages[item][1]),
                     cosines[at, item]) for at, item in zip(*np.nonzero((cosines >= COSINE) & (reach >= least)))]
            near += [(item, start - len(passages[item][2]), end + len(passages[item][2]),
                      cosines[start // STEP:-(-end // STEP), item].max()) for item, start, end in stretches(hashes, rare)]
            for item, start, end, cosine in near:
                _, passage, answer = passages[item]
                stretch = words[max(0, start):end]
                overlap = common_words(passage, stretch) / len(passage)
                given = common_words(answer, stretch) / max(1, len(answer))
                if overlap >= OVERLAP and given >= ANSWER_OVERLAP:
                    found = (overlap, float(cosine), given)
                    best[item] = max(best.get(item, found), found)

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                best: dict[int, tuple] = {}
                for words in sections(words_of(text), repeated):
                    compare(words, best)
                rows += [{"doc_id": doc_id, "item_id": passages[i][0], "overlap": o, "cosine": c, "answer_overlap": a}
                         for i, (o, c, a) in best.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()), ("cosine", pa.float64()),
                 ("answer_overlap", pa.float64())]))

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search, "doc_id long, item_id long, overlap double, cosine double, answer_overlap double")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark passage that it holds, closely or word by word.

    Returns ``doc_id``, ``item_id``, ``overlap`` (share of the passage's words
    in the longest common subsequence), ``cosine`` and ``answer_overlap``.  The
    answer is the column ``answer`` if there is one, else the passage's last
    words.  A passage of one or two words is found wherever these stand.  Null
    and wordless texts match nothing.  Repeated documents each get
    their rows.  A large benchmark is searched for in blocks.
    """
    answer = F.col("answer").cast("binary") if "answer" in benchmark.columns else F.lit(None).cast("binary")
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("binary"), answer.alias("answer"))
    blocks = -(-items.count() // ITEMS_AT_ONCE)
    weights = term_weights(documents)
    space = latent_space(items, weights)
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = [r if r.answer else _with_answer(r) for r in part if words_of(r.text)]
        if part:
            pairs = _matches(documents, part, weights, space)
            found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        return documents.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, overlap double, cosine double, answer_overlap double")
    return found


def _with_answer(row):
    from pyspark.sql import Row

    return Row(item_id=row.item_id, text=row.text, answer=b" ".join(words_of(row.text)[-ANSWER_WORDS:]))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark passage.  Rows without ``doc_id`` stay."""
    return documents.join(benchmark_leaks(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        documents.columns)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark passages found in the stored documents."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

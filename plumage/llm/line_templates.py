"""Lines that documents share, found as log templates.

A fixed-depth tree puts lines of as many tokens and the same leading tokens in
one leaf; tokens with digits count as variable fields.  A leaf may hold several
families of lines.  How large a line's family is shows in how many lines of the
leaf have the same tokens in most of its places; places whose token less than
the majority of the family has are variable fields too.  What is left is the
line's template.  Templates found in several documents are dropped from all but
the first of these.  Lines too short for a template are dropped only if they
recur token for token.

Ordinary sentences can differ in one word as well.  So words count as fields
only in a family of many lines, or if so many other words agree that chance is no
explanation.  Both bounds are fixed: documents that have no line of the kind don't
change what is dropped.  Two documents are enough for lines that are equal but for
their numbers.

Only lines whose leaf several documents share are looked at word by word.  They
are told by a bit table, which lets some others through but never loses one;
later steps are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.files import new_folder
from plumage.sources.tables import read_table

LEADING = 4
MIN_TOKENS = 5
MIN_DOCUMENTS = 2
AGREEING = 0.7
# So many different lines make a family whose words may be fields.
MIN_FAMILY = 20
# With so many words in common, two lines are a family.
COMMON_WORDS = 20
# Places of the bit table: at least, at most (32 MB), and for each document.
LEAST_PLACES, MOST_PLACES, PLACES_PER_DOCUMENT = 2**24, 2**28, 64
FIELD = b"<*>"
DIGIT = re.compile(rb"\d").search
FIELDS = re.compile(rb"\S*\d\S*")


def line_leaves(text: bytes, min_tokens: int = MIN_TOKENS) -> Iterator[tuple[int, int, list[bytes]]]:
    """Number, leaf and tokens of the lines that aren't blank.

    A line of fewer than ``min_tokens`` has a leaf of its own and keeps its digits.
    """
    for number, line in enumerate(text.split(b"\n")):
        tokens = line.split()
        if tokens:
            leading = tokens
            if len(tokens) >= min_tokens:
                if DIGIT(line):
                    tokens = FIELDS.sub(FIELD, line).split()
                leading = tokens[:LEADING]
            path = b" ".join((b"%d" % len(tokens), *leading))
            yield number, xxhash.xxh64_intdigest(path) >> 1, tokens


def _shared_leaves(texts: DataFrame, min_tokens: int, min_documents: int, places: int) -> bytes:
    """A bit for every leaf that enough documents have, at its hash modulo ``places``."""

    def leaves(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{leaf for _, leaf, _ in line_leaves(text or b"", min_tokens)} for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array((leaf for one in found for leaf in one), pa.int64())], ["leaf"])

    uses = texts.select("text").mapInArrow(leaves, "leaf long").groupBy("leaf").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod("leaf", F.lit(places))
    bits = uses.filter(F.col("n") >= min_documents).select(
        F.shiftright(place, 6).cast("int").alias("word"),
        F.expr(f"shiftleft(1L, cast(pmod(leaf, {places}) & 63 AS int))").alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(places // 64, "<i8")
    table[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64)
    return table.tobytes()


def recurring_lines(documents: DataFrame, min_tokens: int = MIN_TOKENS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``row``, ``line`` (from 0), ``template`` and ``documents`` (that have it) of every line to drop.

    ``row`` is a hash of the text: it tells rows apart that share a ``doc_id``.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("row"), F.col("text").cast("binary")).filter(
        "doc_id IS NOT NULL")
    size = documents.count()
    places = min(MOST_PLACES, max(LEAST_PLACES, 1 << (size * PLACES_PER_DOCUMENT).bit_length()))
    shared = spark.sparkContext.broadcast(_shared_leaves(texts, min_tokens, min_documents, places))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            rows = [(doc_id, row, number, leaf, b" ".join(tokens))
                    for doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "text")))
                    for number, leaf, tokens in line_leaves(text or b"", min_tokens)
                    if table[leaf % places >> 3] >> (leaf & 7) & 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()))], ["doc_id", "row", "line", "leaf", "masked"])

    found = texts.mapInArrow(candidates, "doc_id long, row long, line int, leaf long, masked binary").withColumn(
        "masked", F.col("masked").cast("string"))
    folder = new_folder(spark, "lines") + "/candidates"
    found.write.option("compression", "zstd").parquet(folder)
    lines = spark.read.schema(found.schema).parquet(folder)
    lines = lines.withColumn("variant", F.xxhash64("masked"))
    # Leaves with a single variant have no variable fields, so their tokens needn't be counted.
    varied = lines.groupBy("leaf").agg(F.min("variant").alias("least"), F.max("variant").alias("most")).filter("least < most")
    words = F.split("masked", " ")
    tokens = lines.join(varied, "leaf", "left_semi").select("leaf", "variant", "masked").distinct().select(
        "leaf", "variant", F.size(words).alias("places"), F.posexplode(words)).filter(
        F.col("pos") >= LEADING - 1).select(
        "leaf", "variant", "places", "pos", F.xxhash64("pos", "col").alias("token"))
    repeated = tokens.groupBy("leaf", "token").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # The last leading token stands for all of them: every line of the leaf has them.
    agreeing = F.col("places") - F.floor((1 - AGREEING) * F.col("places"))
    family = F.get("seen", F.greatest(agreeing - LEADING, F.lit(0)).cast("int"))["n"]
    fields = tokens.join(repeated, ["leaf", "token"]).groupBy("leaf", "variant", "places").agg(
        F.sort_array(F.collect_list(F.struct("n", "pos")), asc=False).alias("seen")).withColumn("family", family).filter(
        "family IS NOT NULL").select("leaf", "variant", "places", "family", F.array_except(
            F.sequence(F.lit(LEADING), F.col("places") - 1),
            F.expr("transform(filter(seen, s -> 2 * s.n > family), s -> s.pos)")).alias("fields")).filter(
        (F.size("fields") > 0) & ((F.col("family") >= MIN_FAMILY) | (F.col("places") - F.size("fields") >= COMMON_WORDS))).select(
        "leaf", "variant", "fields")
    template = F.when(F.col("fields").isNull(), F.col("masked")).otherwise(F.array_join(F.transform(
        F.split("masked", " "), lambda t, i: F.when(F.array_contains("fields", i), FIELD.decode()).otherwise(t)), " "))
    # Templates are told apart by a 128-bit digest, so their texts needn't be shuffled.
    known = lines.join(fields, ["leaf", "variant"], "left").select(
        "doc_id", "row", "line", template.alias("template")).withColumn("digest", F.unhex(F.md5("template")))
    # The first place is kept with its line: both branches then need the same columns, and Spark shuffles them once.
    uses = known.groupBy("digest", "doc_id", "row").agg(F.min("line").alias("line")).groupBy("digest").agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct("doc_id", "row", "line")).alias("first")).filter(
        F.col("documents") >= min_documents)
    return known.join(uses, "digest").filter(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("row") != F.col("first.row"))).select(
        "doc_id", "row", "line", "template", "documents")


def drop_recurring_lines(documents: DataFrame, **options) -> DataFrame:
    """``documents`` without the lines that earlier documents have, and ``dropped_lines``: their numbers, from 0.

    The document with the smallest ``doc_id`` keeps its line, and repeats inside
    one document stay.  Rows that share a ``doc_id`` are documents of their own
    unless their texts are equal; then they count, and stay or go, as one.
    Lines of fewer than five tokens, such as paragraphs in scripts without
    spaces, are dropped if they recur exactly.  Blank lines stay, as do rows
    without ``doc_id``, and null texts stay null.
    """
    dropped = recurring_lines(documents, **options).groupBy(F.col("doc_id").alias("__id"), F.col("row").alias("__row")).agg(
        F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    same = (F.col("doc_id") == F.col("__id")) & (F.xxhash64("text") == F.col("__row"))
    joined = documents.drop("dropped_lines").join(dropped, same, "left").withColumn(
        "dropped_lines", F.coalesce("dropped_lines", F.array().cast("array<int>")))
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("dropped_lines", i))
    text = F.when(F.size("dropped_lines") == 0, F.col("text")).otherwise(F.array_join(left, "\n"))
    return joined.withColumn("text", text).select(*[c for c in documents.columns if c != "dropped_lines"], "dropped_lines")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without the lines it shares with earlier ones."""
    return drop_recurring_lines(read_table(spark, data_dir, "documents")).select("doc_id", "dropped_lines", "text")

"""Text quality by a factorisation machine over hashed words and the text's build.

The model weighs every feature and, through short factors of each, every pair
of features; the sum-of-squares identity scores a text in time linear in its
features.  Features are the hashed words of the text, with the share of each,
and figures of its build: length, signs, capitals, digits, lines and repeated
words.  Labels, language, source and document id are never among them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.files import new_folder
from plumage.sources.tables import read_table

HASHED_WORDS = 4096
FACTORS = 4
TRAINING_DOCUMENTS = 4_000
TRAINING_TASKS = 8
ROUNDS = 60
FOLDS = 5
ACCEPTED = 0.3
SEED = 7


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def _features(documents: DataFrame) -> DataFrame:
    """The words and the build of each text; null texts count as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.greatest(F.length("body"), F.lit(1))
    words = F.greatest(F.size("words"), F.lit(1))

    def share(pattern: str, whole: Column) -> Column:
        return F.least(F.regexp_count("body", F.lit(pattern)) / whole, F.lit(1.0))

    split = documents.withColumn("body", text).withColumn(
        "words", F.filter(F.split(F.lower("body"), r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    build = [
        F.log1p(F.size("words")) / 10,
        share(r"[#*$%&|<>]", words), share(r"!", words), share(r"\|", words),
        share(r"\p{Lu}", chars), share(r"[0-9]", chars), share(r"\n", words),
        F.size(F.array_distinct("words")) / words,
        F.size(F.filter("words", lambda w, i: w == F.get("words", i - 1))) / words,
        F.least(chars / words / 20, F.lit(1.0)),
    ]
    return split.withColumn("build", F.array(*[b.cast("double") for b in build])).drop("body")


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> PipelineModel | None:
    """Fit the model to ``quality`` (0 or 1) of at most ``limit`` labelled documents outside the held-out fifth.

    Which are taken is decided by a hash of their ids.  None if no label is usable.
    """
    usable = labels.filter(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = _vectors(_features(texts.repartition(TRAINING_TASKS, "doc_id"))).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        stages = [
            HashingTF(numFeatures=HASHED_WORDS, inputCol="words", outputCol="hashed"),
            Normalizer(inputCol="hashed", outputCol="shares"),
            VectorAssembler(inputCols=["build_vector", "shares"], outputCol="features"),
            FMClassifier(factorSize=FACTORS, maxIter=ROUNDS, stepSize=0.1, regParam=1e-4, seed=SEED),
        ]
        # A fitted model holds on to its session, which can't be sent to tasks once a job has observed metrics in it.
        # The model as stored doesn't.
        folder = new_folder(documents.sparkSession, "quality-model") + "/fitted"
        Pipeline(stages=stages).fit(rows).save(folder)
        return PipelineModel.load(folder)
    finally:
        rows.unpersist()


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("build_vector", array_to_vector("build")).drop("build")


def _scored(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``row`` (all columns of a document), ``doc_id`` and ``score``."""
    texts = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text")
    if model is None:
        return texts.select("row", "doc_id", F.lit(0.5).alias("score"))
    return model.transform(_vectors(_features(texts))).select(
        "row", "doc_id", vector_to_array("probability")[1].alias("score"))


def score(documents: DataFrame, model: PipelineModel | None, accepted: float = ACCEPTED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` of every row.

    ``predicted`` is 1 from a score of ``accepted`` on.  Empty and null texts are
    scored like others.  Without a model every score is 0.5.
    """
    return _scored(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= accepted).cast("int").alias("predicted"))


def accept(documents: DataFrame, model: PipelineModel | None, accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``documents`` that score ``accepted`` or more."""
    return _scored(documents, model).filter(F.col("score") >= accepted).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every stored document."""
    documents = read_table(spark, data_dir, "documents")
    return score(documents, train(documents, read_table(spark, data_dir, "labels")))

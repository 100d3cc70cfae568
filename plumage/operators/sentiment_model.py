"""A text classifier trained on the hosted scorer's labels.

Features are hashed letter tokens of the tweet text plus a language token.  A
chi-squared test keeps all that are tied to the labels, at a fixed share of
false finds, and a multinomial logistic regression learns the four labels.  Training, scoring and evaluation are Spark ML
stages, so they scale with the data.  Tweets whose id ends in 3 or 7 are
held out from training and used to measure accuracy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    UnivariateFeatureSelector,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.functions.sentiment import SUPPORTED_LANGUAGES
from plumage.operators.latest import latest_landing
from plumage.operators.sentiment import latest_service_labels

HASHED_TOKENS = 2**14
HELD_OUT_DIGITS = ("3", "7")


@dataclass
class TrainedModel:
    model: PipelineModel
    held_out_accuracy: float | None
    held_out_rows: int


def _features(df: DataFrame) -> DataFrame:
    """Adds ``doc``: the text with a language token, so one model serves every language.

    ``always`` is a feature that every tweet has.  A small sample may tie no token
    to the labels; the model then knows how common each label is.
    """
    return df.withColumn("always", F.lit(1.0)).withColumn("doc", F.concat(F.lit("zzlang"), F.coalesce("lang", F.lit("none")), F.lit(" "),
                                         F.coalesce("text", F.lit(""))))


def _pipeline(false_share: float = 0.01, reg: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="doc", outputCol="tokens", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="counts", binary=True, numFeatures=HASHED_TOKENS),
        UnivariateFeatureSelector(featuresCol="counts", outputCol="telling", labelCol="label",
                                  selectionMode="fdr").setFeatureType("categorical")
        .setLabelType("categorical").setSelectionThreshold(false_share),
        VectorAssembler(inputCols=["always", "telling"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=reg,
                           elasticNetParam=0.0, family="multinomial"),
    ])


def labelled_tweets(timeline: DataFrame, scores: DataFrame) -> DataFrame:
    """Latest service label per tweet joined to the tweet's latest landing (text, lang)."""
    labels = latest_service_labels(scores).withColumnRenamed("sentiment", "label_text")
    latest = latest_landing(timeline, "id", "text", "lang")
    return labels.join(latest, labels["tweet_id"] == latest["id"], "inner").select(
        "id", "text", "lang", "label_text"
    )


def is_held_out(id_col: str = "id"):
    return F.substring(F.col(id_col), -1, 1).isin(*HELD_OUT_DIGITS)


def train(timeline: DataFrame, scores: DataFrame) -> TrainedModel:
    data = _features(labelled_tweets(timeline, scores)).persist()
    try:
        model = _pipeline().fit(data.filter(~is_held_out()))
        held = model.transform(data.filter(is_held_out()))
        labels = model.stages[0].labels
        to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
        stats = to_text.transform(held).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label_text")).alias("ok")
        ).first()
    finally:
        data.unpersist()
    acc = stats["ok"] / stats["n"] if stats["n"] else None
    return TrainedModel(model, acc, int(stats["n"]))


def predict(trained: TrainedModel, timeline: DataFrame) -> DataFrame:
    """A label for every distinct tweet whose latest row is in a supported language with text."""
    latest = latest_landing(timeline, "id", "text", "lang")
    todo = latest.filter(F.col("lang").isin(*SUPPORTED_LANGUAGES) & (F.coalesce(F.length("text"), F.lit(0)) > 0))
    scored = trained.model.transform(_features(todo).withColumn("label_text", F.lit(None).cast("string")))
    labels = trained.model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored).select("id", "predicted")

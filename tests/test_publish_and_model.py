from plumage.operators import sentiment_model as sm
from plumage.sources.tables import read_table, timeline


def test_classifier_clears_held_out_bar(spark, data_dir):
    trained = sm.train(timeline(spark, data_dir), read_table(spark, data_dir, "service_scores"))
    assert trained.held_out_rows > 0
    assert trained.held_out_accuracy >= 0.7
    preds = sm.predict(trained, timeline(spark, data_dir))
    assert preds.count() == preds.select("id").distinct().count()
    assert {r["predicted"] for r in preds.select("predicted").distinct().collect()} <= {
        "POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED"}


def test_model_job_reports_evaluation(spark, data_dir):
    from plumage.plans.sentiment_jobs import sentiment_model

    preds = sentiment_model(spark, data_dir)
    row = spark.table("sentiment_model_evaluation").first()
    assert row["held_out_tweets"] > 0 and row["held_out_accuracy"] >= 0.7
    assert preds.count() > 0

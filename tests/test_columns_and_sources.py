import datetime as dt

from plumage.operators import columns
from tests.timeline_rows import frame, increments


def test_projection_filters_and_stamps(spark):
    tl = frame(spark, increments()[0] + increments()[2])
    assert columns.tweet_projection(tl).columns == ["id", "text", "lang", "author_id", "created_at"]
    assert {r["lang"] for r in columns.language_filter(tl).collect()} == {"en"}
    assert columns.row_limit(tl, 3, "id").count() == 3
    assert columns.batch_count(tl).first()["n"] == tl.count()
    run = dt.datetime(2024, 4, 1, 3, 10, 12, tzinfo=dt.timezone.utc)
    row = columns.run_partition(columns.ingest_stamp(tl.limit(1), run), run, "prod/timeline/").first()
    assert row["ingested_at_int"] == 20240401031012
    assert (row["year"], row["month"], row["day"], row["hour"], row["minute"]) == (2024, 4, 1, 3, 10)
    assert row["folder"] == "prod/timeline/2024/4/1/3/10"
    dated = columns.created_date(columns.text_length(tl)).filter("id = '1030'").first()
    assert dated["date"] is None and dated["text_len"] == len(dated["text"])
    assert "created_at" not in columns.created_timestamp(tl).columns


def test_parquet_loads_merge(spark, tmp_path):
    from plumage.sources.tables import read_merged_parquet

    spark.createDataFrame([("1", "a")], "id string, text string").write.parquet(str(tmp_path / "m/load=1"))
    spark.createDataFrame([("2", True)], "id string, possibly_sensitive boolean").write.parquet(
        str(tmp_path / "m/load=2"))
    rows = {r["id"]: r for r in read_merged_parquet(spark, str(tmp_path / "m")).collect()}
    assert rows["1"]["possibly_sensitive"] is None and rows["2"]["text"] is None


def test_session_sizing(spark, data_dir):
    from plumage.runtime import input_bytes, tune_for_input

    size = input_bytes(spark, data_dir)
    assert size > 0
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert tune_for_input(spark, 10 * 1024**4) == 10 * 1024**4 * 3 // (128 * 1024**2)
        assert tune_for_input(spark, size) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", before)

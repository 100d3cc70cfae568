"""Schema discovery, merges, save modes, generic flattening and plan shapes."""

import pytest

from plumage.operators import latest, schema_drift
from plumage.plans.timeline_reports import merge_into_current
from tests.timeline_rows import frame, increments


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, source_path string, line string")


# Raw lines of two loads, made up for the test: drifting fields, a truncated and a blank line.
LOADS = [
    (1, "prod/timeline/2024/3/1/0/10/a.json", '{"id":"1","text":"a","lang":"en","author_id":"9","created_at":"x","ingested_at_int":1,"entities":{"urls":[{"status":200}]}}'),
    (2, "prod/timeline/2024/3/2/0/10/b.json", '{"id":"2","text":"b","author_id":"9","created_at":"x","ingested_at_int":2,"edit_history_tweet_ids":["2"],"possibly_sensitive":false,"entities":{"urls":[{"status":"200","images":[{"width":1.5}]}]}}'),
    (3, "prod/timeline/2024/3/2/0/10/b.json", '{"id":"3","text":'),
    (4, "prod/timeline/2024/3/2/0/10/b.json", "   "),
]


def test_landed_schema_kinds(spark):
    got = {r["path"]: r["data_type"] for r in schema_drift.landed_schema(_lines(spark, LOADS)).collect()}
    assert got["entities.urls[].status"] == "string"
    assert got["edit_history_tweet_ids[]"] == "string"
    assert got["possibly_sensitive"] == "boolean"
    assert got["ingested_at_int"] == "bigint"
    assert got["entities.urls[].images[].width"] == "double"
    assert "lang" in got


def test_drift_report(spark):
    got = {(r["load"], r["path"]): (r["change"], r["found_type"])
           for r in schema_drift.schema_drift(_lines(spark, LOADS)).collect()}
    b = "prod/timeline/2024/3/2/0/10"
    assert got[(b, "edit_history_tweet_ids[]")] == ("added", "string")
    assert got[(b, "possibly_sensitive")] == ("added", "boolean")
    assert got[(b, "entities.urls[].status")] == ("retyped", "string")
    assert got[(b, "lang")] == ("missing", None)
    assert not any(load.endswith("3/1/0/10") for load, _ in got)


def test_schema_merge_fills_and_widens(spark):
    merged = schema_drift.schema_merge(_lines(spark, LOADS))
    rows = {r["line_id"]: r for r in merged.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["entities"]["urls"][0]["status"] == "200"
    assert rows[2]["lang"] is None and rows[2]["possibly_sensitive"] is False
    assert rows[1]["edit_history_tweet_ids"] is None


def timeline_with_row_key_from(spark, rows):
    from plumage.sources.tables import with_row_key
    return with_row_key(frame(spark, rows))


def test_merge_increments_is_replay_safe(spark, tmp_path):
    incs = [frame(spark, rows) for rows in increments()]
    root = str(tmp_path / "state")
    for i in [0, 1, 1, 2, 0]:
        got = merge_into_current(spark, root, incs[i], i)
    every = incs[0].unionByName(incs[1]).unionByName(incs[2])
    assert sorted(got.collect(), key=str) == sorted(latest.tweets_latest(every).collect(), key=str)


def test_copies_in_two_increments_count_twice(spark, tmp_path):
    inc, root = frame(spark, increments()[0]).limit(1).cache(), tmp_path / "state"
    unfinished = root / "rows=000000000007-000000000007"  # made up: what a killed write leaves behind
    unfinished.mkdir(parents=True)
    (unfinished / "part-0.parquet").write_bytes(b"cut")
    for number in (0, 1, 1):
        got = merge_into_current(spark, str(root), inc, number)
    assert [r.landings for r in got.collect()] == [2]


def test_deep_nesting_is_walked_to_the_end(spark):
    deep = '{"a":' * 11 + "1" + "}" * 11
    lines = _lines(spark, [(1, "prod/timeline/2024/1/1/0/10/x.json", deep)])
    got = {r["path"]: r["data_type"] for r in schema_drift.landed_schema(lines).collect()}
    assert got == {".".join(["a"] * 11): "bigint"}


def test_number_forms_and_conflicts_in_lines(spark):
    folders = {"a": ['{"x": 1.0, "y": [1, 2]}'], "b": ['{"x": 2, "y": 7}'], "c": ["{}"]}
    rows = [(i, f"prod/timeline/{f}/file", line) for i, (f, lines) in enumerate(folders.items()) for line in lines]
    lines = spark.createDataFrame(rows, "line_id long, source_path string, line string")
    assert {(r.path, r.data_type) for r in schema_drift.landed_schema(lines).collect()} == {
        ("x", "double"), ("y", "bigint"), ("y[]", "bigint")}
    merged = {r.line_id: (r.x, r.y) for r in schema_drift.schema_merge(lines).collect()}
    assert merged == {0: (1.0, "[1,2]"), 1: (2.0, "7"), 2: (None, None)}
    drift = schema_drift.schema_drift(lines).filter("load = 'prod/timeline/c'").collect()
    assert {(r.path, r.change) for r in drift} == {(c, "missing") for c in schema_drift.CORE_FIELDS}


def test_nulls_change_no_type(spark):
    # Made-up lines: a null beside an object, an array, an array's element and a number; two real conflicts; only nulls.
    lines = _lines(spark, [(i, "a/b.json", line) for i, line in enumerate([
        '{"entities": {"tags": [{"t": 1}]}, "arr": [1, 2], "deep": [{"x": 1}], "n": 1, "both": [1], "mixed": {"k": 1}, "none": null}',
        '{"entities": null, "arr": null, "deep": [null], "n": null, "both": 7, "mixed": "s", "none": [null]}',
        '{"entities": {"tags": null}, "arr": [null]}'])])
    merged = schema_drift.schema_merge(lines)
    types = {f.name: f.dataType.simpleString() for f in merged.schema.fields}
    assert types == {"line_id": types["line_id"], "load": "string", "arr": "array<bigint>", "both": "string",
                     "deep": "array<struct<x:bigint>>", "entities": "struct<tags:array<struct<t:bigint>>>", "mixed": "string",
                     "n": "bigint", "none": "array<string>"}
    rows = sorted(merged.collect(), key=lambda r: r.line_id)
    assert [r.arr for r in rows] == [[1, 2], None, [None]] and [r.both for r in rows] == ["[1]", "7", None]
    assert [r.mixed for r in rows] == ['{"k":1}', "s", None] and rows[0].entities.tags[0].t == 1
    assert rows[1].entities is None and rows[2].entities.tags is None and rows[1].deep == [None]

"""A small hand-written landing: six tweets and one broken line, all made up for the test."""

import json
from plumage.operators.schema_drift import schema_drift

LINES = [
    {"id": "9", "text": "good day #Rail #Rail @ada", "lang": "en", "author_id": "1",
     "created_at": "2024-01-01T08:00:00.000Z", "ingested_at_int": 20240101091000,
     "entities": {"hashtags": [{"start": 9, "end": 14, "tag": "Rail"}, {"start": 15, "end": 20, "tag": "Rail"}],
                  "mentions": [{"start": 21, "end": 25, "username": "ada", "id": "2"}]}},
    {"id": "10", "text": "Köln schlecht #rail", "lang": "de", "author_id": "2",
     "created_at": "2024-01-01T23:30:00-02:00", "ingested_at_int": 20240102031000,
     "entities": {"hashtags": [{"start": 14, "end": 19, "tag": "rail"}],
                  "annotations": [{"start": 0, "end": 4, "probability": 0.1, "type": "Place",
                                   "normalized_text": "Köln"}]}},
    {"id": "11", "text": "bon et mauvais", "lang": "fr", "author_id": "1",
     "created_at": "2024-01-02T01:00:00.000Z", "ingested_at_int": 20240102031000,
     "entities": {"urls": [{"url": "https://s.example/a", "expanded_url": "https://example.org/a",
                            "display_url": "example.org/a", "title": "A", "description": "About A",
                            "unwound_url": "https://example.org/a/full", "status": 200,
                            "images": [{"url": "https://example.org/1.png", "width": 10, "height": 10},
                                       {"url": "https://example.org/2.png", "width": 20, "height": 20}]},
                           {"url": "https://s.example/b"}]}},
    {"id": "12", "text": "dzień dobry", "lang": "pl", "author_id": "3",
     "created_at": "2024-01-02T02:00:00.000Z", "ingested_at_int": 20240102031000, "entities": {"hashtags": []}},
    {"id": "13", "text": "no language", "author_id": "3", "created_at": "not a date",
     "ingested_at_int": 20240102031000},
    {"id": "14", "text": "", "lang": "ar", "author_id": "3", "created_at": "2024-01-02T03:00:00.000Z",
     "ingested_at_int": 20240102031000, "new_field": True},
]


def _landing(tmp) -> str:
    folder = tmp / "prod" / "timeline" / "2024" / "1" / "2" / "3" / "10"
    folder.mkdir(parents=True)
    body = "\n".join(json.dumps(x, ensure_ascii=False) for x in LINES) + '\n{"id":"15","text":\n'
    (folder / "timeline_1_9_14.json").write_text(body, encoding="utf-8")
    return str(tmp / "prod" / "timeline")


def test_new_field_is_reported_as_drift(spark, tmp_path):
    _landing(tmp_path)
    path = tmp_path / "prod/timeline/2024/1/2/3/10/timeline_1_9_14.json"
    lines = spark.createDataFrame(
        [(i, "prod/timeline/2024/1/2/3/10/timeline_1_9_14.json", line)
         for i, line in enumerate(path.read_text(encoding="utf-8").splitlines())],
        "line_id bigint, source_path string, line string",
    )
    drift = {(r["path"], r["change"]) for r in schema_drift(lines).collect()}
    assert ("new_field", "added") in drift
    assert not any(change == "missing" for _, change in drift)

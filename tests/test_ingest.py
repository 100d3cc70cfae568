"""Fetching, landing and cursor scenarios with a file-backed transport (responses made up for the test)."""

import datetime as dt
import json

import pytest
from plumage.plans.ingest_jobs import land_timelines_run, read_latest_cursors

RUN = dt.datetime(2024, 4, 1, 3, 10, 12, tzinfo=dt.timezone.utc)


def _tweet(i, user):
    return {"id": str(1000 + i), "text": f"tweet {i} good", "lang": "en", "author_id": user,
            "created_at": "2024-03-31T10:00:00.000Z", "extra_field": i}


def _responses():
    a = [
        (200, {"data": [_tweet(1, "A"), _tweet(2, "A")], "meta": {"oldest_id": "1001", "newest_id": "1002", "result_count": 2, "next_token": "t1"}}),
        (200, {"data": [_tweet(3, "A")], "meta": {"oldest_id": "1003", "newest_id": "1003", "result_count": 1, "next_token": "t2"}}),
        (200, {"data": [_tweet(4, "A")], "meta": {"oldest_id": "1004", "newest_id": "1004", "result_count": 1}}),
    ]
    b = [(200, {"meta": {"result_count": 0}})]
    c = [
        (200, {"data": [_tweet(5, "C")], "meta": {"oldest_id": "1005", "newest_id": "1005", "result_count": 1, "next_token": "t9"}}),
        (503, {"title": "Service Unavailable", "detail": "try later", "status": 503}),
    ]
    return {"A": a, "B": b, "C": c}


class FileTransport:
    """Replays stored responses: the n-th request of an account gets its n-th response."""

    def __init__(self, path):
        self.path = path
        self.data = json.loads(open(path).read())
        self.seen = {}

    def get(self, user_id, params):
        n = self.seen.get(user_id, 0)
        self.seen[user_id] = n + 1
        status, body = self.data[user_id][n]
        assert params["max_results"] == "10"
        return status, json.dumps(body)


def _page(user_id, run_ts, status=200, ids=()):
    """A stored page, made up: a response with the given tweet ids, or a failure."""
    data = [{"id": i, "author_id": user_id, "text": "t", "score": 1.5} for i in ids]
    body = json.dumps({"data": data, "meta": {"result_count": len(data)}} if status == 200 else {"title": "down"})
    return (hash((user_id, str(run_ts))) % 10**9, run_ts, user_id, 1, "2024-03-31T00:00:00Z", None, 100, status, body)


PAGES_DDL = ("page_id long, run_ts timestamp, user_id string, page_no int, start_time string, pagination_token string, "
             "max_results int, http_status int, body string")


def test_cursors_never_go_back_and_runs_can_be_repeated(spark, tmp_path, monkeypatch):
    from plumage.plans import ingest_jobs as jobs

    first = dt.datetime(2024, 4, 1, 3, 10, tzinfo=dt.timezone.utc)
    later = first + dt.timedelta(hours=3)
    bookmarks = spark.createDataFrame([("A", "2024-03-31T00:00:00Z", first - dt.timedelta(days=1))],
                                      "user_id string, bookmark string, written_at timestamp")
    root = str(tmp_path / "lake")

    def run(run_id, *pages):
        landed = jobs.land_timelines_run(spark, spark.createDataFrame(list(pages), PAGES_DDL), bookmarks, root, run_id=run_id)
        return sorted(r.id for r in landed.collect())

    def cursors():
        return {r.user_id: r.cursor_ts for r in jobs.read_latest_cursors(spark, root).collect()}

    def stored():
        return sorted(json.loads(r.value)["id"] for r in spark.read.text(f"{root}/prod/timeline", recursiveFileLookup=True).collect())

    assert run("1", _page("A", first, ids=["1", "2"]), _page("B", first, 503)) == ["1", "2"]
    assert cursors() == {"A": dt.datetime(2024, 4, 1, 3, 10), "B": dt.datetime(2024, 3, 31)}
    assert run("2", _page("A", later, 503)) == []
    assert cursors()["A"] == dt.datetime(2024, 4, 1, 3, 10)

    steps = ["land_lines", "write_cursor_snapshot"]
    for number, step in enumerate(steps):  # a crash before each step, then the same run again
        new = str(10 + number)
        with monkeypatch.context() as broken:
            broken.setattr(jobs, step, lambda *a: (_ for _ in ()).throw(RuntimeError("made-up crash")))
            with pytest.raises(RuntimeError):
                run(f"3{number}", _page("A", later, ids=["2", new]))
        run(f"3{number}", _page("A", later, ids=["2", new]))
        assert stored() == sorted(["1", "2", *map(str, range(10, 11 + number))])
    assert cursors()["A"] == dt.datetime(2024, 4, 1, 6, 10)

    # The same run again after more pages have come: what it adds is known to the next run.
    extra = _page("C", later, ids=["50", "51"])
    assert run("31", _page("A", later, ids=["2", "11"]), extra) == ["50", "51"]
    assert run("40", extra) == []
    assert stored() == sorted(["1", "2", "10", "11", "50", "51"])
    assert all('"score":1.5' in r.value for r in spark.read.text(f"{root}/prod/timeline", recursiveFileLookup=True).collect())

"""Jobs without a SQL statement, checked against plain-Python versions over the stored lines."""

import json

import pytest

from plumage.plans import ingest_jobs, sentiment_jobs
from plumage.sources.tables import read_table


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int"
    if isinstance(v, float):
        return "frac"
    if isinstance(v, str):
        return "string"
    raise TypeError(v)


def _walk(value, path, out):
    if isinstance(value, dict):
        for k, v in value.items():
            _walk(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        for v in value:
            _walk(v, path + "[]", out)
    else:
        out.setdefault(path, set()).add(_kind(value))


def _type(kinds):
    kinds = {k for k in kinds if k is not None}
    if not kinds:
        return "string"
    if kinds == {"int"}:
        return "bigint"
    if kinds <= {"int", "frac"}:
        return "double"
    if kinds == {"bool"}:
        return "boolean"
    return "string"


def _objects(rows):
    for r in rows:
        try:
            obj = json.loads(r["line"])
        except (ValueError, TypeError):
            continue
        if isinstance(obj, dict):
            yield r, obj


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_landed_schema(spark, request, folder):
    where = request.getfixturevalue(folder)
    rows = read_table(spark, where, "landed_lines").collect()
    paths = {}
    for _, obj in _objects(rows):
        _walk(obj, "", paths)
    want = {p: _type(k) for p, k in paths.items()}
    got = {r["path"]: r["data_type"] for r in ingest_jobs.landed_schema(spark, where).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_schema_drift_report(spark, request, folder):
    from plumage.operators.schema_drift import CORE_FIELDS, expected_timeline_paths

    where = request.getfixturevalue(folder)
    expected = dict(expected_timeline_paths())
    loads = {}
    for r, obj in _objects(read_table(spark, where, "landed_lines").collect()):
        load = r["source_path"].rsplit("/", 1)[0]
        _walk(obj, "", loads.setdefault(load, {}))
    want = {}
    for load, paths in loads.items():
        for p, kinds in paths.items():
            t = _type(kinds)
            if p not in expected:
                want[(load, p)] = ("added", t)
            elif expected[p] != t:
                want[(load, p)] = ("retyped", t)
        for f in CORE_FIELDS:
            if f not in paths:
                want[(load, f)] = ("missing", None)
    got = {(r["load"], r["path"]): (r["change"], r["found_type"])
           for r in ingest_jobs.schema_drift_report(spark, where).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_raw_scan_quarantine(spark, request, folder):
    where = request.getfixturevalue(folder)
    want = {}
    for r in read_table(spark, where, "landed_lines").collect():
        line = r["line"]
        if line is None or not line.strip():
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            want[r["line_id"]] = (r["source_path"], True, None, None, None, None)
            continue

        def text(v):
            return None if v is None else (json.dumps(v) if isinstance(v, (dict, list)) else
                                           ("true" if v is True else "false" if v is False else str(v)))

        stamp = obj.get("ingested_at_int")
        want[r["line_id"]] = (r["source_path"], False, text(obj.get("id")), text(obj.get("author_id")),
                              text(obj.get("lang")), stamp if isinstance(stamp, int) else None)
    got = {r["line_id"]: tuple(r)[1:] for r in ingest_jobs.raw_scan_quarantine(spark, where).collect()}
    assert got == want


def test_scoring_sample(spark, data_dir):
    rows = read_table(spark, data_dir, "timeline").select("id", "text", "lang").collect()
    eligible = [(r["id"], r["text"]) for r in rows if r["lang"] == "en" and r["text"] is not None
                and 10 < len(r["text"]) < 4500]
    got = [tuple(r) for r in sentiment_jobs.scoring_sample(spark, data_dir).collect()]
    assert len(got) == min(100, len(eligible))
    pool = {}
    for e in eligible:
        pool[e] = pool.get(e, 0) + 1
    for g in got:
        assert pool.get(g, 0) > 0
        pool[g] -= 1

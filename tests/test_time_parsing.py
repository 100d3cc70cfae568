"""Time parsing against a plain-Python reading of the same rules, over generated strings."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plumage.functions.times import cursor_instant, iso_instant, stamp_instant, utc_date, utc_hour

ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})")


def python_iso(text):
    m = ISO.fullmatch(text) if text is not None else None
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    offset = dt.timedelta(0)
    if zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59 or (hh == 18 and mm > 0):
            return None
        offset = sign * dt.timedelta(hours=hh, minutes=mm)
    return base + dt.timedelta(microseconds=micros) - offset


def texts():
    digits = st.integers
    valid = st.builds(
        lambda y, mo, d, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}{frac}{zone}",
        digits(1990, 2030), digits(0, 13), digits(0, 32), digits(0, 24), digits(0, 60), digits(0, 59),
        st.sampled_from(["", ".5", ".123", ".123456", ".1234567", "."]),
        st.sampled_from(["Z", "+00:00", "-02:00", "+05:30", "+14:00", "+19:00", "z", "", "+0200"]),
    )
    junk = st.text(alphabet="0123456789-:TZ+. ", max_size=30)
    return st.lists(st.one_of(valid, junk, st.none()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts())
def test_iso_instant_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r["t"] for r in df.select(iso_instant("c").alias("t")).collect()]
    assert got == [python_iso(v) for v in values]


def test_days_hours_and_stamps(spark):
    df = spark.createDataFrame(
        [("2024-01-01T23:30:00-02:00", 20240101235959), ("2023-12-31T23:59:59.999999Z", 20241301000000)],
        "c string, s long")
    rows = df.select(utc_date(iso_instant("c")).alias("d"), utc_hour(iso_instant("c")).alias("h"),
                     stamp_instant("s").alias("t"), cursor_instant("c").alias("k")).collect()
    assert (rows[0]["d"], rows[0]["h"]) == (dt.date(2024, 1, 2), 1)
    assert (rows[1]["d"], rows[1]["h"]) == (dt.date(2023, 12, 31), 23)
    assert rows[0]["t"] == dt.datetime(2024, 1, 1, 23, 59, 59) and rows[1]["t"] is None
    assert rows[0]["k"] is None and rows[1]["k"] == dt.datetime(2023, 12, 31, 23, 59, 59, 999999)


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from pyspark.sql import functions as F

    from plumage.plans import hashtag_reports, timeline_reports

    def rows(job):
        df = job(spark, data_dir)
        ts = [c for c, t in df.dtypes if t.startswith("timestamp")]
        out = df.select(*[F.unix_micros(c).alias(c) if c in ts else F.col(c) for c in df.columns])
        return sorted(map(str, out.collect()))

    jobs = [hashtag_reports.hashtag_daily_trends, timeline_reports.posting_hour_profile,
            timeline_reports.late_arrivals]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = [rows(j) for j in jobs]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert [rows(j) for j in jobs] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

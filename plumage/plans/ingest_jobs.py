"""Ingest jobs over stored account lists, cursors, API pages and raw landed lines."""

from __future__ import annotations

import datetime as dt
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import fetch_times, ingest, schema_drift
from plumage.plans.sql_parts import (
    CURRENT_CURSOR,
    ELEMENTS,
    FETCHES,
    PAGES,
    TRACKED,
    body_string,
    cursor_ts,
    iso_ts,
    stamp_ts,
    trimmed,
)
from plumage.functions.times import iso_utc_text
from plumage.runtime import complete_folders, fresh_dir
from plumage.schema import LANDED_TWEET
from plumage.sources.increments import increment_folder
from plumage.sources.landing import MANIFEST, land_lines, landed_files, manifest_root, read_manifest
from plumage.sources.pages import parse_pages
from plumage.sources.raw import folder_of, path_parts
from plumage.sources.tables import read_table, timeline

LANDED_RESULT = ("id string, author_id string, text string, lang string, created_at string, ingested_at_int bigint, "
                 "folder string")
DEFAULT_START = dt.datetime(2024, 3, 31, 0, 0, 0)


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_pages(read_table(spark, data_dir, "api_pages"))


def tracked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracked account ids per environment from the stored comma-separated lists."""
    return ingest.tracked_accounts(read_table(spark, data_dir, "account_lists"))


def bookmark_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored cursor value: parsed UTC time, status (ok, trimmed, empty, invalid) and whether
    current.
    """
    return ingest.bookmark_validation(read_table(spark, data_dir, "bookmarks"))


def fetch_starts(spark: SparkSession, data_dir: str, default_start: dt.datetime = DEFAULT_START,
                 env: str = "prod") -> DataFrame:
    """Start time of each tracked prod account's next fetch: its cursor, the default, or null when
    invalid.
    """
    accounts = ingest.tracked_accounts(read_table(spark, data_dir, "account_lists"))
    return ingest.fetch_starts(accounts, read_table(spark, data_dir, "bookmarks"),
                               _utc(default_start), env)


def _utc(ts: dt.datetime) -> dt.datetime:
    """A naive UTC time as an aware one, so Spark does not read it in the local zone."""
    return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet returned in usable stored pages, with page id, account, page number and
    position.
    """
    return ingest.unnest_pages(_pages(spark, data_dir))


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable page with an oldest id, named as the landing file the loader gives it."""
    return ingest.page_manifest(_pages(spark, data_dir))


def fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed fetch with the page, status and error where it stopped ('incomplete' when paging
    stopped early).
    """
    return ingest.fetch_failures(_pages(spark, data_dir))


def fetch_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader run hour: fetches, failed fetches, stored pages and distinct tweets returned."""
    return ingest.fetch_run_summary(_pages(spark, data_dir))


def fetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time ranges of each account that no successful fetch covered, to be loaded again."""
    return fetch_times.fetch_gaps(_pages(spark, data_dir))


def fetch_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: how long after their creation tweets were first fetched."""
    return fetch_times.fetch_latency(_pages(spark, data_dir), timeline(spark, data_dir))


def request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loader run: how long requests took, and how long the rate limit kept accounts waiting."""
    return fetch_times.request_latency(
        read_table(spark, data_dir, "api_pages"), read_table(spark, data_dir, "page_responses"))


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked prod account: landed rows and tweets, newest tweet, current cursor and whether
    fetched.
    """
    return ingest.account_coverage(
        ingest.tracked_accounts(read_table(spark, data_dir, "account_lists")),
        timeline(spark, data_dir),
        read_table(spark, data_dir, "bookmarks"),
        read_table(spark, data_dir, "api_pages"),
    )


def tweets_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows created at or after their account's current cursor."""
    return ingest.tweets_since_cursor(timeline(spark, data_dir), read_table(spark, data_dir, "bookmarks"))


def landing_path_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Environment, the five landing folder levels and the file name of every raw line."""
    lines = read_table(spark, data_dir, "landed_lines")
    return lines.select("line_id", *path_parts(F.col("source_path")))


def new_landing_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing folders of raw lines that the catalogued timeline does not hold yet."""
    lines = read_table(spark, data_dir, "landed_lines")
    per_folder = lines.groupBy(folder_of(F.col("source_path")).alias("folder")).agg(
        F.count_distinct("source_path").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    known = timeline(spark, data_dir).select(
        F.concat(F.lit("prod/timeline/"), F.concat_ws("/", "partition_0", "partition_1", "partition_2",
                                                      "partition_3", "partition_4")).alias("folder")
    ).distinct()
    return per_folder.join(known, "folder", "left_anti")


def landed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf field path across the raw landed lines with one type (conflicts read as string).

    """
    return schema_drift.landed_schema(read_table(spark, data_dir, "landed_lines"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing folder: fields added, expected fields retyped, and core fields missing."""
    return schema_drift.schema_drift(read_table(spark, data_dir, "landed_lines"))


def schema_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw lines under the merged schema of every load: new fields added, missing ones null."""
    return schema_drift.schema_merge(read_table(spark, data_dir, "landed_lines"))


# ----- jobs that write -----

def cursor_root(root: str, env: str) -> str:
    return f"{root.rstrip('/')}/{env}/meta/cursors"


def write_cursor_snapshot(cursors: DataFrame, root: str, env: str, run_id: str) -> str:
    """Write cursors as the snapshot of a run; a repeated run replaces its own."""
    path = f"{cursor_root(root, env)}/snapshot={run_id}"
    cursors.withColumn("written_at", F.current_timestamp()).write.mode("overwrite").parquet(path)
    return path


def read_latest_cursors(spark: SparkSession, root: str, env: str = "prod") -> DataFrame | None:
    """The newest complete cursor snapshot, or None when there is none."""
    snapshots = complete_folders(spark, cursor_root(root, env))
    return spark.read.parquet(snapshots[-1]) if snapshots else None


def stored_cursors(bookmarks: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """All cursors written so far, those of the newest snapshot included, in the layout of ``bookmarks``."""
    known = bookmarks.select("user_id", "bookmark", "written_at")
    if snapshot is None:
        return known
    return known.unionByName(snapshot.filter(F.col("cursor_ts").isNotNull()).select(
        "user_id", iso_utc_text("cursor_ts").alias("bookmark"), "written_at"))


def land_timelines_run(spark: SparkSession, api_pages: DataFrame, bookmarks: DataFrame, root: str,
                       env: str = "prod", default_start: dt.datetime = DEFAULT_START,
                       page_size: int = 100, run_id: str | None = None) -> DataFrame:
    """Land the tweets of successful fetches once, quarantine bad pages, then advance cursors.

    Returns the tweets that this run has landed.  A run lands as a whole, by one
    write to the manifest, which also tells later runs which ids are there.
    Cursors start from the newest snapshot and move last.  So a run can be
    repeated after a crash at any step, under the same or another ``run_id``.
    """
    ingest.check_page_size(page_size)
    if env is None or default_start is None:
        raise ValueError("env and default start are required")
    if not api_pages.filter("user_id IS NULL OR start_time IS NULL").isEmpty():
        raise ValueError("an account id and a start time are required")
    run_id, root = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f"), root.rstrip("/")
    pages = parse_pages(api_pages).persist()
    try:
        # Landing and quarantine are independent; cursors move only after both succeeded.
        def quarantine():
            ingest.unusable_pages(pages).write.mode("overwrite").parquet(f"{root}/{env}/quarantine/pages/run_id={run_id}")

        def land():
            return land_lines(ingest.landed_tweets(pages, env, read_manifest(spark, root, env)), root, env)

        run = inheritable_thread_target(spark)
        with ThreadPoolExecutor(max_workers=2) as pool:
            landing, aside = pool.submit(run(land)), pool.submit(run(quarantine))
            number = landing.result()
            aside.result()
        stored = stored_cursors(bookmarks, read_latest_cursors(spark, root, env))
        write_cursor_snapshot(ingest.advance_cursors(pages, stored, _utc(default_start)), root, env, run_id)
    finally:
        pages.unpersist()
    files = landed_files(spark.read.schema(MANIFEST).parquet(increment_folder(manifest_root(root, env), number)))
    if not files:
        return spark.createDataFrame([], LANDED_RESULT)
    folder = F.regexp_extract(F.col("_metadata.file_path"), rf"({re.escape(env)}/timeline(?:/\d+){{5}})/[^/]*$", 1)
    return spark.read.schema(LANDED_TWEET).json(files).select(
        "id", "author_id", "text", "lang", "created_at", "ingested_at_int", folder.alias("folder"))


def land_timelines(spark: SparkSession, data_dir: str, env: str = "prod",
                   default_start: dt.datetime = DEFAULT_START, page_size: int = 100) -> DataFrame:
    """Land the stored pages' tweets into a fresh landing area and return what was landed."""
    root = fresh_dir(spark, "landing")
    return land_timelines_run(spark, read_table(spark, data_dir, "api_pages"),
                              read_table(spark, data_dir, "bookmarks"), root, env, default_start, page_size)


def advance_cursors(spark: SparkSession, data_dir: str, env: str = "prod") -> DataFrame:
    """Compute cursors after the logged runs, write them as a new snapshot, read it back."""
    root = fresh_dir(spark, "cursors")
    cursors = ingest.advance_cursors(_pages(spark, data_dir), read_table(spark, data_dir, "bookmarks"))
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    write_cursor_snapshot(cursors, root, env, run_id)
    return read_latest_cursors(spark, root, env).drop("written_at")


def raw_scan_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan raw lines with the declared schema; corrupt ones go to a quarantine folder."""
    from plumage.sources.raw import scan_lines

    fields = ["line_id", "source_path", "corrupt", "id", "author_id", "lang", "ingested_at_int"]
    scanned = scan_lines(read_table(spark, data_dir, "landed_lines")).select(
        *fields, F.when(F.col("corrupt"), F.col("line")).alias("line")).persist()
    work = fresh_dir(spark, "raw-scan")
    scanned.filter("corrupt").select("line_id", "source_path", "line").write.mode(
        "errorifexists").parquet(f"{work}/quarantine")
    scanned.select(*fields).write.mode("errorifexists").parquet(f"{work}/scanned")
    scanned.unpersist()
    return spark.read.parquet(f"{work}/scanned")


# ----- the results stated in DuckDB SQL, over the tables registered as views -----

TRACKED_ACCOUNTS_SQL = f"SELECT env, user_id FROM {TRACKED}"

BOOKMARK_VALIDATION_SQL = (
    f"SELECT user_id, written_at AT TIME ZONE 'UTC' AS written_at, bookmark, {cursor_ts('bookmark')} AS parsed, "
    f"CASE WHEN {cursor_ts('bookmark', trim=False)} IS NOT NULL THEN 'ok' "
    f"WHEN {cursor_ts('bookmark')} IS NOT NULL THEN 'trimmed' WHEN {trimmed('bookmark')} = '' THEN 'empty' "
    f"ELSE 'invalid' END AS status, "
    f"written_at = max(written_at) OVER (PARTITION BY user_id) AS is_current FROM bookmarks"
)

FETCH_STARTS_SQL = (
    f"SELECT t.user_id, CASE WHEN c.user_id IS NULL THEN TIMESTAMP '2024-03-31 00:00:00' ELSE c.cts END "
    f"AS start_time, CASE WHEN c.user_id IS NULL THEN 'missing' WHEN c.cts IS NOT NULL THEN 'ok' "
    f"ELSE 'invalid' END AS bookmark_status FROM (SELECT user_id FROM {TRACKED} WHERE env = 'prod') AS t "
    f"LEFT JOIN {CURRENT_CURSOR} AS c USING (user_id)"
)

LANDING_PATH_PARTITIONS_SQL = (
    "SELECT line_id, split_part(source_path, '/', 1) AS env, split_part(source_path, '/', 3) AS partition_0, "
    "split_part(source_path, '/', 4) AS partition_1, split_part(source_path, '/', 5) AS partition_2, "
    "split_part(source_path, '/', 6) AS partition_3, split_part(source_path, '/', 7) AS partition_4, "
    "regexp_extract(source_path, '[^/]*$') AS file_name FROM landed_lines"
)

NEW_LANDING_FOLDERS_SQL = (
    "SELECT folder, count(DISTINCT source_path) AS files, count(*) AS lines FROM "
    "(SELECT regexp_replace(source_path, '/[^/]*$', '') AS folder, source_path FROM landed_lines) "
    "WHERE folder NOT IN (SELECT DISTINCT 'prod/timeline/' || concat_ws('/', partition_0, partition_1, "
    "partition_2, partition_3, partition_4) FROM timeline) GROUP BY folder"
)

TWEETS_SINCE_CURSOR_SQL = (
    f"SELECT DISTINCT t.id, t.author_id, {iso_ts('t.created_at')} AS created_ts, c.cts AS cursor_ts, "
    f"t.ingested_at_int FROM timeline AS t JOIN {CURRENT_CURSOR} AS c ON t.author_id = c.user_id "
    f"WHERE c.cts IS NOT NULL AND {iso_ts('t.created_at')} >= c.cts"
)

ACCOUNT_COVERAGE_SQL = (
    f"SELECT t.user_id, coalesce(a.timeline_rows, 0) AS timeline_rows, coalesce(a.tweets, 0) AS tweets, "
    f"a.last_created, c.cts AS cursor_ts, f.user_id IS NOT NULL AS fetched "
    f"FROM (SELECT user_id FROM {TRACKED} WHERE env = 'prod') AS t "
    f"LEFT JOIN (SELECT author_id AS user_id, count(*) AS timeline_rows, count(DISTINCT id) AS tweets, "
    f"max({iso_ts('created_at')}) AS last_created FROM timeline GROUP BY 1) AS a USING (user_id) "
    f"LEFT JOIN {CURRENT_CURSOR} AS c USING (user_id) "
    f"LEFT JOIN (SELECT DISTINCT user_id FROM api_pages) AS f USING (user_id)"
)

UNNEST_PAGES_SQL = (
    "SELECT page_id, user_id, page_no, CAST(position AS INTEGER) AS position, "
    "json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.author_id') AS author_id, "
    "json_extract_string(e, '$.created_at') AS created_at, json_extract_string(e, '$.lang') AS lang, "
    f"json_extract_string(e, '$.text') AS text FROM {ELEMENTS}"
)

PAGE_MANIFEST_SQL = (
    f"SELECT page_id, user_id, page_no, 'timeline_' || user_id || '_' || {body_string('$.meta.oldest_id')} "
    f"|| '_' || coalesce({body_string('$.meta.newest_id')}, '') || '.json' AS file_name, "
    f"TRY_CAST({body_string('$.meta.result_count')} AS BIGINT) AS result_count FROM {PAGES} "
    f"WHERE usable AND {body_string('$.meta.oldest_id')} IS NOT NULL"
)

_ERR = (
    f"(CASE WHEN is_object AND {body_string('$.title')} IS NOT NULL THEN {body_string('$.title')} "
    f"ELSE 'unparseable body' END)"
)

FETCH_FAILURES_SQL = (
    f"WITH p AS {PAGES}, f AS {FETCHES}, "
    f"bad AS (SELECT user_id, start_time, run_hour, min(page_no) AS failed_page_no FROM p WHERE NOT usable "
    f"GROUP BY ALL), first_bad AS (SELECT b.user_id, b.start_time, b.run_hour, b.failed_page_no, "
    f"p.http_status, {_ERR} AS error, row_number() OVER (PARTITION BY b.user_id, b.start_time, b.run_hour "
    f"ORDER BY p.http_status, {_ERR}) AS rn FROM bad AS b JOIN p ON p.user_id = b.user_id "
    f"AND p.start_time = b.start_time AND p.run_hour = b.run_hour AND p.page_no = b.failed_page_no) "
    f"SELECT f.user_id, f.start_time, f.run_hour, CAST(fb.failed_page_no AS INTEGER) AS failed_page_no, "
    f"CAST(fb.http_status AS INTEGER) AS http_status, coalesce(fb.error, 'incomplete') AS error "
    f"FROM f LEFT JOIN (SELECT * FROM first_bad WHERE rn = 1) AS fb ON f.user_id = fb.user_id "
    f"AND f.start_time = fb.start_time AND f.run_hour = fb.run_hour WHERE NOT (f.all_usable AND NOT f.more)"
)

FETCH_RUN_SUMMARY_SQL = (
    f"WITH f AS {FETCHES}, s AS (SELECT run_hour, count(*) AS fetches, "
    f"count(*) FILTER (WHERE NOT (all_usable AND NOT more)) AS failed_fetches, sum(pages) AS pages "
    f"FROM f GROUP BY run_hour), t AS (SELECT run_hour, count(DISTINCT json_extract_string(e, '$.id')) "
    f"AS tweets FROM {ELEMENTS} GROUP BY run_hour) "
    f"SELECT s.run_hour, s.fetches, s.failed_fetches, CAST(s.pages AS BIGINT) AS pages, "
    f"coalesce(t.tweets, 0) AS tweets FROM s LEFT JOIN t USING (run_hour)"
)

ADVANCE_CURSORS_SQL = (
    f"WITH f AS {FETCHES}, m AS (SELECT user_id, max(run_time) AS t FROM f WHERE all_usable AND NOT more "
    f"AND elements > 0 GROUP BY user_id), u AS (SELECT user_id FROM api_pages UNION SELECT user_id FROM bookmarks) "
    f"SELECT u.user_id, coalesce(m.t, c.cts) AS cursor_ts, m.t IS NOT NULL AS advanced FROM u "
    f"LEFT JOIN m USING (user_id) LEFT JOIN {CURRENT_CURSOR} AS c USING (user_id)"
)

LAND_TIMELINES_SQL = (
    f"WITH f AS {FETCHES}, e AS (SELECT x.*, f.run_time FROM {ELEMENTS} AS x JOIN f "
    f"ON x.user_id = f.user_id AND x.start_time = f.start_time AND x.run_hour = f.run_hour "
    f"WHERE f.all_usable AND NOT f.more), r AS (SELECT json_extract_string(e, '$.id') AS id, "
    f"json_extract_string(e, '$.author_id') AS author_id, json_extract_string(e, '$.text') AS text, "
    f"json_extract_string(e, '$.lang') AS lang, json_extract_string(e, '$.created_at') AS created_at, run_time "
    f"FROM e WHERE json_extract_string(e, '$.id') IS NOT NULL QUALIFY row_number() OVER "
    f"(PARTITION BY json_extract_string(e, '$.id') ORDER BY run_time, page_id, position) = 1) "
    f"SELECT id, author_id, text, lang, created_at, CAST(strftime(run_time, '%Y%m%d%H%M%S') AS BIGINT) "
    f"AS ingested_at_int, 'prod/timeline/' || year(run_time) || '/' || month(run_time) || '/' || day(run_time) "
    f"|| '/' || hour(run_time) || '/' || minute(run_time) AS folder FROM r"
)

_OBJECT_LINE = "(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)"

RAW_SCAN_QUARANTINE_SQL = (
    f"SELECT line_id, source_path, NOT {_OBJECT_LINE} AS corrupt, "
    f"CASE WHEN {_OBJECT_LINE} THEN json_extract_string(line, '$.id') END AS id, "
    f"CASE WHEN {_OBJECT_LINE} THEN json_extract_string(line, '$.author_id') END AS author_id, "
    f"CASE WHEN {_OBJECT_LINE} THEN json_extract_string(line, '$.lang') END AS lang, "
    f"CASE WHEN {_OBJECT_LINE} AND json_type(line, '$.ingested_at_int') IN ('BIGINT', 'UBIGINT') "
    "THEN CAST(json_extract(line, '$.ingested_at_int') AS BIGINT) END AS ingested_at_int "
    "FROM landed_lines WHERE line IS NOT NULL AND regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''"
)

FETCH_GAPS_SQL = (
    f"WITH f AS (SELECT * FROM (SELECT user_id, run_time AS e, all_usable AND NOT more AS ok, "
    f"CASE WHEN length(start_time) = 20 THEN {cursor_ts('start_time', trim=False)} END AS s FROM {FETCHES}) WHERE s < e), "
    "p AS (SELECT user_id, min(s) AS t FROM f GROUP BY user_id UNION SELECT user_id, max(e) FROM f GROUP BY user_id "
    "UNION SELECT user_id, s FROM f WHERE ok UNION SELECT user_id, e FROM f WHERE ok), "
    "r AS (SELECT user_id, t AS a, lead(t) OVER (PARTITION BY user_id ORDER BY t) AS z FROM p) "
    "SELECT user_id, a AS gap_start, z AS gap_end, (SELECT count(*) FROM f WHERE NOT f.ok AND f.user_id = r.user_id "
    "AND f.s < r.z AND f.e > r.a) AS failed_fetches FROM r WHERE z IS NOT NULL AND NOT EXISTS "
    "(SELECT 1 FROM f WHERE f.ok AND f.user_id = r.user_id AND f.s <= r.a AND f.e >= r.z)"
)

REQUEST_LATENCY_SQL = (
    "WITH q AS (SELECT date_trunc('hour', run_ts AT TIME ZONE 'UTC') AS h, http_status = 429 AS limited, "
    "epoch_us(received_at) - epoch_us(run_ts) AS took, epoch_us(received_at) AS a, epoch_us(rate_limit_reset) AS z "
    "FROM api_pages JOIN page_responses USING (page_id)), "
    "w AS (SELECT h, a, z FROM q WHERE limited AND z > a), p AS (SELECT h, a AS t FROM w UNION SELECT h, z FROM w), "
    "r AS (SELECT h, t, lead(t) OVER (PARTITION BY h ORDER BY t) AS n FROM p), "
    "b AS (SELECT h, sum(n - t) AS blocked FROM r WHERE n IS NOT NULL AND EXISTS "
    "(SELECT 1 FROM w WHERE w.h = r.h AND w.a <= r.t AND w.z >= r.n) GROUP BY h) "
    "SELECT h AS run_hour, count(*) AS requests, sum(took) / 1e6 AS total_s, quantile_disc(took, 0.5) / 1e6 AS median_s, "
    "max(took) / 1e6 AS max_s, sum(took) > 180000000 AS over_timeout, count(*) FILTER (limited) AS limited, "
    "coalesce(any_value(blocked), 0) / 1e6 AS blocked_s FROM q LEFT JOIN b USING (h) GROUP BY h"
)

FETCH_LATENCY_SQL = (
    f"WITH f AS {FETCHES}, a AS (SELECT x.user_id, json_extract_string(e, '$.id') AS id, f.run_time AS arrived, "
    f"{iso_ts("json_extract_string(e, '$.created_at')")} AS created FROM {ELEMENTS} AS x JOIN f ON x.user_id = f.user_id "
    "AND x.start_time = f.start_time AND x.run_hour = f.run_hour WHERE f.all_usable AND NOT f.more UNION ALL "
    f"SELECT author_id, id, {stamp_ts('ingested_at_int')}, {iso_ts('created_at')} FROM timeline), "
    "d AS (SELECT user_id, epoch_us(arrived) - epoch_us(created) AS d FROM a WHERE id IS NOT NULL AND arrived IS NOT NULL "
    "AND created IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id, id ORDER BY arrived, created DESC) = 1), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY d) AS i, count(*) OVER (PARTITION BY user_id) AS n FROM d) "
    "SELECT user_id, count(*) AS tweets, min(d) FILTER (100 * i >= 50 * n) / 1e6 AS median_s, "
    "min(d) FILTER (100 * i >= 95 * n) / 1e6 AS p95_s, max(d) / 1e6 AS max_s FROM o GROUP BY user_id"
)

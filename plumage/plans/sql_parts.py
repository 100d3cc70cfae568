"""Fragments of the DuckDB SQL that states what several jobs return.

These statements are independent restatements of the jobs, used to test
them over the same tables registered as views.  They compute the flat answer
directly (no Spark helpers), so a shared mistake is unlikely.
"""

from __future__ import annotations

from plumage.functions.sentiment import LEXICON, NOT_SUPPORTED

ISO_RE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)$"
)
CURSOR_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"


def iso_ts(c: str) -> str:
    """ISO-8601 text with a Z or +/-hh:mm offset as a naive UTC timestamp, else null."""
    frac = f"CAST(rpad(substr(regexp_extract({c}, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)"
    offset = (
        f"CASE WHEN right({c}, 1) = 'Z' THEN 0 ELSE "
        f"(CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({c}, -5, 2) AS INTEGER) * 60 + CAST(substr({c}, -2, 2) AS INTEGER)) END"
    )
    return (
        f"(CASE WHEN regexp_full_match({c}, '{ISO_RE}') THEN "
        f"try_strptime(substr({c}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({frac}) "
        f"- to_minutes(CAST({offset} AS BIGINT)) END)"
    )


def trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def cursor_ts(c: str, trim: bool = True) -> str:
    """A stored cursor text (trimmed by default) read as UTC, else null."""
    t = trimmed(c) if trim else c
    frac = f"CAST(rpad(substr(regexp_extract({t}, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{CURSOR_RE}') THEN "
        f"try_strptime(substr({t}, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_microseconds({frac}) END)"
    )


def stamp_ts(c: str) -> str:
    return f"try_strptime(CAST({c} AS VARCHAR), '%Y%m%d%H%M%S')"


def fold(c: str) -> str:
    return f"lower(nfc_normalize({c}))"


def _word(lang: str, which: int) -> str:
    return "CASE " + lang + " " + " ".join(
        f"WHEN '{lg}' THEN '{words[which]}'" for lg, words in LEXICON.items()
    ) + " END"


def hits(text: str, lang: str, which: int) -> str:
    toks = f"regexp_extract_all(lower({text}), '\\p{{L}}+')"
    return f"len(list_filter({toks}, lambda x: x = ({_word(lang, which)})))"


def label(text: str = "text", lang: str = "lang") -> str:
    """The lexicon label; counts are recomputed inline to keep it one expression."""
    p, n = hits(text, lang, 0), hits(text, lang, 1)
    langs = ", ".join(f"'{lg}'" for lg in LEXICON)
    return (
        f"(CASE WHEN {lang} IS NULL OR {lang} NOT IN ({langs}) THEN '{NOT_SUPPORTED}' "
        f"WHEN {text} IS NULL THEN NULL "
        f"WHEN {p} + {n} = 0 THEN 'NEUTRAL' "
        f"WHEN 2 * least({p}, {n}) >= greatest({p}, {n}) - least({p}, {n}) THEN 'MIXED' "
        f"WHEN {p} > {n} THEN 'POSITIVE' ELSE 'NEGATIVE' END)"
    )


LATEST = "(SELECT * FROM timeline QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingested_at_int DESC) = 1)"


TRACKED = (
    "(SELECT DISTINCT env, u AS user_id FROM (SELECT env, "
    + trimmed("x.item")
    + " AS u FROM account_lists, unnest(string_split(user_ids, ',')) AS x(item)) WHERE u <> '')"
)

CURRENT_CURSOR = (
    "(SELECT user_id, bookmark, " + cursor_ts("bookmark") + " AS cts FROM bookmarks "
    "QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY written_at DESC) = 1)"
)

_OBJ = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"


def body_string(path: str) -> str:
    return f"(CASE WHEN json_valid(body) THEN json_extract_string(body, '{path}') END)"


PAGES = (
    "(SELECT *, date_trunc('hour', run_ts AT TIME ZONE 'UTC') AS run_hour, "
    f"(http_status = 200 AND {_OBJ}) AS usable, {_OBJ} AS is_object, "
    f"{body_string('$.meta.next_token')} AS next_token, "
    "(CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' "
    "THEN CAST(json_array_length(body, '$.data') AS BIGINT) ELSE 0 END) AS n_data FROM api_pages)"
)

FETCHES = (
    f"(SELECT user_id, start_time, run_hour, date_trunc('second', min(run_ts AT TIME ZONE 'UTC')) AS run_time, "
    "bool_and(usable) AS all_usable, count(*) AS pages, sum(CASE WHEN usable THEN n_data ELSE 0 END) AS elements, "
    "max(page_no) AS last_no, arg_max(next_token IS NOT NULL, page_no * 2 + CAST(next_token IS NOT NULL AS INTEGER)) "
    f"AS more FROM {PAGES} GROUP BY user_id, start_time, run_hour)"
)

ELEMENTS = (
    "(SELECT p.page_id, p.user_id, p.page_no, p.start_time, p.run_hour, x.i AS position, "
    "json_extract(p.body, '$.data[' || x.i || ']') AS e "
    f"FROM {PAGES} AS p, unnest(range(CASE WHEN p.usable THEN p.n_data ELSE 0 END)) AS x(i))"
)

"""Time parsing that never raises and never depends on the session time zone.

ANSI mode makes ``to_timestamp`` raise on bad text, and ``to_date`` or
``hour`` follow the session time zone.  The helpers here validate the text
with a regular expression, build the instant with ``try_make_timestamp`` in an
explicit zone, and derive UTC days and hours from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss, optional fraction, then Z or a +/-hh:mm offset.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?"
    r"(Z|[+-](?:0\d|1[0-7]):[0-5]\d|[+-]18:00)\z"
)
# Stored cursor values: yyyy-MM-ddTHH:mm:ss, optional fraction, trailing Z.
CURSOR_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z)\z"

_WHITESPACE_EDGES = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _instant(text: Column, pattern: str, with_zone: bool) -> Column:
    """Build the instant from a text already known to match ``pattern``.

    One regular expression validates the text; after that every field sits at
    a fixed position, so the parts are plain substrings.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    if with_zone:
        zone_len = F.when(text.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
        zone = F.when(text.endswith("Z"), F.lit("UTC")).otherwise(F.substring(text, -6, 6))
    else:
        zone_len, zone = F.lit(1), F.lit("UTC")
    # Digits between the '.' at position 20 and the zone; empty when there is no fraction.
    frac_len = F.length(text) - zone_len - 20
    digits = F.substring(text, F.lit(21), F.least(frac_len, F.lit(6)))
    fraction = F.rpad(F.when(frac_len > 0, digits).otherwise(F.lit("")), 6, "0")
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), fraction).cast("decimal(8,6)")
    built = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, zone)
    return F.when(text.rlike(pattern), built)


def iso_instant(c) -> Column:
    """``created_at`` text read as a UTC instant, or null when it does not read."""
    return _instant(_col(c), ISO_PATTERN, with_zone=True)


def trim_space(c) -> Column:
    """Strip leading and trailing white space of any kind, newlines included."""
    return F.regexp_replace(_col(c), _WHITESPACE_EDGES, "")


def cursor_instant(c, trim: bool = True) -> Column:
    """A stored cursor value read as UTC, after trimming white space by default."""
    text = trim_space(c) if trim else _col(c)
    return _instant(text, CURSOR_PATTERN, with_zone=False)


def stamp_instant(c) -> Column:
    """A ``yyyyMMddHHmmss`` landing stamp read as a UTC instant; null when it is no valid time."""
    n = _col(c).cast("long")

    def digits(scale: int, width: int) -> Column:
        return (F.floor(n / scale) % width).cast("int")

    built = F.try_make_timestamp(
        digits(10**10, 10_000), digits(10**8, 100), digits(10**6, 100),
        digits(10**4, 100), digits(100, 100), (n % 100).cast("decimal(8,6)"), F.lit("UTC"),
    )
    return F.when((n >= 10**13) & (n < 10**14), built)


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day 0..23 of an instant in UTC."""
    micros_of_day = F.pmod(F.unix_micros(_col(ts)), F.lit(86_400_000_000))
    return F.floor(micros_of_day / 3_600_000_000).cast("int")


def utc_hour_start(ts) -> Column:
    """The instant at the start of the UTC hour holding ``ts``."""
    hours = F.floor(F.unix_micros(_col(ts)) / 3_600_000_000)
    return F.timestamp_micros(hours * 3_600_000_000)


def iso_weekday(day) -> Column:
    """Weekday of a date: 1 for Monday to 7 for Sunday."""
    return (F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1).cast("int")


def run_stamp(ts) -> Column:
    """An instant as the ``yyyyMMddHHmmss`` number used for landing stamps (UTC)."""
    t = _col(ts)
    day = utc_date(t)
    micros = F.pmod(F.unix_micros(t), F.lit(86_400_000_000))
    secs = F.floor(micros / 1_000_000)
    hhmmss = (F.floor(secs / 3600) * 10000 + F.floor(F.pmod(secs, 3600) / 60) * 100 + F.pmod(secs, 60))
    return (
        (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long") * 1_000_000
        + hhmmss.cast("long")
    )


def run_folder(ts, prefix: str) -> Column:
    """``prefix`` followed by the UTC year/month/day/hour/minute of ``ts``, unpadded."""
    t = _col(ts)
    day = utc_date(t)
    secs = F.floor(F.pmod(F.unix_micros(t), F.lit(86_400_000_000)) / 1_000_000)
    return F.concat(
        F.lit(prefix),
        F.concat_ws(
            "/",
            F.year(day).cast("string"),
            F.month(day).cast("string"),
            F.dayofmonth(day).cast("string"),
            F.floor(secs / 3600).cast("string"),
            F.floor(F.pmod(secs, 3600) / 60).cast("string"),
        ),
    )


def truncate_to_second(ts) -> Column:
    return F.timestamp_seconds(F.unix_seconds(_col(ts)))


def iso_utc_text(ts) -> Column:
    """An instant as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, whatever the session time zone."""
    t = _col(ts)
    day = utc_date(t)
    secs = F.floor(F.pmod(F.unix_micros(t), F.lit(86_400_000_000)) / 1_000_000).cast("int")

    def two(x):
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"), F.lit("T"),
        two(F.floor(secs / 3600)), F.lit(":"), two(F.floor(F.pmod(secs, 3600) / 60)), F.lit(":"),
        two(F.pmod(secs, 60)), F.lit("Z"),
    )

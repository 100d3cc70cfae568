"""Declared schemas of the timeline, API pages and the five output tables.

The timeline is nested JSON as the timeline API returns it.  Readers always
use these declarations instead of inference: the JSON writer omits null
fields, and inference would drift from load to load.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


HASHTAG = _fields(("start", _L), ("end", _L), ("tag", _S))
ANNOTATION = _fields(
    ("start", _L), ("end", _L), ("probability", _D), ("type", _S), ("normalized_text", _S)
)
MENTION = _fields(("start", _L), ("end", _L), ("username", _S), ("id", _S))
IMAGE = _fields(("url", _S), ("width", _L), ("height", _L))
URL = _fields(
    ("start", _L),
    ("end", _L),
    ("url", _S),
    ("expanded_url", _S),
    ("display_url", _S),
    ("title", _S),
    ("description", _S),
    ("unwound_url", _S),
    ("status", _L),
    ("images", T.ArrayType(IMAGE)),
)
ENTITIES = _fields(
    ("hashtags", T.ArrayType(HASHTAG)),
    ("annotations", T.ArrayType(ANNOTATION)),
    ("mentions", T.ArrayType(MENTION)),
    ("urls", T.ArrayType(URL)),
)

# One returned tweet, as in the API response and the landed JSON lines.
TWEET = _fields(
    ("id", _S),
    ("text", _S),
    ("lang", _S),
    ("author_id", _S),
    ("created_at", _S),
    ("entities", ENTITIES),
)

PARTITION_COLUMNS = ["partition_0", "partition_1", "partition_2", "partition_3", "partition_4"]

# A landed line: a tweet plus the landing stamp.
LANDED_TWEET = T.StructType(TWEET.fields + [T.StructField("ingested_at_int", _L, True)])

# The catalogued timeline: landed lines plus the five landing folder levels.
TIMELINE = _fields(
    ("id", _S),
    ("text", _S),
    ("lang", _S),
    ("author_id", _S),
    ("created_at", _S),
    ("ingested_at_int", _L),
    ("entities", ENTITIES),
    *[(p, _S) for p in PARTITION_COLUMNS],
)

# Body of one API response page.
PAGE_META = _fields(
    ("oldest_id", _S), ("newest_id", _S), ("result_count", _L), ("next_token", _S)
)
PAGE_BODY = _fields(
    ("data", T.ArrayType(TWEET)),
    ("meta", PAGE_META),
    ("title", _S),
    ("detail", _S),
    ("status", _L),
)

# Output tables.  Names, including the misspelt ``url_desciption``, are the
# published layout of the entity tables.
HASHTAGS_OUT = T.StructType(
    [
        T.StructField("tweet_id", _S),
        T.StructField("author_id", _S),
        T.StructField("ingested_at_int", _L),
        T.StructField("index", T.IntegerType()),
        T.StructField("hashtags", _S),
        T.StructField("id", _S),
    ]
)
ANNOTATIONS_OUT = T.StructType(
    [
        T.StructField("tweet_id", _S),
        T.StructField("author_id", _S),
        T.StructField("ingested_at_int", _L),
        T.StructField("index", T.IntegerType()),
        T.StructField("annotation_type", _S),
        T.StructField("normalized_text", _S),
        T.StructField("id", _S),
    ]
)
MENTIONS_OUT = T.StructType(
    [
        T.StructField("tweet_id", _S),
        T.StructField("author_id", _S),
        T.StructField("ingested_at_int", _L),
        T.StructField("index", T.IntegerType()),
        T.StructField("mentioned_username", _S),
        T.StructField("mentioned_userid", _S),
        T.StructField("id", _S),
    ]
)
URLS_OUT = T.StructType(
    [
        T.StructField("tweet_id", _S),
        T.StructField("author_id", _S),
        T.StructField("ingested_at_int", _L),
        T.StructField("index", T.IntegerType()),
        T.StructField("url", _S),
        T.StructField("expanded_url", _S),
        T.StructField("display_url", _S),
        T.StructField("url_title", _S),
        T.StructField("url_desciption", _S),
        T.StructField("unwound_url", _S),
        T.StructField("url_status", _L),
        T.StructField("id", _S),
    ]
)
TWEETS_SENT_OUT = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("text", _S),
        T.StructField("lang", _S),
        T.StructField("author_id", _S),
        T.StructField("sentiment", _S),
        T.StructField("created_at_new", T.TimestampType()),
    ]
)

OUTPUT_SCHEMAS = {
    "hashtags": HASHTAGS_OUT,
    "annotations": ANNOTATIONS_OUT,
    "mentions": MENTIONS_OUT,
    "urls": URLS_OUT,
    "tweets_sent": TWEETS_SENT_OUT,
}


def ddl(dtype: T.DataType) -> str:
    """Type text accepted by SQL casts, with field names quoted (``end`` is a keyword)."""
    if isinstance(dtype, T.StructType):
        return "struct<" + ",".join(f"`{f.name}`:{ddl(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, T.ArrayType):
        return f"array<{ddl(dtype.elementType)}>"
    return dtype.simpleString()

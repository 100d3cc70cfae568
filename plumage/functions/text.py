"""Text helpers: hashtag folding and link domains."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfc(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None or v.isascii():
            return v
        return unicodedata.normalize("NFC", v)

    return values.map(one, na_action="ignore")


# Spark has no Unicode normalisation function, so NFC runs in an Arrow-batched
# Python UDF.  ASCII values, the vast majority, are passed through untouched.
nfc = F.pandas_udf(_nfc, T.StringType())


def fold_tag(c) -> Column:
    """A hashtag folded for comparison: NFC-normalised, then lower-cased."""
    return F.lower(nfc(_col(c)))


def url_domain(c) -> Column:
    """Host of a URL: text after the first '://' up to '/', ':', '?' or '#',
    lower-cased, one leading 'www.' removed; null without '://'."""
    u = _col(c)
    rest = F.substring(u, F.instr(u, "://") + 3, 1 << 30)
    host = F.lower(F.regexp_extract(rest, r"^([^/:?#]*)", 1))
    return F.when(F.instr(u, "://") > 0, F.regexp_replace(host, r"^www\.", ""))


def _nfc_arrays(values: pd.Series) -> pd.Series:
    def one(arr):
        if arr is None:
            return None
        return [
            v if v is None or v.isascii() else unicodedata.normalize("NFC", v) for v in arr
        ]

    return values.map(one, na_action="ignore")


nfc_array = F.pandas_udf(_nfc_arrays, T.ArrayType(T.StringType()))


def fold_tags(tags) -> Column:
    """Fold every tag of an array of tags (NFC, then lower-case), keeping order."""
    return F.transform(nfc_array(_col(tags)), lambda t: F.lower(t))

"""Staging: the flat sales feed trimmed, typed and renamed, one row per feed row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.cleaning import clean_text, parse_mdy_date, to_money, to_rating
from starmart.model import DATE_COLUMNS, MONEY_COLUMNS, RATING_COLUMNS, STAGING_NAMES


def staging_columns(feed: DataFrame) -> dict:
    """Cleaned expression of every staging column, keyed by staging name."""
    types = {f.name: f.dataType for f in feed.schema.fields}
    out = {}
    for name in STAGING_NAMES:
        source = "id" if name == "sale_id" else name
        value = F.col(source)
        if isinstance(types[source], T.StringType):
            value = clean_text(value)
        if name in DATE_COLUMNS:
            value = parse_mdy_date(value)
        elif name in MONEY_COLUMNS:
            value = to_money(value)
        elif name in RATING_COLUMNS:
            value = to_rating(value)
        out[name] = value
    return out


def clean_feed(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Staging rows from the 50-column feed: one projection, nothing dropped.

    Strings lose U+0020 spaces at both ends and blanks become NULL; the three
    dates are parsed from ``M/d/yyyy``; money becomes decimal(14,2) and the
    rating decimal(4,2), rounded half away from zero. ``keep`` names extra
    feed columns carried through unchanged (for example ``source_path``).
    """
    cols = staging_columns(feed)
    extra = [F.col(c) for c in (keep or [])]
    return feed.select(*[v.alias(k) for k, v in cols.items()], *extra)

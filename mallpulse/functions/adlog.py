"""Parsing and encoding of ad-click topic lines ``<ts> <area> <city> <user> <ad>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numeric import utc_day_of_millis

FIELD_NAMES = ["ts", "area", "city", "user_id", "ad_id"]

# Epoch milliseconds: an optional minus sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"


def strip_one_cr(value: Column) -> Column:
    """Drop a single trailing carriage return."""
    return F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(value)


def line_fields(value: Column) -> Column:
    """The line's fields, split on single spaces, empty items kept."""
    return F.split(strip_one_cr(value), " ", -1)


def is_valid_line(fields: Column) -> Column:
    """At least five fields, the first five non-empty, the first an in-range BIGINT."""
    first = F.get(fields, 0)
    ok = F.size(fields) >= 5
    for i in range(5):
        ok = ok & (F.get(fields, i) != "")
    ok = ok & first.rlike(INTEGER_TEXT) & first.try_cast("long").isNotNull()
    return F.coalesce(ok, F.lit(False))


def parsed_columns(fields: Column) -> list[Column]:
    """ts, day, area, city, user_id and ad_id from the split fields of a valid line."""
    ts = F.get(fields, 0).try_cast("long")
    return [
        ts.alias("ts"),
        utc_day_of_millis(ts).alias("day"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ad_id"),
    ]


def encode_line(ts: Column, area: Column, city: Column, user_id: Column, ad_id: Column) -> Column:
    """The topic line of a click: decimal ts and four texts joined by single spaces."""
    return F.concat_ws(" ", ts.cast("string"), area, city, user_id, ad_id)

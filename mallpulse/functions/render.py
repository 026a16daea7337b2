"""Rendering for the serving store: JSON top lists and composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ads_json(ranked: Column, key: str = "ad_id", value: str = "click_count") -> Column:
    """A blank-free JSON array of one-key objects, ``[{"1":7},{"3":2}]``.

    ``ranked`` is an array of structs already in rank order.
    """
    return F.to_json(F.transform(ranked, lambda x: F.create_map(x[key], x[value])))


def make_key(sep: str, *parts: Column) -> Column:
    """Join key parts with a separator."""
    return F.concat_ws(sep, *parts)


def split_key(key: Column, sep: str) -> Column:
    """The parts of a composite key, empty items kept."""
    return F.split(key, "\\Q" + sep + "\\E", -1)

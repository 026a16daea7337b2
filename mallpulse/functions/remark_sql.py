"""The city-share remark as aggregates callable from SQL.

``city_remark(city_name)`` aggregates raw click rows; it is a pandas
grouped aggregate, so a group's values meet in one task.  For large groups
use ``city_remark_counted(city_name, clicks)`` over a per-city histogram,
where a group holds one row per city.  ``city_remark_of(array)`` is a SQL
function over such a histogram collected into an array of
struct(city_name, clicks); it runs in the JVM with no Python at all:
``city_remark_of(collect_list(named_struct('city_name', c, 'clicks', n)))``.
Over raw click rows, :data:`CITY_REMARK_OF_ROWS` counts the names in a sketch that
merges partial counts, so that neither Python nor a gathered group is needed.
All give the text of :func:`mallpulse.functions.shares.city_remark`.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ..session import ship_code
from .shares import OTHER_LABEL


def _tenths_text(t: int) -> str:
    sign = "-" if t < 0 else ""
    t = abs(t)
    return f"{sign}{t // 10}.{t % 10}"


def remark_from_counts(hist: dict, leaders: int = 2, other_label: str = OTHER_LABEL):
    """The remark for a {city_name: clicks} histogram; None when it is empty."""
    total = sum(hist.values())
    if total <= 0:
        return None
    ranked = sorted(((math.floor(c / total * 1000 + 0.5), name) for name, c in hist.items()),
                    key=lambda tn: (-tn[0], tn[1].encode("utf-8")))
    top = ranked[:leaders]
    text = ",".join(f"{name}:{_tenths_text(t)}%" for t, name in top)
    if len(ranked) > leaders:
        text += f",{other_label}:{_tenths_text(1000 - sum(t for t, _ in top))}%"
    return text


def _histogram(names: pd.Series, counts: pd.Series | None = None) -> dict:
    """{city_name: clicks}; NULL names are skipped.  Groups are small, so a dict pass is cheapest."""
    hist: dict = {}
    weights = [1] * len(names) if counts is None else counts.tolist()
    for name, n in zip(names.tolist(), weights):
        if isinstance(name, str):
            hist[name] = hist.get(name, 0) + int(n)
    return hist


@pandas_udf(StringType())
def city_remark(names: pd.Series) -> str:
    """Remark of a group of raw city_name values."""
    return remark_from_counts(_histogram(names))


@pandas_udf(StringType())
def city_remark_counted(names: pd.Series, clicks: pd.Series) -> str:
    """Remark of a group of (city_name, clicks) histogram rows."""
    return remark_from_counts(_histogram(names, clicks))


# Tenths as text with one decimal, and the remark over a histogram array:
# shares floor(clicks / total * 1000 + 0.5), best first by share then name.
_TENTHS_TEXT = ("concat(CASE WHEN {t} < 0 THEN '-' ELSE '' END, CAST(abs({t}) DIV 10 AS STRING), '.', "
                "CAST(abs({t}) % 10 AS STRING))")

CITY_REMARK_OF_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION city_remark_of(cities ARRAY<STRUCT<city_name: STRING, clicks: BIGINT>>)
RETURNS STRING
RETURN transform(
  array(aggregate(cities, 0L, (acc, c) -> acc + c.clicks)),
  total -> transform(
    array(array_sort(transform(cities, c -> named_struct(
      'neg', -floor(CAST(c.clicks AS DOUBLE) / CAST(total AS DOUBLE) * 1000.0 + 0.5),
      'city_name', c.city_name,
      't', floor(CAST(c.clicks AS DOUBLE) / CAST(total AS DOUBLE) * 1000.0 + 0.5))))),
    ranked -> concat(
      array_join(transform(slice(ranked, 1, 2),
                           x -> concat(x.city_name, ':', {_TENTHS_TEXT.format(t="x.t")}, '%')), ','),
      CASE WHEN size(ranked) > 2
           THEN concat(',{OTHER_LABEL}:', {_TENTHS_TEXT.format(t="(1000 - aggregate(slice(ranked, 1, 2), 0L, (a, x) -> a + x.t))")}, '%')
           ELSE '' END)
  )[0]
)[0]
"""


#: City names that a group may have in :data:`CITY_REMARK_OF_ROWS`.  The sketch counts exactly while it has room for all.
MAX_CITIES = 10_000

CITY_REMARK_OF_COUNTS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION city_remark_of_counts(counts ARRAY<STRUCT<item: STRING, count: BIGINT>>, total BIGINT)
RETURNS STRING
RETURN CASE
  WHEN aggregate(counts, 0L, (sum, c) -> sum + c.count) <> total THEN CAST(raise_error('too many city names') AS STRING)
  WHEN total > 0 THEN city_remark_of(transform(counts, c -> named_struct('city_name', c.item, 'clicks', c.count)))
END
"""

#: The remark of a group of rows with a ``city_name``, as a SQL aggregate expression; more names than there is room for are an error.
CITY_REMARK_OF_ROWS = (f"city_remark_of_counts(approx_top_k(city_name, {MAX_CITIES}, {4 * MAX_CITIES}) FILTER (WHERE city_name IS NOT NULL), "
                       "count(city_name))")


def register_city_remark(spark: SparkSession) -> None:
    """Register the functions above for SQL."""
    ship_code()
    spark.udf.register("city_remark", city_remark)
    spark.udf.register("city_remark_counted", city_remark_counted)
    spark.sql(CITY_REMARK_OF_SQL)
    spark.sql(CITY_REMARK_OF_COUNTS_SQL)

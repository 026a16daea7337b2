"""The task conditions document and the cohort filters it declares.

The document is a JSON-like object whose keys may be unquoted, such as
``{startDate:"2026-03-05", endDate:"2026-03-25", startAge:"20", endAge:"50"}``.
A missing or empty value means unbounded.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.actions import is_category_click, id_items
from .cohort import CohortBounds

_UNQUOTED_KEY = re.compile(r'([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:')


def parse_conditions(text: str) -> dict:
    """Parse a conditions document, accepting unquoted keys."""
    return json.loads(_UNQUOTED_KEY.sub(r'\1"\2":', text.strip()))


def _value(doc: dict, key: str):
    v = doc.get(key)
    if v is None or (isinstance(v, str) and v.strip() == ""):
        return None
    return v


def bounds_from_conditions(doc: dict) -> CohortBounds:
    """Cohort bounds from startDate, endDate, startAge and endAge."""
    lo, hi = _value(doc, "startAge"), _value(doc, "endAge")
    return CohortBounds(
        start_date=_value(doc, "startDate"),
        end_date=_value(doc, "endDate"),
        min_age=int(lo) if lo is not None else None,
        max_age=int(hi) if hi is not None else None,
    )


def _items(v) -> list[str]:
    if v is None:
        return []
    if isinstance(v, (list, tuple)):
        return [str(x) for x in v]
    return [x for x in str(v).split(",") if x != ""]


@dataclass(frozen=True)
class DeclaredConditions:
    """The further filters a conditions document can declare.

    Empty means no filter.  Professions, cities and genders compare after
    trimming and case folding; keywords match as case-folded substrings of
    the search keyword; category ids match a clicked, ordered or paid
    category.
    """

    professionals: tuple = ()
    cities: tuple = ()
    genders: tuple = ()
    keywords: tuple = ()
    category_ids: tuple = ()

    @classmethod
    def from_document(cls, doc: dict) -> "DeclaredConditions":
        return cls(
            professionals=tuple(_items(_value(doc, "professionals"))),
            cities=tuple(_items(_value(doc, "city"))),
            genders=tuple(_items(_value(doc, "gender"))),
            keywords=tuple(_items(_value(doc, "keywords"))),
            category_ids=tuple(_items(_value(doc, "categoryIds"))),
        )


def _norm(c):
    return F.lower(F.trim(c))


def apply_declared(cohort: DataFrame, conds: DeclaredConditions) -> DataFrame:
    """Filter cohort rows (actions with professional, gender and city_name)."""
    out = cohort
    if conds.professionals:
        out = out.where(_norm(F.col("professional")).isin([p.strip().lower() for p in conds.professionals]))
    if conds.genders:
        out = out.where(_norm(F.col("gender")).isin([g.strip().lower() for g in conds.genders]))
    if conds.cities:
        wanted = [c.strip().lower() for c in conds.cities]
        out = out.where(_norm(F.col("city_name")).isin(wanted) | F.col("city_id").cast("string").isin(wanted))
    if conds.keywords:
        kw = _norm(F.col("search_keyword"))
        hit = F.lit(False)
        for k in conds.keywords:
            hit = hit | F.coalesce(kw.contains(k.strip().lower()), F.lit(False))
        out = out.where(hit)
    if conds.category_ids:
        ids = [c.strip() for c in conds.category_ids]
        clicked = is_category_click(F.col("click_category_id")) & F.col("click_category_id").cast("string").isin(ids)
        listed = (F.arrays_overlap(id_items(F.col("order_category_ids")), F.array(*[F.lit(i) for i in ids]))
                  | F.arrays_overlap(id_items(F.col("pay_category_ids")), F.array(*[F.lit(i) for i in ids])))
        out = out.where(clicked | F.coalesce(listed, F.lit(False)))
    return out

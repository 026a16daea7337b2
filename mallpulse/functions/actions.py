"""Expressions over visit actions: action kind and category id lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY, IGNORED = "click", "order", "pay", "ignored"



def empty_ids() -> Column:
    """An empty array of id texts."""
    return F.array().cast("array<string>")


def is_category_click(click_category_id: Column) -> Column:
    """A click row: the category id is neither NULL nor -1 (0 counts)."""
    return click_category_id.isNotNull() & (click_category_id != -1)


def is_product_click(click_product_id: Column) -> Column:
    """A product click: the product id is positive (NULL, -1 and 0 are not).

    Left as a plain comparison (NULL for a NULL id, which a filter drops) so
    that it reaches the Parquet reader as a pushed filter.
    """
    return click_product_id > 0


def has_list(ids: Column) -> Column:
    """A list column counts when it is neither NULL nor empty text."""
    return ids.isNotNull() & (ids != "")


def action_kind(click_category_id: Column, order_ids: Column, pay_ids: Column) -> Column:
    """click, order, pay or ignored; the first match wins."""
    return (F.when(is_category_click(click_category_id), F.lit(CLICK))
            .when(has_list(order_ids), F.lit(ORDER))
            .when(has_list(pay_ids), F.lit(PAY))
            .otherwise(F.lit(IGNORED)))


def id_items(ids: Column) -> Column:
    """Items of a comma-joined id list.

    Trailing commas are dropped; the rest, if non-empty, is split on commas
    with every item kept verbatim (no trimming, no de-duplication, inner
    empty items stay as '').  NULL and empty lists give an empty array.
    """
    trimmed = F.regexp_replace(ids, r",+\z", "")
    return F.when(trimmed != "", F.split(trimmed, ",", -1)).otherwise(empty_ids())


def kind_category_items(kind: Column, click_category_id: Column,
                        order_ids: Column, pay_ids: Column) -> Column:
    """The category ids an action counts under, by its kind, as text."""
    return (F.when(kind == CLICK, F.array(click_category_id.cast("string")))
            .when(kind == ORDER, id_items(order_ids))
            .when(kind == PAY, id_items(pay_ids))
            .otherwise(empty_ids()))

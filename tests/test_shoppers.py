"""Shopper reports against DuckDB statements and the reports that they repeat by day or week."""

import random

import numpy as np
import pytest

from mallpulse import schemas
from mallpulse.operators import regions

from .compare import diff
from .test_edge_cases import actions_df
from .test_plans import plan_text


def test_daily_area_report_counts_cities_for_ranked_products_only(spark):
    """Ties all stay, rows without a date are a day of their own, and other products' clicks aren't shuffled by city."""
    cities = spark.createDataFrame([(1, "A", "North"), (2, "B", "North"), (3, "C", "South")], schemas.CITY_INFO)
    products = spark.createDataFrame([(p, f"p{p}", None) for p in range(1, 9)], schemas.PRODUCT_INFO)
    clicks = {"2026-03-01": {1: 4, 2: 3, 3: 2, 4: 2, 5: 1, 9: 1}, None: {6: 2, 7: 2, 8: 2, 5: 2, 1: 1}}
    actions = actions_df(spark, [{"date": day, "click_product_id": p, "city_id": 1 + i % 2}
                                 for day, counts in clicks.items() for p, count in counts.items() for i in range(count)]
                         + [{"click_product_id": 9, "city_id": 3}, {"click_product_id": 1, "city_id": None}])
    report = regions.area_top_products(actions, cities, products, 3, by=("date",))
    assert sorted((r["date"] or "", r["product_id"], r["clickcount"], r["city_remark"]) for r in report.collect()) == [
        *[("", p, 2, "A:50.0%,B:50.0%") for p in (5, 6, 7, 8)], ("2026-03-01", 1, 4, "A:50.0%,B:50.0%"),
        ("2026-03-01", 2, 3, "A:66.7%,B:33.3%"), *[("2026-03-01", p, 2, "A:50.0%,B:50.0%") for p in (3, 4)]]
    assert "LeftSemi, BuildRight" in plan_text(report)
    assert regions.area_top_products(actions.limit(0), cities, products, 3, by=("date",)).count() == 0

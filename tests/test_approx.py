"""Approximate distinct users stay within 5% of the exact count, with the exact set of rows."""

import os

import pytest
from pyspark.sql import functions as F

from mallpulse.plans import ads
from mallpulse.sources import adlog


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_approx_unique_users_within_bound(spark, test_data_dir, sample):
    data = os.path.join(test_data_dir, sample)
    approx = ads.approx_unique_ad_users(spark, data)
    exact = (adlog.parse_clicks(ads.records(spark, data)).groupBy("day", "area", "ad_id")
             .agg(F.countDistinct("user_id").alias("exact")))
    joined = exact.join(approx, ["day", "area", "ad_id"], "full_outer")
    assert joined.where(F.col("users").isNull() | F.col("exact").isNull()).count() == 0
    worst = joined.select(F.max(F.abs(F.col("users") - F.col("exact")) / F.col("exact"))).first()[0]
    assert worst <= 0.05

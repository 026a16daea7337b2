"""Properties: the blacklist rule under random inputs, partition independence, sums."""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mallpulse import schemas
from mallpulse.operators import blacklist
from mallpulse.plans import ads, offline

from .test_edge_cases import sequential_replay

CLICK = st.tuples(st.integers(0, 6), st.sampled_from(["d1", "d2"]), st.sampled_from(["u1", "u2", "u3"]),
                  st.sampled_from(["a1", "a2"]))
BASE = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
BASE_BATCH = int(BASE.timestamp() * 1000) // 5000


def as_clicks(spark, rows):
    data = [(0, i, BASE + dt.timedelta(milliseconds=b * 5000 + i % 5000), 0, day, "N", "X", user, ad)
            for i, (b, day, user, ad) in enumerate(rows)]
    return blacklist.with_batch(spark.createDataFrame(data, schemas.AD_CLICK)).withColumn(
        "batch", F.col("batch") - F.lit(BASE_BATCH))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(CLICK, min_size=1, max_size=40), threshold=st.integers(1, 5))
def test_closed_form_equals_replay(spark, rows, threshold):
    clicks = as_clicks(spark, rows)
    keyed = [(b, day, user, ad, i) for i, (b, day, user, ad) in enumerate(rows)]
    banned, admitted, _ = sequential_replay(keyed, threshold)
    got_bans = {r["user_id"]: r["ban_batch"] for r in blacklist.ban_batches(clicks, threshold).collect()}
    got = {r["log_offset"] for r in blacklist.admitted_clicks(clicks, threshold).collect()}
    assert got_bans == banned and got == admitted


def test_results_do_not_depend_on_partitioning(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append((sorted(map(tuple, offline.top_categories(spark, data).collect())),
                        sorted(map(tuple, ads.area_top_ads_json(spark, data).collect()))))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_totals_sum_to_admitted_clicks(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    admitted = ads.admitted_ad_clicks(spark, data).count()
    totals = ads.ad_click_totals(spark, data).agg(F.sum("click_count")).first()[0]
    by_area = ads.area_ad_daily_clicks(spark, data).agg(F.sum("click_count")).first()[0]
    dropped = ads.dropped_ad_clicks(spark, data).count()
    valid = ads.parse_ads_log(spark, data).count()
    assert admitted == totals == by_area
    assert admitted + dropped == valid

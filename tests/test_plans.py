"""Plan shape: no Python in batch reports, no Cartesian products, pruned scans."""

import os

import pytest

from mallpulse.plans import ads, area, offline


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_REPORTS = [
    offline.top_categories, offline.top_category_sessions, offline.top_categories_per_day,
    offline.page_flow_conversion, offline.cohort_actions,
    area.area_top_products, area.area_product_city_remark, area.area_top_products_in_cohort,
    ads.admitted_ad_clicks, ads.ad_click_totals, ads.area_top_ads_json, ads.ad_click_totals_changes,
    ads.approx_unique_ad_users,
]


@pytest.mark.parametrize("query", BATCH_REPORTS, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, test_data_dir, query):
    text = plan_text(query(spark, os.path.join(test_data_dir, "sf0.001")))
    for forbidden in ("PythonUDF", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


def test_cohort_scan_is_pruned_and_filtered(spark, test_data_dir):
    df = offline.top_categories(spark, os.path.join(test_data_dir, "sf0.001"))
    text = plan_text(df)
    assert "search_keyword" not in text and "pay_product_ids" not in text
    assert "GreaterThanOrEqual(date,2026-03-05)" in text


@pytest.mark.parametrize("query", [area.area_top_products, offline.top_category_sessions,
                                   ads.area_top_ads], ids=lambda q: q.__name__)
def test_per_group_limits_run_before_the_shuffle(spark, test_data_dir, query):
    df = query(spark, os.path.join(test_data_dir, "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final and "Partial" in final


def test_city_dimension_is_broadcast(spark, test_data_dir):
    text = plan_text(area.area_product_clicks(spark, os.path.join(test_data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in text


def test_hot_user_partition_is_split(spark, test_data_dir):
    """With the user side too large to broadcast, the hot user's shuffle partition is split.

    The sizes are scaled down to this sample: a split needs the partition to
    exceed the skew threshold and the advisory size.
    """
    import tempfile

    src = os.path.join(test_data_dir, "sf0.1")
    data = tempfile.mkdtemp(prefix="skew-")
    # Several input files give several map outputs, which is what a split works on.
    spark.read.parquet(f"{src}/user_visit_action.parquet").repartition(16).write.parquet(
        f"{data}/user_visit_action.parquet")
    spark.read.parquet(f"{src}/user_info.parquet").write.parquet(f"{data}/user_info.parquet")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = offline.cohort_actions(spark, data)
        df.collect()
        text = plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "ShuffledHashJoin(skew=true)" in text


def test_cohort_join_does_not_sort_actions(spark, test_data_dir):
    """A busy user's actions would all lie in one task's sort buffer."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(offline.cohort_by_declared_conditions(spark, os.path.join(test_data_dir, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in text and "Sort " not in text and "SortMergeJoin" not in text

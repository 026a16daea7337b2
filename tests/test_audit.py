"""Checks of the visit log on hand-sized rows."""

from mallpulse import schemas
from mallpulse.operators.audit import faulty_actions

from .test_edge_cases import actions_df
from .test_plans import plan_text


def test_each_fault_is_named_for_every_row(spark):
    users = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id bigint")  # 1 is listed twice
    products = spark.createDataFrame([(5,)], "product_id bigint")
    cities = spark.createDataFrame([(1, "A", "North")], schemas.CITY_INFO)
    rows = ([{"page_id": 1, "click_product_id": p} for p in (5, 0, -1, None)]
            + [{"page_id": 2, "user_id": None, "click_product_id": 6}] * 3
            + [{"page_id": 3, "search_keyword": word} for word in ("tea", "tea", "Tea", "", None, None)]
            + [{"page_id": 4, "user_id": 3, "city_id": None}, {"page_id": 5, "city_id": 2, "date": "2026-03-11"}])
    actions = actions_df(spark, rows)
    found = faulty_actions(actions, users, products, cities)
    assert found.columns == [*actions.columns, "faults"]
    assert sorted((r["page_id"], r["search_keyword"] or "", ",".join(r["faults"])) for r in found.collect()) == [
        (2, "", "unknown_user,unknown_product"), *[(2, "", "unknown_user,unknown_product,repeated")] * 2,
        (3, "", "repeated"), (3, "tea", "repeated"), (4, "", "unknown_user,unknown_city"), (5, "", "unknown_city,wrong_day")]
    assert faulty_actions(actions.limit(0), users, products, cities).count() == 0


def test_large_tables_do_not_sort_the_log_by_id(spark):
    """Most actions share a product id, -1, and would all lie in one task's sort buffer."""
    many = spark.range(100_000)
    cities = spark.createDataFrame([(1, "A", "North")], schemas.CITY_INFO)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    try:
        text = plan_text(faulty_actions(actions_df(spark, [{}] * 3), many.toDF("user_id"), many.toDF("product_id"), cities))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert text.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in text and "HashAggregate" not in text

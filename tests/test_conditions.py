"""The conditions document and the declared cohort filters."""

import os

from mallpulse.operators.conditions import (DeclaredConditions, bounds_from_conditions,
                                            parse_conditions)
from mallpulse.plans import offline

from .compare import diff, duck


def test_unquoted_keys_and_empty_values():
    doc = parse_conditions('{startDate:"2026-03-05", endDate:"", startAge:"20", endAge:"50", '
                           'professionals:"", city:"", gender:"", keywords:"", categoryIds:"", targetPageFlow:""}')
    bounds = bounds_from_conditions(doc)
    assert (bounds.start_date, bounds.end_date, bounds.min_age, bounds.max_age) == ("2026-03-05", None, 20, 50)
    assert DeclaredConditions.from_document(doc) == DeclaredConditions()
    assert bounds_from_conditions(parse_conditions("{}")).min_age is None


def test_declared_filters_match_statement(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    doc = ('{startDate:"2026-03-01", endDate:"2026-03-31", startAge:"18", endAge:"65", '
           'professionals:"Student,engineer ", gender:"f", keywords:"phone", categoryIds:"3,7"}')
    got = offline.cohort_by_declared_conditions(spark, data, conditions=doc)
    sql = """
    SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword, a.click_category_id,
           a.click_product_id, a.order_category_ids, a.pay_category_ids, a.city_id, c.city_name, u.age,
           u.professional, u.gender
    FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    LEFT JOIN city_info c ON a.city_id = c.city_id
    WHERE a.date BETWEEN '2026-03-01' AND '2026-03-31' AND u.age BETWEEN 18 AND 65
      AND lower(trim(u.professional)) IN ('student', 'engineer')
      AND lower(trim(u.gender)) = 'f'
      AND coalesce(contains(lower(trim(a.search_keyword)), 'phone'), false)
      AND ((a.click_category_id IS NOT NULL AND a.click_category_id <> -1
            AND CAST(a.click_category_id AS VARCHAR) IN ('3', '7'))
           OR coalesce(list_has_any(string_split(regexp_replace(a.order_category_ids, ',+$', ''), ','), ['3', '7']), false)
           OR coalesce(list_has_any(string_split(regexp_replace(a.pay_category_ids, ',+$', ''), ','), ['3', '7']), false))
    """
    spark_only, duck_only = diff(got, duck(data), sql)
    assert not spark_only and not duck_only


def test_declared_filters_without_keywords(spark, test_data_dir):
    data = os.path.join(test_data_dir, "odd")
    doc = '{startDate:"2026-03-05", endDate:"2026-03-25", startAge:"20", endAge:"50", professionals:"student"}'
    got = offline.cohort_by_declared_conditions(spark, data, conditions=doc)
    sql = """
    SELECT a.date, a.user_id, a.session_id, a.page_id, a.action_time, a.search_keyword, a.click_category_id,
           a.click_product_id, a.order_category_ids, a.pay_category_ids, a.city_id, c.city_name, u.age,
           u.professional, u.gender
    FROM user_visit_action a JOIN user_info u ON a.user_id = u.user_id
    LEFT JOIN city_info c ON a.city_id = c.city_id
    WHERE a.date BETWEEN '2026-03-05' AND '2026-03-25' AND u.age BETWEEN 20 AND 50
      AND lower(trim(u.professional)) = 'student'
    """
    spark_only, duck_only = diff(got, duck(data), sql)
    assert got.count() > 0 and not spark_only and not duck_only

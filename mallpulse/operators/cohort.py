"""User cohorts: actions in a date range by users in an age range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas


@dataclass(frozen=True)
class CohortBounds:
    """Inclusive bounds; ``None`` means unbounded.  Dates compare as text."""

    start_date: str | None = "2026-03-05"
    end_date: str | None = "2026-03-25"
    min_age: int | None = 20
    max_age: int | None = 50


def filter_dates(actions: DataFrame, start_date: str | None = None,
                 end_date: str | None = None) -> DataFrame:
    """Actions with start_date <= date <= end_date, compared as text."""
    if start_date is not None:
        actions = actions.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        actions = actions.where(F.col("date") <= F.lit(end_date))
    return actions


def filter_ages(users: DataFrame, min_age: int | None = None,
                max_age: int | None = None) -> DataFrame:
    """Users with min_age <= age <= max_age; a NULL age fails any given bound."""
    if min_age is not None:
        users = users.where(F.col("age") >= F.lit(min_age))
    if max_age is not None:
        users = users.where(F.col("age") <= F.lit(max_age))
    return users


def with_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Each action paired with every row of its user.

    A busy user can have a large share of all actions.  So a task holds only its
    users in memory, and the actions pass by them unsorted.
    """
    return actions.join(users.hint("shuffle_hash"), "user_id", "inner")


def cohort_actions(actions: DataFrame, users: DataFrame, bounds: CohortBounds) -> DataFrame:
    """Each action paired with every matching user row, with that row's age.

    Inner join on user_id: unknown and NULL users drop out, a user listed
    twice doubles the action.
    """
    acts = filter_dates(actions, bounds.start_date, bounds.end_date)
    ages = filter_ages(users, bounds.min_age, bounds.max_age).select("user_id", "age")
    return with_users(acts, ages).select(*schemas.ACTION_COLUMNS, "age")


def user_multiplicity(users: DataFrame, bounds: CohortBounds) -> DataFrame:
    """(user_id, mult): how many user rows of each id pass the age bounds.

    Joining pre-aggregated action counts to this table and multiplying gives
    the same totals as joining every action row, at a fraction of the cost.
    """
    return (filter_ages(users, bounds.min_age, bounds.max_age)
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("mult")))

"""Shop users over days: profiles, returns, abandoned carts, and the items that more of them look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators import shoppers
from viewrank.plans.items import filter_page_views, ingest_behavior

RISING = 10
# Seconds in which a purchase settles a cart.
DEADLINE = 86400


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile per user for personal offers."""
    return shoppers.user_profiles(ingest_behavior(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users first seen on a day come back on each later day."""
    return shoppers.user_retention(ingest_behavior(spark, tables_dir))


def rising_items(spark: SparkSession, tables_dir: str, n: int = RISING) -> DataFrame:
    """The items of each day whose page views grew most over the day before."""
    return shoppers.rising_items(filter_page_views(spark, tables_dir), n)


def abandoned_carts(spark: SparkSession, tables_dir: str, deadline: int = DEADLINE) -> DataFrame:
    """Items that a user put into the cart but didn't buy in time."""
    return shoppers.abandoned_carts(ingest_behavior(spark, tables_dir), deadline)

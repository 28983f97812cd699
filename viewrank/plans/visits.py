"""What users do in one go: visits to the shop, and how far they get towards a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators import visits
from viewrank.plans.items import behavior_records, ingest_behavior
from viewrank.session import partitions_for

# Seconds without any action that end a visit.
PAUSE = 1800


def user_visits(spark: SparkSession, tables_dir: str, pause: int = PAUSE) -> DataFrame:
    """Each user's visits, separated by more than ``pause`` seconds without an action."""
    return visits.user_visits(ingest_behavior(spark, tables_dir), pause, partitions_for(behavior_records(spark, tables_dir)))


def purchase_funnel(spark: SparkSession, tables_dir: str, pause: int = PAUSE) -> DataFrame:
    """Per day, how many visits get from a page view to the cart and on to a purchase."""
    return visits.purchase_funnel(ingest_behavior(spark, tables_dir), pause, partitions_for(behavior_records(spark, tables_dir)))

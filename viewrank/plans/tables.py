"""Locations of the stored inputs under one tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.ingest import parse_access, parse_behavior
from viewrank.session import configure, fit_shuffles
from viewrank.sources.topics import read_archive

BEHAVIOR_RECORDS = "behavior_records"
ACCESS_RECORDS = "access_records"
CONSUMER_COMMITS = "consumer_commits"
RANKING_REPORTS = "ranking_reports"
PAGE_LEADERBOARD = "page_leaderboard"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def behavior_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return fit_shuffles(read_archive(spark, table_path(tables_dir, BEHAVIOR_RECORDS)))


def access_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return fit_shuffles(read_archive(spark, table_path(tables_dir, ACCESS_RECORDS)))


def parsed_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed behaviour rows that keep their record time (for arrival order)."""
    return parse_behavior(behavior_records(spark, tables_dir)).where("parsed_ok").drop("parsed_ok", "line")


def parsed_access(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Parsed access rows that keep their record time (for arrival order)."""
    return parse_access(access_records(spark, tables_dir), zone).where("parsed_ok").drop("parsed_ok", "line")

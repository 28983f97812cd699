"""Loading the topic archives into typed tables, with a quarantine table beside each.

One scan of an archive writes both tables, so every record is in exactly one of
them. Without a path, they go to a new folder in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators.ingest import ACCESS_COLUMNS, BEHAVIOR_COLUMNS, Ingested, parse_access, parse_behavior, write_parsed_and_rejects
from viewrank.plans.tables import access_records, behavior_records
from viewrank.session import checkpoint_dir


def _new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def load_behavior(spark: SparkSession, tables_dir: str, path: str | None = None) -> Ingested:
    """Write the behaviour topic as a typed table and a quarantine table."""
    return write_parsed_and_rejects(parse_behavior(behavior_records(spark, tables_dir)), path or _new_path(spark, "behavior"), BEHAVIOR_COLUMNS)


def load_access_log(spark: SparkSession, tables_dir: str, path: str | None = None, zone: str = "UTC") -> Ingested:
    """Write the access-log topic as a typed table and a quarantine table."""
    return write_parsed_and_rejects(parse_access(access_records(spark, tables_dir), zone), path or _new_path(spark, "access-log"), ACCESS_COLUMNS)


def behavior_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the behaviour topic and return the typed table."""
    return load_behavior(spark, tables_dir).parsed


def behavior_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the behaviour topic and return the records that don't parse."""
    return load_behavior(spark, tables_dir).rejects


def access_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the access-log topic and return the typed table."""
    return load_access_log(spark, tables_dir).parsed


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the access-log topic and return the lines that don't parse."""
    return load_access_log(spark, tables_dir).rejects

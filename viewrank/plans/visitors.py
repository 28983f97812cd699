"""Visitors of the site: their ways from page to page, and suspicious logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewrank.operators import visitors
from viewrank.plans.pages import ingest_access_log
from viewrank.plans.tables import parsed_access

# Seconds without a request that end a visit.
PAUSE = 1800
STATIC = [".css", ".js", ".ico", ".txt", ".woff2", ".jpg", ".png", ".gif", ".svg"]
# Seconds within which so many accounts of an address, or addresses of an account, raise an alert.
SPAN = 600
LEAST = 2


def page_moves(spark: SparkSession, tables_dir: str, pause: int = PAUSE, static: list[str] = STATIC) -> DataFrame:
    """How often one page is followed by another within a visit, and its share of all moves from the page."""
    return visitors.page_moves(parsed_access(spark, tables_dir).where("method = 'GET'"), pause, static)


def login_alerts(spark: SparkSession, tables_dir: str, span: int = SPAN, least: int = LEAST) -> DataFrame:
    """Addresses that use several accounts, and accounts used from several addresses, within a short time."""
    return visitors.login_alerts(ingest_access_log(spark, tables_dir), span, least)

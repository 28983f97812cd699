"""Who requests the site's pages: visitors per hour and day, and busy client addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.functions.timing import epoch_seconds, pane_start, to_time
from viewrank.operators.ranking import top_n
from viewrank.operators.windows import window_counts
from viewrank.plans.pages import SIZE, SLIDE, filter_get_requests

HOUR = 3600
DAY = 86400
NO_LOGIN = "-"


def site_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GET requests, client addresses and logins of the whole site, per UTC hour and per UTC day.

    Requests are counted per hour, address and login first, so the exact
    distinct counts only see one row for each of these.
    """
    hour = pane_start(epoch_seconds(F.col("event_time")), HOUR)
    seen = filter_get_requests(spark, tables_dir).groupBy(hour.alias("hour"), "ip", "user_id").agg(F.count("*").alias("n"))
    periods = F.array(
        F.struct(F.lit("hour").alias("period"), F.col("hour").alias("start")),
        F.struct(F.lit("day").alias("period"), pane_start(F.col("hour"), DAY).alias("start")),
    )
    login = F.when(F.col("user_id") != NO_LOGIN, F.col("user_id"))
    placed = seen.select("n", "ip", login.alias("login"), F.inline(periods))
    return placed.groupBy("period", to_time(F.col("start")).alias("period_start")).agg(
        F.sum("n").alias("requests"), F.count_distinct("ip").alias("visitors"), F.count_distinct("login").alias("logins")
    )


def crawler_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page window, the client address with the most GET requests and its share of them.

    A high share warns that one crawler decides the window's page ranking.
    """
    rows = filter_get_requests(spark, tables_dir)
    busiest = top_n(window_counts(rows, "ip", SIZE, SLIDE, top=1), "ip", 1).withColumnRenamed("view_count", "ip_requests")
    whole = window_counts(rows.withColumn("site", F.lit(True)), "site", SIZE, SLIDE).withColumnRenamed("view_count", "requests")
    counted = busiest.join(whole, "window_end").select("window_end", "ip", "ip_requests", "requests")
    return counted.withColumn("share", F.col("ip_requests") / F.col("requests"))

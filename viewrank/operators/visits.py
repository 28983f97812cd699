"""Visits: a user's activity between longer pauses.

A user with very many rows would fill one task if all of them were ordered
at once. Rows are therefore first counted per second, then joined into pieces
of visits within each day, and only the pieces are ordered per user. A day
holds at most ``86400 / pause`` pieces of a user. ``partitions`` is the number of
partitions that each step deals its rows to; for a larger table it should be larger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.timing import epoch_seconds, pane_start, to_time

DAY = 86400
COUNTS = {"views": "pv", "carts": "cart", "favourites": "fav", "purchases": "buy"}


def _opens(start: str, end: str, pause: int, order) -> Column:
    """True where a row begins more than ``pause`` seconds after the end of the one before it, or is the first."""
    return F.coalesce(F.col(start) - F.lag(end).over(order) > pause, F.lit(True))


def _totals() -> list[Column]:
    return [F.sum(c).alias(c) for c in ["actions", *COUNTS]]


def _pieces(behavior: DataFrame, pause: int, partitions: int) -> DataFrame:
    """Per user, day and piece of a visit: its bounds, its counts, and the seconds that decide the funnel."""
    counts = [F.count(F.when(F.col("behavior") == value, 1)).alias(name) for name, value in COUNTS.items()]
    actions = behavior.select("user_id", epoch_seconds(F.col("event_time")).alias("s"), "behavior").repartition(partitions, "user_id", "s")
    seconds = actions.groupBy("user_id", "s").agg(F.count("*").alias("actions"), *counts)
    in_day = Window.partitionBy("user_id", "day").orderBy("s")
    dealt = seconds.withColumn("day", pane_start(F.col("s"), DAY)).repartition(partitions, "user_id", "day")
    placed = dealt.withColumn("opens", _opens("s", "s", pause, in_day))
    placed = placed.withColumn("piece", F.count_if("opens").over(in_day))
    viewed = F.max(F.col("views") > 0).over(Window.partitionBy("user_id", "day", "piece").orderBy("s"))
    return placed.withColumn("viewed", viewed).groupBy("user_id", "day", "piece").agg(
        F.min("s").alias("start"),
        F.max("s").alias("end"),
        *_totals(),
        F.min(F.when(F.col("views") > 0, F.col("s"))).alias("first_view"),
        F.min(F.when(F.col("carts") > 0, F.col("s"))).alias("first_cart"),
        F.min(F.when(F.col("viewed") & (F.col("carts") > 0), F.col("s"))).alias("first_cart_after_view"),
        F.max(F.when(F.col("purchases") > 0, F.col("s"))).alias("last_purchase"),
    )


def _visit_pieces(behavior: DataFrame, pause: int, partitions: int) -> DataFrame:
    """The pieces with ``visit``, the number of the user's visit they belong to."""
    of_user = Window.partitionBy("user_id").orderBy("start")
    pieces = _pieces(behavior, pause, partitions).repartition(partitions, "user_id")
    opened = pieces.withColumn("opens", _opens("start", "end", pause, of_user))
    return opened.withColumn("visit", F.count_if("opens").over(of_user))


def user_visits(behavior: DataFrame, pause: int, partitions: int) -> DataFrame:
    """One row per visit of a parsed behaviour table, with its bounds and its number of actions of each kind.

    A pause of exactly ``pause`` seconds doesn't end a visit.
    """
    visits = _visit_pieces(behavior, pause, partitions).groupBy("user_id", "visit").agg(
        to_time(F.min("start")).alias("visit_start"), to_time(F.max("end")).alias("visit_end"), *_totals()
    )
    return visits.drop("visit")


def purchase_funnel(behavior: DataFrame, pause: int, partitions: int) -> DataFrame:
    """Per day, the visits that began on it and how many reached a view, then a cart, then a purchase."""
    pieces = _visit_pieces(behavior, pause, partitions)
    # The visit's first view lies in one piece; every cart of a later piece comes after it.
    first_view = F.min("first_view").over(Window.partitionBy("user_id", "visit"))
    cart = F.when(F.col("first_view") == F.col("viewed_at"), F.col("first_cart_after_view")).when(
        F.col("start") > F.col("viewed_at"), F.col("first_cart")
    )
    visits = pieces.withColumn("viewed_at", first_view).groupBy("user_id", "visit").agg(
        F.min("start").alias("start"),
        F.min("viewed_at").alias("viewed_at"),
        F.min(cart).alias("carted_at"),
        F.max("last_purchase").alias("last_purchase"),
    )
    day = F.date_from_unix_date(F.floor(F.col("start") / DAY).cast("int"))
    return visits.groupBy(day.alias("day")).agg(
        F.count("*").alias("visits"),
        F.count("viewed_at").alias("viewed"),
        F.count("carted_at").alias("carted"),
        F.count_if(F.col("last_purchase") >= F.col("carted_at")).alias("purchased"),
    )

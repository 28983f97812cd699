"""What single shop users do over days: profiles, returns, carts they leave behind, and items on the rise.

Every function takes the parsed behaviour table. Rows are counted per second, hour
or day before they are ordered, so that neither a very busy user nor a very
popular item fills a task with its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.timing import epoch_seconds, pane_start, to_time

HOUR = 3600
DAY = 86400
PREFERENCES = ["fav", "cart", "buy"]


def _day(seconds: Column) -> Column:
    """The UTC day as a number."""
    return F.floor(seconds / DAY).cast("int")


def user_profiles(behavior: DataFrame) -> DataFrame:
    """One row per user: when they are active, how much they view and buy, and their categories, the preferred one first."""
    kind = F.col("behavior")
    hourly = behavior.withColumn("s", epoch_seconds(F.col("event_time"))).groupBy("user_id", pane_start(F.col("s"), HOUR).alias("hour")).agg(
        F.min("s").alias("first"),
        F.max("s").alias("last"),
        F.count("*").alias("actions"),
        F.count_if(kind == "pv").alias("views"),
        F.count_if(kind.isin(PREFERENCES)).alias("preferences"),
        F.count_if(kind == "buy").alias("purchases"),
    )
    hour_of_day = F.pmod(F.col("hour"), F.lit(DAY)) / HOUR
    actions = F.array(*[F.sum(F.when(hour_of_day == h, F.col("actions")).otherwise(0)) for h in range(24)])
    users = hourly.groupBy("user_id").agg(
        to_time(F.min("first")).alias("first_active"),
        to_time(F.max("last")).alias("last_active"),
        F.count_distinct(_day(F.col("hour"))).alias("active_days"),
        actions.alias("by_hour"),
        *[F.sum(c).alias(c) for c in ("views", "preferences", "purchases")],
    )
    liked = behavior.where(kind.isin(PREFERENCES)).groupBy("user_id", "category_id").agg(F.count("*").alias("n"))
    order = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "category_id")))
    categories = liked.groupBy("user_id").agg(order["category_id"].alias("categories"))
    busiest = F.array_position("by_hour", F.array_max("by_hour")) - 1
    return users.join(categories, "user_id", "left").select(
        "user_id", "first_active", "last_active", "active_days", busiest.cast("int").alias("busiest_hour"),
        "views", "preferences", "purchases", F.coalesce("categories", F.array().cast("array<int>")).alias("categories"),
    )


def user_retention(behavior: DataFrame) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    days = behavior.select("user_id", _day(epoch_seconds(F.col("event_time"))).alias("day")).distinct()
    first = days.withColumn("first", F.min("day").over(Window.partitionBy("user_id")))
    users = first.groupBy("first", (F.col("day") - F.col("first")).alias("days_later")).agg(F.count("*").alias("users"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("users"))).over(Window.partitionBy("first"))
    counted = users.withColumn("cohort", cohort)
    return counted.select(
        F.date_from_unix_date("first").alias("first_day"), "days_later", "users", "cohort", (F.col("users") / F.col("cohort")).alias("share")
    )


def rising_items(views: DataFrame, n: int) -> DataFrame:
    """Per day, the ``n`` items whose views grew most over the day before; days that follow one without any view are left out."""
    counts = views.groupBy(_day(epoch_seconds(F.col("event_time"))).alias("day"), "item_id").agg(F.count("*").alias("views"))
    # Each count stands on its own day, and as the count before on the next.
    both = F.array(
        F.struct("day", "views", F.lit(0).cast("long").alias("views_before")),
        F.struct((F.col("day") + 1).alias("day"), F.lit(0).cast("long").alias("views"), F.col("views").alias("views_before")),
    )
    compared = counts.select("item_id", F.inline(both)).groupBy("day", "item_id").agg(
        F.sum("views").alias("views"), F.sum("views_before").alias("views_before")
    )
    gained = compared.withColumn("gain", F.col("views") - F.col("views_before")).where("gain > 0")
    ranked = gained.join(counts.select((F.col("day") + 1).alias("day")).distinct(), "day", "left_semi")
    order = Window.partitionBy("day").orderBy(F.desc("gain"), "item_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        F.date_from_unix_date("day").alias("day"), "rank", "item_id", "views", "views_before", "gain"
    )


def abandoned_carts(behavior: DataFrame, deadline: int) -> DataFrame:
    """Items put into the cart and not bought within ``deadline`` seconds, with the first purchase after that, if any.

    A cart whose deadline lies after the last event of the table is still open and gives no row.
    """
    s = epoch_seconds(F.col("event_time"))
    latest = behavior.agg(F.max(s)).scalar()
    seconds = behavior.where(F.col("behavior").isin("cart", "buy")).groupBy("user_id", "item_id", s.alias("s")).agg(
        F.max(F.col("behavior") == "cart").alias("carted"), F.max(F.col("behavior") == "buy").alias("bought")
    )
    backwards = Window.partitionBy("user_id", "item_id").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    next_buy = F.last(F.when(F.col("bought"), F.col("s")), ignorenulls=True).over(backwards)
    carts = seconds.withColumn("next_buy", next_buy).where("carted")
    due = F.col("s") + deadline
    return carts.where((due <= latest) & (F.col("next_buy").isNull() | (F.col("next_buy") > due))).select(
        "user_id", "item_id", to_time(F.col("s")).alias("carted_at"), to_time(F.col("next_buy")).alias("bought_at")
    )

"""What single visitors of the site do: the ways they take through it, and logins that look shared or stolen."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.functions.timing import epoch_seconds, to_time

NO_LOGIN = ["-", ""]


def page_moves(requests: DataFrame, pause: int, static: list[str]) -> DataFrame:
    """How often one page follows another within a visit, from parsed GET requests with their record ``timestamp``.

    Files whose path ends in one of the ``static`` suffixes are no pages. A
    visitor is a client address; requests more than ``pause`` seconds apart are
    no move, nor are two of the same page.

    A busy address is dealt over tasks by time blocks. As a move is never longer than
    a pause, a block only needs the requests of one pause before it as well.
    """
    path = F.lower(F.substring_index("url", "?", 1))
    is_static = reduce(lambda a, b: a | b, [path.endswith(suffix) for suffix in static], F.lit(False))
    length = 8 * pause + 1
    own = F.floor(F.col("s") / length)
    ends_block = F.pmod(F.col("s"), F.lit(length)) >= length - pause
    blocks = F.filter(F.array(own, F.when(ends_block, own + 1)), lambda b: b.isNotNull())
    placed = requests.where(~is_static).withColumn("s", epoch_seconds(F.col("event_time"))).select(
        "ip", "url", "s", "timestamp", "partition", "offset", F.explode(blocks).alias("block")
    )
    order = Window.partitionBy("ip", "block").orderBy("s", "timestamp", "partition", "offset")
    steps = placed.select("url", (own == F.col("block")).alias("inside"), "s", F.lag("url").over(order).alias("from_url"), F.lag("s").over(order).alias("left"))
    moved = steps.where(F.col("inside") & (F.col("s") - F.col("left") <= pause) & (F.col("url") != F.col("from_url")))
    moves = moved.groupBy("from_url", F.col("url").alias("to_url")).agg(F.count("*").alias("moves"))
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_url")))


def login_alerts(requests: DataFrame, span: int, least: int) -> DataFrame:
    """Addresses that use ``least`` or more accounts within ``span`` seconds, and accounts used from as many addresses.

    A partner (an account of an address, or the reverse) counts from each of its
    requests for ``span`` seconds. Adding up when partners begin and cease to
    count gives their number at every moment, so no request is compared with
    others. All steps in order see one row per subject and second.
    """
    sides = F.array(
        F.struct(F.lit("address").alias("kind"), F.col("ip").alias("subject"), F.col("user_id").alias("partner")),
        F.struct(F.lit("account").alias("kind"), F.col("user_id").alias("subject"), F.col("ip").alias("partner")),
    )
    logins = requests.where(~F.col("user_id").isin(NO_LOGIN)).select("ip", "user_id", epoch_seconds(F.col("event_time")).alias("s")).distinct()
    seen = logins.select("s", F.inline(sides))

    of_pair = Window.partitionBy("kind", "subject", "partner").orderBy("s")
    begins = F.coalesce(F.col("s") - F.lag("s").over(of_pair) > span, F.lit(True))
    ceases = F.coalesce(F.lead("s").over(of_pair) - F.col("s") > span, F.lit(True))
    pairs = seen.select("kind", "subject", "s", begins.cast("int").alias("begins"), ceases.alias("ceases"))
    changes = F.array(
        F.struct("s", F.col("begins").alias("change"), F.lit(True).alias("request")),
        F.when(F.col("ceases"), F.struct((F.col("s") + span + 1).alias("s"), F.lit(-1).alias("change"), F.lit(False).alias("request"))),
    )
    seconds = pairs.select("kind", "subject", F.inline(F.filter(changes, lambda c: c.isNotNull()))).groupBy("kind", "subject", "s").agg(
        F.sum("change").alias("change"), F.max("request").alias("request")
    )

    subject = Window.partitionBy("kind", "subject")
    so_far = subject.orderBy("s").rowsBetween(Window.unboundedPreceding, 0)
    before = subject.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    from_here = subject.orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, 0)
    risky = seconds.withColumn("risky", F.col("request") & (F.sum("change").over(so_far) >= least))
    last_risky = F.last(F.when(F.col("risky"), F.col("s")), ignorenulls=True).over(before)
    opened = risky.withColumn("opens", F.col("risky") & F.coalesce(F.col("s") - last_risky > span, F.lit(True)))
    numbered = opened.withColumn("alert", F.count_if("opens").over(so_far))
    # Alerts lie more than a span apart, so a request belongs to the next risky one's alert or to none.
    upcoming = F.last(F.when(F.col("risky"), F.struct("s", "alert")), ignorenulls=True).over(from_here)
    placed = numbered.withColumn("next", upcoming).where(F.col("request") & (F.col("next.s") - F.col("s") <= span))
    moments = placed.select("kind", "subject", "s", F.col("next.alert").alias("alert"), F.when(F.col("risky"), F.col("s")).alias("risky_at"))
    return seen.join(moments, ["kind", "subject", "s"]).groupBy("kind", "subject", "alert").agg(
        to_time(F.min("risky_at")).alias("alert_start"), to_time(F.max("risky_at")).alias("alert_end"), F.count_distinct("partner").alias("partners")
    ).drop("alert")

"""Largest value seen earlier in arrival order, computed without a global sort.

Streaming jobs judge lateness by ``M``: the largest event time among the
rows that arrived before a row, in the topic's arrival order ``(timestamp,
partition, offset)``. The rows are dealt to parts in that order; a row's
``M`` is the larger of the maximum over all earlier parts and the maximum of
the earlier rows in its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.ordered import PART, ordered_parts


def with_prior_max(rows: DataFrame, value: str, out: str = "prior_max", arrival_time: str = "timestamp") -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly earlier in arrival order.

    Arrival order is ``(arrival_time, partition, offset)``. The first row gets
    null. Stored copies of one record (equal in every column) may count each
    other as earlier; that adds only the row's own value, which the lateness
    rules compare with window ends after the row's own event time, so no
    rule's outcome depends on it.
    """
    order = [arrival_time, "partition", "offset"]
    placed = ordered_parts(rows, *order)
    earlier_parts = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(PART).agg(F.max(value).alias("_max"))
    parts = parts.select(PART, F.max("_max").over(earlier_parts).alias("_before"))
    earlier_rows = Window.partitionBy(PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    scanned = placed.withColumn("_within", F.max(value).over(earlier_rows)).join(parts, PART, "left")
    return scanned.select(*rows.columns, F.greatest("_before", "_within").alias(out))

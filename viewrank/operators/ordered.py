"""Tables dealt to tasks in one global order, for running totals over everything.

A window ordered over a whole table pulls every row into one task. Here the
rows are range-partitioned by the order instead, and each row keeps the
number of its part. A running value is then the value over all earlier parts,
from a table with one row per part, combined with a window within the part.
The order covers the whole sort key, so rows that share a time or a window
spread over as many parts as their number needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.session import written_once

PART, PLACE = "_part", "_place"
# Places rise by one from row to row, so Parquet's second format stores next to nothing for them.
AS_DIFFERENCES = {"parquet.writer.version": "PARQUET_2_0", f"parquet.enable.dictionary#{PLACE}": "false"}
_ROW_IN_PART = (1 << 33) - 1  # the low bits of monotonically_increasing_id()


def ordered_parts(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``_part``, which rises with ``order``.

    Range bounds come from a sample and may differ from one execution to the
    next, so the parts are written once to the shared checkpoint folder, and
    every later step reads the same ones.
    """
    return written_once(rows.repartitionByRange(*order).withColumn(PART, F.spark_partition_id()), "ordered")


def ordered_places(rows: DataFrame, *order: Column | str, parts: int | None = None) -> DataFrame:
    """As ``ordered_parts``, with each part sorted, and ``_place``, the number of rows before a row in its part.

    ``parts`` is the number of parts to make; without it, the session's settings decide.
    """
    dealt = rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order)
    placed = dealt.sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PART))
    return written_once(placed.withColumns({PART: F.spark_partition_id(), PLACE: place}), "ordered", **AS_DIFFERENCES)

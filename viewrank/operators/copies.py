"""Records that a producer stored again."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewrank.operators.ordered import PART, ordered_parts
from viewrank.sources.topics import POSITION


def duplicate_records(records: DataFrame) -> DataFrame:
    """Records whose key and value already occur at a smaller offset of their partition.

    ``previous_offset`` is the largest such offset. Null and empty values are
    no copies of each other. Contents are compared by the first 128 bits of a
    SHA-256, so long payloads don't travel. Equal contents may spread over several parts; the
    first row of a part looks at the last row of the part before it.
    """
    both = F.concat(F.coalesce(F.sha2("key", 256), F.lit("")), F.sha2("value", 256))
    content = F.substring(F.unhex(F.sha2(both, 256)), 1, 16)
    rows = records.where(F.octet_length("value") > 0).select(*POSITION, content.alias("content"))
    same = ["topic", "partition", "content"]
    placed = ordered_parts(rows, *same, "offset")
    ends = placed.groupBy(PART).agg(F.max(F.struct(*same, "offset")).alias("_last"))
    ends = ends.select(PART, F.lag("_last").over(Window.orderBy(PART)).alias("_last"))
    within = F.lag("offset").over(Window.partitionBy(PART, *same).orderBy("offset"))
    continued = reduce(and_, [F.col(f"_last.{c}") == F.col(c) for c in same])
    previous = F.coalesce("_within", F.when(continued, F.col("_last.offset")))
    found = placed.withColumn("_within", within).join(ends, PART).withColumn("previous_offset", previous)
    return found.where(F.col("previous_offset").isNotNull()).select(
        *POSITION, "previous_offset", (F.col("offset") - F.col("previous_offset")).alias("offset_gap")
    )

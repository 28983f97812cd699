"""Lines that a site repeats on many of its pages, such as menus and licence notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm.tokenfiles import shared_path

# A line is boilerplate on more than this share of its site's pages, if it
# stands on at least so many of them.
BOILERPLATE_RATIO = 0.05
MIN_PAGES = 5

# A line of these alone is blank.
BLANKS = " \t\v\f\r"


def boilerplate_lines(docs: DataFrame, host: str, ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the hashes of the lines on more than ``ratio`` of its pages.

    A page counts once for each of its lines, and pages of a host with the same
    text count as one: copies of a text don't make its lines boilerplate. The
    copies are taken out by the hash of their text, before any host or line is
    counted, so a host with a third of all pages, or a line on all of them, is
    spread over all tasks.
    """
    pages = docs.where(F.col(host).isNotNull()).select(F.col(host).alias("host"), F.xxhash64("text").alias("page"), "text")
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    lines = pages.select("host", "page", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where(F.btrim("line", F.lit(BLANKS)) != "")
    once = lines.select("host", F.xxhash64("line").alias("line"), "page").distinct()
    counts = once.groupBy("host", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= min_pages)
    common = counts.join(totals, "host").where(F.col("with_line") > ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_list("line").alias("common_lines"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Remove from each text the lines that its site repeats on more than ``ratio`` of its pages.

    Returns the columns of ``docs`` and ``n_dropped_lines``, which replaces a
    column of that name. A site's list holds at most its mean number of lines
    per page divided by ``ratio``. The lists are written to the shared folder
    first, so Spark knows their size when it plans the join: it broadcasts them
    below its threshold and otherwise splits the pages of a large site.

    A null text stays null, pages without a host and blank lines stay as they
    are, pages with equal texts count as one page, and an empty table gives no
    rows.
    """
    path = shared_path(spark, "common-lines")
    boilerplate_lines(docs, host, ratio, min_pages).write.parquet(path)
    common = spark.read.schema("host string, common_lines array<long>").parquet(path).select(
        F.col("host").alias("__host"), F.col("common_lines").alias("__common")
    )
    columns = [c for c in docs.columns if c.lower() != "n_dropped_lines"]
    joined = docs.select(*columns).join(common, F.col(host) == F.col("__host"), "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__common", F.xxhash64(line)))
    joined = joined.withColumn("__kept", F.when(F.col("__common").isNull(), lines).otherwise(kept))
    dropped = F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)).alias("n_dropped_lines")
    text = F.when(F.col("__common").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n")).alias("text")
    return joined.select(*[text if c == "text" else F.col(c) for c in columns], dropped)

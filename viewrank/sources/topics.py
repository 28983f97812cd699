"""Message-topic records, archived as tables or read live.

A record has the columns of Spark's Kafka source: ``key, value, topic,
partition, offset, timestamp, timestampType``. An archive is a table of such
records; arrival order within it is ascending ``(timestamp, partition,
offset)``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewrank.functions.parsing import decoded_line
from viewrank.session import written_once

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
POSITION = ["topic", "partition", "offset"]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic archive (parquet) as a batch DataFrame of records."""
    return spark.read.parquet(path).select(*RECORD_COLUMNS)


def archive_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of record files read as a stream, oldest file first.

    Stands in for a live topic where no broker is reachable: each new file
    is one delivery of records.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_options(
    servers: str,
    topic: str,
    group: str | None = None,
    starting: str | Mapping[int, int] = "earliest",
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    ``starting`` is ``earliest``, ``latest`` or a map from partition to the
    first offset to read.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if group:
        opts["kafka.group.id"] = group
    if isinstance(starting, str):
        if starting not in ("earliest", "latest"):
            raise ValueError(f"unknown start {starting!r}")
        opts["startingOffsets"] = starting
    else:
        import json

        opts["startingOffsets"] = json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})
    return opts


def topic_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    group: str | None = None,
    starting: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """A live topic read with Spark's Kafka source (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, group, starting)).load()


def record_lines(records: DataFrame) -> DataFrame:
    """Each record's payload as text with its position; the key is ignored.

    Nothing is trimmed, split or filtered; null payloads stay null.
    """
    return records.select(*POSITION, decoded_line(F.col("value")).alias("line"))


def records_with_offset(records: DataFrame) -> DataFrame:
    """Payload text tagged with its offset as ``<line> : <offset>``."""
    return records.where(F.col("value").isNotNull()).select(
        *POSITION,
        F.concat(decoded_line(F.col("value")), F.lit(" : "), F.col("offset").cast("string")).alias("tagged"),
    )


def json_with_position(records: DataFrame) -> DataFrame:
    """JSON-object payloads with the record's ``partition`` and ``offset`` added.

    Payloads that are not one valid JSON object give no row. The two members
    are put before the closing brace, so the others keep their text, whatever
    their precision; only where a payload already has a member of either name
    is the object written anew without it.
    """
    # Inside an array, text before or after the object makes the whole invalid.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit("]")))
    as_map = F.expr("try_variant_get(listed, '$[0]', 'map<string,variant>')")
    obj = records.select(*POSITION, decoded_line(F.col("value")).alias("line")).withColumn("listed", listed).where(
        F.schema_of_variant("listed").startswith("ARRAY<OBJECT")
        & F.expr("try_variant_get(listed, '$[1]', 'variant')").isNull()
    )
    names = F.json_object_keys("line")
    body = F.regexp_replace("line", r"\}\s*\z", "")
    added = F.concat(
        F.when(F.size(names) > 0, F.lit(",")).otherwise(F.lit("")),
        F.lit('"partition":'), F.col("partition").cast("string"), F.lit(',"offset":'), F.col("offset").cast("string"), F.lit("}"),
    )
    extra = F.create_map(
        F.lit("partition"), F.col("partition").cast("variant"),
        F.lit("offset"), F.col("offset").cast("variant"),
    )
    kept = F.map_filter(as_map, lambda k, _: ~k.isin("partition", "offset"))
    taken = F.arrays_overlap(names, F.array(F.lit("partition"), F.lit("offset")))
    return obj.select(*POSITION, F.when(taken, F.to_json(F.map_concat(kept, extra))).otherwise(F.concat(body, added)).alias("json"))


def records_from_offsets(records: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Records at or after a start: ``earliest``, ``latest`` or per-partition offsets.

    A stored archive holds nothing written after the read began, so
    ``latest`` gives no rows. A partition missing from the map starts at its
    first record.
    """
    if isinstance(start, str):
        if start == "earliest":
            return records
        if start == "latest":
            return records.where(F.lit(False))
        raise ValueError(f"unknown start {start!r}")
    if not start:
        return records
    cond = None
    for part, off in start.items():
        c = (F.col("partition") == F.lit(int(part))) & (F.col("offset") < F.lit(int(off)))
        cond = c if cond is None else cond | c
    return records.where(~F.coalesce(cond, F.lit(False)))


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A plain text log as one ``line`` row per line.

    Lines are split at newlines only; a carriage return just before the
    newline is dropped, any other character is kept, and blank lines stay as
    empty strings. Large files are split across tasks by the text reader.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"))


def text_records(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """A plain text log as topic records, so that every job can run on it.

    The offset is the line's number, from 0 over all files in the order of
    their names; there is one topic partition, and no record time. Large files
    are read by many tasks: each counts the lines of its splits, and a split's
    first number is the sum over the splits before it. Lines are as in ``text_lines``.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.regexp_replace("value", "\r\\z", "").cast("binary").alias("value"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = written_once(raw, "text-log")
    splits = lines.groupBy("file", "start").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    earlier = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)  # one row for each split
    splits = splits.select("file", "start", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = lines.join(F.broadcast(splits), ["file", "start"])
    return numbered.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        (F.col("before") + F.col("row") - F.col("first")).alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )


def text_line_stream(spark: SparkSession, path: str) -> DataFrame:
    """New text files in a folder read as a stream of ``line`` rows (rules as ``text_lines``)."""
    raw = spark.readStream.option("lineSep", "\n").text(path)
    return raw.select(F.regexp_replace(F.col("value"), "\r\\z", "").alias("line"))

"""Parse topic records into typed event tables, with a quarantine for bad lines.

Every record lands in exactly one of the parsed table and the rejects. The
parse is a single projection of built-in expressions; writing both outputs
takes one scan (the table is partitioned by parse status).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from viewrank.functions.parsing import (
    ACCESS_SEPARATOR,
    BEHAVIOR_SEPARATOR,
    access_fields,
    behavior_fields,
    decoded_line,
)
from viewrank.sources.topics import POSITION

BEHAVIOR_COLUMNS = POSITION + ["user_id", "item_id", "category_id", "behavior", "event_time"]
ACCESS_COLUMNS = POSITION + ["ip", "user_id", "event_time", "method", "url"]
REJECT_COLUMNS = POSITION + ["line"]


def _split_lines(records: DataFrame, separator: str) -> DataFrame:
    """Decoded ``line`` and its ``tokens``, split once per record.

    A filter on the parse result is pushed below the projection that makes
    it, with every field expression substituted in, and a filter gets no
    common-subexpression elimination: each field would split the line
    again. A generator's output cannot be substituted, so producing
    ``tokens`` through ``inline`` keeps the split to one per record.
    """
    lined = records.select(*POSITION, "timestamp", decoded_line(F.col("value")).alias("line"))
    once = F.array(F.struct(F.split(F.col("line"), separator, -1).alias("tokens")))
    return lined.select(*POSITION, "timestamp", "line", F.inline(once))


def _parse(records: DataFrame, fields: dict, names: list[str]) -> DataFrame:
    typed = [fields[n].alias(n) for n in names if n not in POSITION]
    return records.select(*POSITION, "timestamp", F.col("line"), fields["ok"].alias("parsed_ok"), *typed)


def parse_behavior(records: DataFrame) -> DataFrame:
    """Records with typed behaviour fields, the decoded ``line``, the record
    ``timestamp`` (arrival order) and a ``parsed_ok`` flag."""
    split = _split_lines(records, BEHAVIOR_SEPARATOR)
    return _parse(split, behavior_fields(F.col("line"), F.col("tokens")), BEHAVIOR_COLUMNS)


def parse_access(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Records with typed access-log fields, the decoded ``line``, the record
    ``timestamp`` (arrival order) and a ``parsed_ok`` flag."""
    split = _split_lines(records, ACCESS_SEPARATOR)
    return _parse(split, access_fields(F.col("line"), zone, F.col("tokens")), ACCESS_COLUMNS)


def ingest_behavior(records: DataFrame) -> DataFrame:
    """Behaviour records that parse, as ``BEHAVIOR_COLUMNS``."""
    return parse_behavior(records).where(F.col("parsed_ok")).select(*BEHAVIOR_COLUMNS)


def behavior_rejects(records: DataFrame) -> DataFrame:
    """Behaviour records that do not parse, with their positions and text."""
    return parse_behavior(records).where(~F.col("parsed_ok")).select(*REJECT_COLUMNS)


def ingest_access_log(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Access-log records that parse, as ``ACCESS_COLUMNS``."""
    return parse_access(records, zone).where(F.col("parsed_ok")).select(*ACCESS_COLUMNS)


def access_log_rejects(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Access-log records that do not parse, with their positions and text."""
    return parse_access(records, zone).where(~F.col("parsed_ok")).select(*REJECT_COLUMNS)


@dataclass(frozen=True)
class Ingested:
    """The two tables that one scan of a topic has written, and how many records each got."""

    parsed: DataFrame
    rejects: DataFrame
    n_parsed: int
    n_rejected: int


def write_parsed_and_rejects(parsed: DataFrame, path: str, columns: list[str], mode: str = "errorifexists") -> Ingested:
    """Write the result of a ``parse_*`` function once, as a typed table and a quarantine table.

    Both lie under ``path``, split by status. The typed table has ``columns``;
    the text of a line is kept only for rejects. With the mode ``append``, the
    tables have the earlier records as well, the numbers only the new ones.
    """
    seen = Observation()
    counted = parsed.observe(seen, F.count_if("parsed_ok").alias("parsed"), F.count_if(~F.col("parsed_ok")).alias("rejected"))
    status = F.when(F.col("parsed_ok"), F.lit("parsed")).otherwise(F.lit("rejected"))
    out = counted.select(*columns, F.when(~F.col("parsed_ok"), F.col("line")).alias("line"), status.alias("status"))
    out.write.mode(mode).partitionBy("status").parquet(path)
    stored = parsed.sparkSession.read.schema(out.schema).parquet(path)
    return Ingested(
        stored.where("status = 'parsed'").select(*columns), stored.where("status = 'rejected'").select(*REJECT_COLUMNS),
        seen.get["parsed"], seen.get["rejected"],
    )


def filter_page_views(behavior: DataFrame) -> DataFrame:
    """Rows whose behaviour is exactly ``pv`` (case, spaces and invisible characters matter)."""
    return behavior.where(F.col("behavior") == F.lit("pv"))


def filter_get_requests(access: DataFrame) -> DataFrame:
    """Rows whose method is exactly ``GET``; static files are kept."""
    return access.where(F.col("method") == F.lit("GET"))

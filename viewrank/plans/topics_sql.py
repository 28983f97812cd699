"""Reference SQL (DuckDB dialect) for the topic tools, over the stored tables
registered as views under their own names."""

BEHAVIOR_LINES_SQL = """
SELECT topic, "partition", "offset", decode(value) AS line FROM behavior_records"""

ACCESS_LINES_SQL = """
SELECT topic, "partition", "offset", decode(value) AS line FROM access_records"""

RECORDS_WITH_OFFSET_SQL = """
SELECT topic, "partition", "offset", decode(value) || ' : ' || CAST("offset" AS VARCHAR) AS tagged
FROM behavior_records WHERE value IS NOT NULL"""

# Start offsets used by the registered query: partition 0 from offset
# 1,005,000, partition 2 past any stored offset, the others from their start.
RECORDS_FROM_OFFSETS_START = {0: 1_005_000, 2: 10**15}

RECORDS_FROM_EARLIEST_SQL = """
SELECT * FROM behavior_records"""

RECORDS_FROM_OFFSETS_SQL = """
SELECT * FROM behavior_records
WHERE NOT (("partition" = 0 AND "offset" < 1005000) OR ("partition" = 2 AND "offset" < 1000000000000000))"""

COMMIT_RESETS_SQL = """
WITH ordered AS (
  SELECT *, lag(committed_offset) OVER (
    PARTITION BY group_id, topic, "partition" ORDER BY committed_at, commit_id) AS previous_offset
  FROM consumer_commits
)
SELECT commit_id, group_id, topic, "partition", committed_at, committed_offset, previous_offset
FROM ordered WHERE committed_offset < previous_offset"""

_LAST_COMMITS = """
last AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (committed_at, commit_id)) AS last_offset,
         max(committed_at) AS last_commit_at
  FROM consumer_commits GROUP BY ALL
)"""

CONSUMER_LAG_SQL = f"""
WITH {_LAST_COMMITS},
ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset
  FROM (SELECT topic, "partition", "offset" FROM behavior_records
        UNION ALL SELECT topic, "partition", "offset" FROM access_records) GROUP BY ALL
)
SELECT l.group_id, l.topic, l."partition", l.last_offset, l.last_commit_at, e.end_offset,
       e.end_offset - l.last_offset AS lag
FROM last l LEFT JOIN ends e USING (topic, "partition")"""

RECORDS_AFTER_COMMITS_SQL = f"""
WITH {_LAST_COMMITS},
mine AS (SELECT * FROM last WHERE group_id = 'hot-items-job' AND topic = 'shop.behavior')
SELECT r.* FROM behavior_records r LEFT JOIN mine m USING ("partition")
WHERE r.topic = 'shop.behavior' AND (m.last_offset IS NULL OR r."offset" >= m.last_offset)"""

DUPLICATE_RECORDS_SQL = """
WITH records AS (
  SELECT topic, "partition", "offset", key, value FROM behavior_records
  UNION ALL SELECT topic, "partition", "offset", key, value FROM access_records
),
found AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition", key, value ORDER BY "offset") AS previous_offset
  FROM records WHERE octet_length(value) > 0
)
SELECT topic, "partition", "offset", previous_offset, "offset" - previous_offset AS offset_gap
FROM found WHERE previous_offset IS NOT NULL"""

BACKFILL_TOPIC_SQL ="""
SELECT CAST(NULL AS BLOB) AS key, value FROM behavior_records WHERE value IS NOT NULL"""

"""Reference SQL (DuckDB dialect) for the hot items jobs.

Each constant states, over the stored tables registered as views under
their own names, what the job of the same name returns. The tests compare
the Spark jobs with them on small inputs.
"""

# Parsed behaviour rows: the line rules of the ingest job, restated.
BEHAVIOR_CTE = """
behavior_split AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS line,
         string_split(decode(value), ',') AS f
  FROM behavior_records
),
behavior_typed AS (
  SELECT topic, "partition", "offset", "timestamp", line, len(f) AS nf,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS category_id,
    f[4] AS behavior,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS t
  FROM behavior_split
),
behavior_all AS (
  SELECT *, (line IS NOT NULL AND nf >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
             AND category_id IS NOT NULL AND t IS NOT NULL AND abs(t) <= 9223372036854) AS ok
  FROM behavior_typed
),
behavior AS (
  SELECT topic, "partition", "offset", "timestamp", user_id, item_id, category_id, behavior, t,
         to_timestamp(t) AS event_time
  FROM behavior_all WHERE ok
),
behavior_m AS (
  SELECT *, max(t) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM behavior
),
pv AS (
  SELECT *, t - ((t % 300) + 300) % 300 AS p FROM behavior_m WHERE behavior = 'pv'
),
pv_windows AS (
  SELECT pv.*, p + i * 300 AS e FROM pv, range(1, 13) r(i)
)
"""

INGEST_BEHAVIOR_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", user_id, item_id, category_id, behavior, event_time FROM behavior"""

BEHAVIOR_REJECTS_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", line FROM behavior_all WHERE NOT ok"""

FILTER_PAGE_VIEWS_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", user_id, item_id, category_id, behavior, event_time FROM pv"""

ITEM_EVENT_WINDOWS_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", item_id, to_timestamp(e - 3600) AS window_start, to_timestamp(e) AS window_end
FROM pv_windows"""

ITEM_VIEW_COUNTS_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT item_id, to_timestamp(e) AS window_end, count(*) AS view_count FROM pv_windows GROUP BY item_id, e"""

_ITEM_RANKED = f"""WITH {BEHAVIOR_CTE},
counts AS (SELECT item_id, e, count(*) AS view_count FROM pv_windows GROUP BY item_id, e),
ranked AS (
  SELECT e, item_id, view_count,
         row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank
  FROM counts
)"""

ITEM_RANK_IN_WINDOW_SQL = f"""{_ITEM_RANKED}
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count FROM ranked"""

HOT_ITEMS_SQL = f"""{_ITEM_RANKED}
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rank <= 5"""

HOT_ITEMS_BY_BEHAVIOR_SQL = f"""WITH {BEHAVIOR_CTE},
kept AS (SELECT *, t - ((t % 300) + 300) % 300 AS p FROM behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
counts AS (
  SELECT behavior, item_id, p + i * 300 AS e, count(*) AS view_count
  FROM kept, range(1, 13) r(i) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY behavior, e ORDER BY view_count DESC, item_id) AS rank FROM counts
)
SELECT behavior, to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, view_count
FROM ranked WHERE rank <= 5"""

ITEM_REPORT_SQL = f"""{_ITEM_RANKED}
SELECT to_timestamp(e) AS window_end,
  repeat('=', 35) || chr(10) || '窗口结束时间：' || strftime(to_timestamp(e) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('NO ' || rank || ': 商品ID = ' || item_id || ' 热门度 = ' || view_count || chr(10), '' ORDER BY rank)
  || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ranked WHERE rank <= 5 GROUP BY e"""

ITEM_COUNTS_AFTER_DROP_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT item_id, to_timestamp(e) AS window_end, count(*) AS view_count
FROM pv_windows WHERE m IS NULL OR m < e GROUP BY item_id, e"""

LATE_ITEM_EVENTS_SQL = f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", user_id, item_id, category_id, behavior, event_time FROM pv WHERE m >= p + 3600"""

ITEM_LATENESS_AUDIT_SQL =f"""WITH {BEHAVIOR_CTE}
SELECT topic, "partition", "offset", item_id, event_time,
       CAST(count(*) FILTER (WHERE m >= e) AS INTEGER) AS windows_missed
FROM pv_windows GROUP BY topic, "partition", "offset", item_id, event_time
HAVING count(*) FILTER (WHERE m >= e) >= 1"""

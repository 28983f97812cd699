"""Reference SQL (DuckDB dialect) for the hot pages jobs.

Each constant states, over the stored tables registered as views under
their own names, what the job of the same name returns. ``m`` is the
largest event second of the parsed rows that arrived earlier.
"""

from viewrank.plans.items_sql import BEHAVIOR_CTE

# Parsed access rows: the line rules of the ingest job, restated.
ACCESS_CTE = """
access_split AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS line,
         string_split(decode(value), ' ') AS tk
  FROM access_records
),
access_typed AS (
  SELECT topic, "partition", "offset", "timestamp", line, len(tk) AS nt,
         tk[1] AS ip, tk[2] AS user_id, tk[6] AS method, tk[7] AS url,
         CASE WHEN regexp_full_match(tk[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(tk[4], '%d/%m/%Y:%H:%M:%S') END AS local_time
  FROM access_split
),
access_all AS (
  SELECT *, (line IS NOT NULL AND nt >= 7 AND local_time IS NOT NULL) AS ok FROM access_typed
),
access AS (
  SELECT topic, "partition", "offset", "timestamp", ip, user_id, method, url,
         CAST(epoch(local_time) AS BIGINT) AS t, to_timestamp(CAST(epoch(local_time) AS BIGINT)) AS event_time
  FROM access_all WHERE ok
),
access_m AS (
  SELECT *, max(t) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM access
),
gets AS (
  SELECT *, t - ((t % 5) + 5) % 5 AS p FROM access_m WHERE method = 'GET'
),
get_windows AS (
  SELECT gets.*, p + i * 5 AS e FROM gets, range(1, 121) r(i)
)
"""

ACCESS_COLUMNS = 'topic, "partition", "offset", ip, user_id, event_time, method, url'

INGEST_ACCESS_LOG_SQL = f"""WITH {ACCESS_CTE}
SELECT {ACCESS_COLUMNS} FROM access"""

ACCESS_LOG_REJECTS_SQL = f"""WITH {ACCESS_CTE}
SELECT topic, "partition", "offset", line FROM access_all WHERE NOT ok"""

FILTER_GET_REQUESTS_SQL = f"""WITH {ACCESS_CTE}
SELECT {ACCESS_COLUMNS} FROM gets"""

PAGE_EVENT_WINDOWS_SQL = f"""WITH {ACCESS_CTE}
SELECT topic, "partition", "offset", url, to_timestamp(e - 600) AS window_start, to_timestamp(e) AS window_end
FROM get_windows"""

PAGE_VIEW_COUNTS_SQL = f"""WITH {ACCESS_CTE}
SELECT url, to_timestamp(e) AS window_end, count(*) AS view_count FROM get_windows GROUP BY url, e"""

_ALL_RANKED = f"""WITH {ACCESS_CTE},
counts AS (SELECT url, e, count(*) AS view_count FROM get_windows GROUP BY url, e),
ranked AS (
  SELECT e, url, view_count, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, url) AS rank
  FROM counts
)"""

PAGE_RANK_IN_WINDOW_SQL = f"""{_ALL_RANKED}
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM ranked"""

TOP_PAGES_SQL = f"""{_ALL_RANKED}
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM ranked WHERE rank <= 3"""

LATEST_PAGE_COUNTS_SQL = f"""WITH {ACCESS_CTE}
SELECT url, to_timestamp(e) AS window_end, count(*) AS view_count
FROM get_windows WHERE m IS NULL OR m < e + 61 GROUP BY url, e"""

_HOT_RANKED = f"""WITH {ACCESS_CTE},
counts AS (SELECT url, e, count(*) AS view_count FROM get_windows WHERE m IS NULL OR m < e + 61 GROUP BY url, e),
ranked AS (
  SELECT e, url, view_count, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, url) AS rank
  FROM counts
)"""

HOT_PAGES_SQL = f"""{_HOT_RANKED}
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM ranked WHERE rank <= 3"""

LEADERBOARD_WIDE_SQL = f"""{_HOT_RANKED}
SELECT to_timestamp(e) AS window_end,
  max(url) FILTER (WHERE rank = 1) AS url_1, max(view_count) FILTER (WHERE rank = 1) AS views_1,
  max(url) FILTER (WHERE rank = 2) AS url_2, max(view_count) FILTER (WHERE rank = 2) AS views_2,
  max(url) FILTER (WHERE rank = 3) AS url_3, max(view_count) FILTER (WHERE rank = 3) AS views_3
FROM ranked WHERE rank <= 3 GROUP BY e"""

PAGE_REPORT_SQL = f"""{_HOT_RANKED}
SELECT to_timestamp(e) AS window_end,
  repeat('=', 35) || chr(10) || '窗口结束时间：' || strftime(to_timestamp(e) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)
  || string_agg('NO ' || rank || ': 页面URL = ' || url || ' 浏览量 = ' || view_count || chr(10), '' ORDER BY rank)
  || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ranked WHERE rank <= 3 GROUP BY e"""

LATE_PAGE_EVENTS_SQL = f"""WITH {ACCESS_CTE}
SELECT {ACCESS_COLUMNS} FROM gets WHERE m >= p + 661"""

LATE_EVENT_LINES_SQL = f"""WITH {ACCESS_CTE}
SELECT topic, "partition", "offset",
  'ApacheLogEvent{{ip=''' || ip || ''', userId=''' || user_id || ''', timestamp=' || (t * 1000)
  || ', method=''' || method || ''', url=''' || url || '''}}' AS line
FROM gets WHERE m >= p + 661"""

PAGE_LATENESS_CLASSES_SQL = f"""WITH {ACCESS_CTE}
SELECT topic, "partition", "offset", url, event_time,
  CASE WHEN m IS NULL OR m < p + 6 THEN 'on_time'
       WHEN m < p + 66 THEN 'late_accepted'
       WHEN m < p + 661 THEN 'partly_dropped'
       ELSE 'too_late' END AS lateness_class,
  CAST((SELECT count(*) FROM range(1, 121) r(i) WHERE m >= p + i * 5 + 61) AS INTEGER) AS windows_missed
FROM gets"""

PAGE_WINDOW_REVISIONS_SQL = f"""WITH {ACCESS_CTE}
SELECT to_timestamp(e) AS window_end, count(*) AS revisions, count(DISTINCT url) AS distinct_urls
FROM get_windows WHERE e + 1 <= m AND m < e + 61 GROUP BY e"""

FIRST_PAGE_RANKINGS_SQL = f"""WITH {ACCESS_CTE},
horizon AS (SELECT max(t) AS top FROM access),
counts AS (
  SELECT url, e, count(*) AS view_count FROM get_windows
  WHERE (m IS NULL OR m < e + 2) AND e + 2 <= (SELECT top FROM horizon) GROUP BY url, e
),
ranked AS (
  SELECT e, url, view_count, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, url) AS rank FROM counts
)
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, url, view_count FROM ranked WHERE rank <= 3"""

RANKING_STABILITY_SQL = f"""
WITH first_urls AS ({FIRST_PAGE_RANKINGS_SQL}), last_urls AS ({HOT_PAGES_SQL}),
places AS (SELECT DISTINCT window_end, r AS rank FROM first_urls, range(1, 4) g(r)),
moves AS (
  SELECT p.window_end, p.rank, f.url IS DISTINCT FROM l.url AS moved
  FROM places p
  LEFT JOIN first_urls f ON f.window_end = p.window_end AND f.rank = p.rank
  LEFT JOIN last_urls l ON l.window_end = p.window_end AND l.rank = p.rank
)
SELECT window_end, bool_or(moved) AS changed,
  bool_or(moved) FILTER (WHERE rank = 1) AS rank_1_moved,
  bool_or(moved) FILTER (WHERE rank = 2) AS rank_2_moved,
  bool_or(moved) FILTER (WHERE rank = 3) AS rank_3_moved
FROM moves GROUP BY window_end"""

WINDOWED_TOP_N_SQL =f"""WITH {BEHAVIOR_CTE},
counts AS (SELECT item_id, e, count(*) AS view_count FROM pv_windows GROUP BY item_id, e),
ranked AS (
  SELECT e, item_id, view_count, row_number() OVER (PARTITION BY e ORDER BY view_count DESC, item_id) AS rank
  FROM counts
)
SELECT to_timestamp(e) AS window_end, CAST(rank AS INTEGER) AS rank, CAST(item_id AS VARCHAR) AS key, view_count
FROM ranked WHERE rank <= 5"""

"""Reference SQL (DuckDB dialect) for the leaderboard jobs, over the stored
tables registered as views under their own names."""

from viewrank.plans.pages_sql import HOT_PAGES_SQL, LATEST_PAGE_COUNTS_SQL

CURRENT_LEADERBOARD_SQL = """
-- Tied distinct rows may return any of them; nulls order first, as in Spark.
WITH ranked AS (
  SELECT DISTINCT * FROM page_leaderboard
),
best AS (
  SELECT window_end,
         arg_max(ranked, (batch_id, loaded_at,
                          url_1 IS NOT NULL, url_1, views_1 IS NOT NULL, views_1,
                          url_2 IS NOT NULL, url_2, views_2 IS NOT NULL, views_2,
                          url_3 IS NOT NULL, url_3, views_3 IS NOT NULL, views_3)) AS r,
         count(DISTINCT batch_id) AS revisions
  FROM ranked GROUP BY window_end
)
SELECT window_end, r.url_1, r.views_1, r.url_2, r.views_2, r.url_3, r.views_3, r.loaded_at, r.batch_id, revisions
FROM best"""

# Report lines from the third on, of the text split at newlines (CR LF read as LF).
_REPORT_LINES = """
split AS (
  SELECT report_id, emitted_at, string_split(replace(report, chr(13) || chr(10), chr(10)), chr(10)) AS l
  FROM ranking_reports
),
framed AS (
  SELECT report_id, emitted_at,
         regexp_extract(l[2], '^窗口结束时间：([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9])$', 1) AS we,
         l[3:len(l)] AS body
  FROM split
),
valid AS (
  SELECT report_id, emitted_at, try_strptime(we, '%Y-%m-%d %H:%M:%S.%g') AS window_end, body FROM framed
  WHERE we <> ''
),
rank_lines AS (
  SELECT report_id, emitted_at, window_end, unnest(body) AS line FROM valid WHERE window_end IS NOT NULL
),
parsed AS (
  SELECT report_id, emitted_at, window_end,
         CAST(regexp_extract(line, '^NO ([0-9]+): 页面URL = (.*) 浏览量 = ([0-9]+)$', 1) AS INTEGER) AS rank,
         regexp_extract(line, '^NO ([0-9]+): 页面URL = (.*) 浏览量 = ([0-9]+)$', 2) AS url,
         CAST(regexp_extract(line, '^NO ([0-9]+): 页面URL = (.*) 浏览量 = ([0-9]+)$', 3) AS BIGINT) AS view_count
  FROM rank_lines WHERE regexp_full_match(line, 'NO ([0-9]+): 页面URL = (.*) 浏览量 = ([0-9]+)')
)"""

REPORTS_TO_ROWS_SQL = f"""
WITH {_REPORT_LINES}
SELECT report_id, emitted_at, window_end::TIMESTAMPTZ AS window_end, rank, url, view_count FROM parsed"""

LEGACY_RANKING_CHECK_SQL = f"""
WITH reports AS ({REPORTS_TO_ROWS_SQL}),
counts AS ({LATEST_PAGE_COUNTS_SQL}),
rebuilt AS ({HOT_PAGES_SQL}),
latest AS (SELECT window_end, max((emitted_at, report_id)) AS newest FROM reports GROUP BY window_end),
current AS (
  SELECT r.window_end, r.rank, max(r.url) AS url, max(r.view_count) AS views
  FROM reports r JOIN latest l ON r.window_end = l.window_end AND (r.emitted_at, r.report_id) = l.newest GROUP BY ALL
),
legacy AS (
  SELECT l.window_end, k AS rank, url, views,
    EXISTS (SELECT 1 FROM current e WHERE e.window_end = l.window_end AND e.url = c.url AND e.rank BETWEEN 1 AND k - 1) AS again
  FROM latest l CROSS JOIN range(1, 4) ranks(k) LEFT JOIN current c ON c.window_end = l.window_end AND c.rank = k
),
compared AS (
  SELECT window_end, rank, l.again IS NOT NULL AS in_legacy, r.view_count IS NOT NULL AS in_rebuilt,
    (views IS NULL AND r.view_count IS NULL) OR coalesce(views = r.view_count AND views = c.view_count AND NOT again, false) AS agrees
  FROM legacy l FULL JOIN rebuilt r USING (window_end, rank)
  LEFT JOIN counts c ON c.window_end = l.window_end AND c.url = l.url
),
windows AS (
  SELECT window_end, bool_or(in_legacy) AS old, bool_or(in_rebuilt) AS new, min(rank) FILTER (WHERE NOT agrees) AS first
  FROM compared GROUP BY window_end
)
SELECT window_end,
  CASE WHEN NOT old THEN 'only_rebuilt' WHEN NOT new THEN 'only_legacy' WHEN first IS NULL THEN 'equal' ELSE 'different' END AS status,
  CASE WHEN old AND new THEN CAST(first AS INTEGER) END AS first_difference
FROM windows"""

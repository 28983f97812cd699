"""Reference SQL (DuckDB dialect) for moves between pages and for login alerts."""

from viewrank.plans.pages_sql import ACCESS_CTE

PAGE_MOVES_SQL = f"""WITH {ACCESS_CTE},
steps AS (
  SELECT url, t, lag(url) OVER w AS from_url, lag(t) OVER w AS before FROM gets
  WHERE NOT regexp_matches(lower(split_part(url, '?', 1)), '\\.(css|js|ico|txt|woff2|jpg|png|gif|svg)$')
  WINDOW w AS (PARTITION BY ip ORDER BY t, "timestamp", "partition", "offset")
),
moves AS (SELECT from_url, url AS to_url, count(*) AS moves FROM steps WHERE t - before <= 1800 AND url != from_url GROUP BY ALL)
SELECT from_url, to_url, moves, moves / sum(moves) OVER (PARTITION BY from_url) AS share FROM moves"""

LOGIN_ALERTS_SQL = f"""WITH {ACCESS_CTE},
logins AS (SELECT DISTINCT ip, user_id, t FROM access WHERE user_id NOT IN ('-', '')),
sides AS (
  SELECT 'address' AS kind, ip AS subject, user_id AS partner, t FROM logins
  UNION ALL
  SELECT 'account', user_id, ip, t FROM logins
),
risky AS (
  SELECT a.kind, a.subject, a.t FROM sides a JOIN sides b ON a.kind = b.kind AND a.subject = b.subject AND b.t BETWEEN a.t - 600 AND a.t
  GROUP BY ALL HAVING count(DISTINCT b.partner) >= 2
),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY kind, subject ORDER BY t) AS gap FROM risky),
numbered AS (SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 600) OVER (PARTITION BY kind, subject ORDER BY t) AS alert FROM gaps),
alerts AS (SELECT kind, subject, min(t) AS first, max(t) AS last FROM numbered GROUP BY kind, subject, alert)
SELECT kind, subject, to_timestamp(first) AS alert_start, to_timestamp(last) AS alert_end, count(DISTINCT partner) AS partners
FROM alerts JOIN sides USING (kind, subject) WHERE t BETWEEN first - 600 AND last GROUP BY kind, subject, first, last"""

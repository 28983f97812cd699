"""Reference SQL (DuckDB dialect) for site traffic and busy client addresses."""

from viewrank.plans.pages_sql import ACCESS_CTE

SITE_TRAFFIC_SQL = f"""WITH {ACCESS_CTE},
periods AS (
  SELECT 'hour' AS period, t - t % 3600 AS start, ip, user_id FROM gets
  UNION ALL
  SELECT 'day' AS period, t - t % 86400 AS start, ip, user_id FROM gets
)
SELECT period, to_timestamp(start) AS period_start, count(*) AS requests, count(DISTINCT ip) AS visitors,
  count(DISTINCT user_id) FILTER (WHERE user_id != '-') AS logins
FROM periods GROUP BY period, start"""

CRAWLER_SHARE_SQL = f"""WITH {ACCESS_CTE},
per_ip AS (SELECT e, ip, count(*) AS n FROM get_windows GROUP BY e, ip),
ranked AS (
  SELECT e, ip, n, CAST(sum(n) OVER (PARTITION BY e) AS BIGINT) AS requests,
         row_number() OVER (PARTITION BY e ORDER BY n DESC, ip) AS rank
  FROM per_ip
)
SELECT to_timestamp(e) AS window_end, ip, n AS ip_requests, requests, n / requests AS share FROM ranked WHERE rank = 1"""

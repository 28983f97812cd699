"""Reference SQL (DuckDB dialect) for profiles, returns and carts of shop users, and for rising items."""

from viewrank.plans.items_sql import BEHAVIOR_CTE

_DAYS = f"""WITH {BEHAVIOR_CTE},
dated AS (SELECT *, CAST(floor(t / 86400) AS INTEGER) AS d FROM behavior)"""

USER_PROFILES_SQL = f"""{_DAYS},
hours AS (SELECT user_id, (t - 86400 * d) // 3600 AS h, count(*) AS n FROM dated GROUP BY ALL),
busiest AS (SELECT user_id, h, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, h) AS r FROM hours),
liked AS (
  SELECT user_id, category_id, count(*) AS n FROM dated WHERE behavior IN ('fav', 'cart', 'buy') GROUP BY user_id, category_id
),
lists AS (SELECT user_id, list(category_id ORDER BY n DESC, category_id) AS categories FROM liked GROUP BY user_id),
totals AS (
  SELECT user_id, to_timestamp(min(t)) AS first_active, to_timestamp(max(t)) AS last_active, count(DISTINCT d) AS active_days,
    count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior IN ('fav', 'cart', 'buy')) AS preferences,
    count(*) FILTER (WHERE behavior = 'buy') AS purchases
  FROM dated GROUP BY user_id
)
SELECT user_id, first_active, last_active, active_days, CAST(h AS INTEGER) AS busiest_hour, views, preferences, purchases,
  coalesce(categories, []) AS categories
FROM totals JOIN busiest USING (user_id) LEFT JOIN lists USING (user_id) WHERE r = 1"""

USER_RETENTION_SQL = f"""{_DAYS},
firsts AS (SELECT user_id, min(d) AS f FROM dated GROUP BY user_id),
cohorts AS (SELECT f, count(*) AS cohort FROM firsts GROUP BY f),
back AS (SELECT f, d - f AS days_later, count(DISTINCT user_id) AS users FROM dated JOIN firsts USING (user_id) GROUP BY ALL)
SELECT DATE '1970-01-01' + f AS first_day, days_later, users, cohort, users / cohort AS share FROM back JOIN cohorts USING (f)"""

RISING_ITEMS_SQL = f"""{_DAYS},
counts AS (SELECT d, item_id, count(*) AS n FROM dated WHERE behavior = 'pv' GROUP BY d, item_id),
gains AS (
  SELECT a.d, a.item_id, a.n AS views, coalesce(b.n, 0) AS views_before, a.n - coalesce(b.n, 0) AS gain
  FROM counts a LEFT JOIN counts b ON b.d = a.d - 1 AND b.item_id = a.item_id
  WHERE a.d - 1 IN (SELECT d FROM counts)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY d ORDER BY gain DESC, item_id) AS r FROM gains WHERE gain > 0)
SELECT DATE '1970-01-01' + d AS day, CAST(r AS INTEGER) AS rank, item_id, views, views_before, gain FROM ranked WHERE r <= 10"""

ABANDONED_CARTS_SQL = f"""WITH {BEHAVIOR_CTE},
carts AS (SELECT DISTINCT user_id, item_id, t FROM behavior WHERE behavior = 'cart'),
buys AS (SELECT DISTINCT user_id, item_id, t AS b FROM behavior WHERE behavior = 'buy')
SELECT user_id, item_id, to_timestamp(t) AS carted_at, to_timestamp(min(b) FILTER (WHERE b > t + 86400)) AS bought_at
FROM carts LEFT JOIN buys USING (user_id, item_id)
WHERE t + 86400 <= (SELECT max(t) FROM behavior)
GROUP BY user_id, item_id, t HAVING count(*) FILTER (WHERE b BETWEEN t AND t + 86400) = 0"""

"""Reference SQL (DuckDB dialect) for shop visits and the purchase funnel."""

from viewrank.plans.items_sql import BEHAVIOR_CTE

# Rows with the same second are peers, so they always share a visit.
_VISIT_ROWS = f"""WITH {BEHAVIOR_CTE},
gaps AS (
  SELECT user_id, t, behavior, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS gap FROM behavior
),
visit_rows AS (
  SELECT user_id, t, behavior,
         count(*) FILTER (WHERE gap IS NULL OR gap > 1800) OVER (PARTITION BY user_id ORDER BY t) AS visit
  FROM gaps
)"""

USER_VISITS_SQL = f"""{_VISIT_ROWS}
SELECT user_id, to_timestamp(min(t)) AS visit_start, to_timestamp(max(t)) AS visit_end, count(*) AS actions,
  count(*) FILTER (WHERE behavior = 'pv') AS views, count(*) FILTER (WHERE behavior = 'cart') AS carts,
  count(*) FILTER (WHERE behavior = 'fav') AS favourites, count(*) FILTER (WHERE behavior = 'buy') AS purchases
FROM visit_rows GROUP BY user_id, visit"""

PURCHASE_FUNNEL_SQL = f"""{_VISIT_ROWS},
started AS (
  SELECT user_id, visit, min(t) AS start, min(t) FILTER (WHERE behavior = 'pv') AS viewed
  FROM visit_rows GROUP BY user_id, visit
),
carts AS (
  SELECT user_id, visit, min(t) AS carted FROM visit_rows JOIN started USING (user_id, visit)
  WHERE behavior = 'cart' AND t >= viewed GROUP BY user_id, visit
),
purchases AS (
  SELECT DISTINCT user_id, visit, true AS purchased FROM visit_rows JOIN carts USING (user_id, visit)
  WHERE behavior = 'buy' AND t >= carted
)
SELECT CAST(to_timestamp(start) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS visits, count(viewed) AS viewed,
  count(carted) AS carted, count(purchased) AS purchased
FROM started LEFT JOIN carts USING (user_id, visit) LEFT JOIN purchases USING (user_id, visit)
GROUP BY day"""

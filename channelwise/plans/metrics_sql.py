"""Expected results of the channel metrics, as DuckDB SQL.

Built on the load CTEs of ``load_sql``.  DuckDB divides decimals as doubles,
so ratios are computed exactly in integer cents and rounded half up:
``sign(n) * ((|n| * 200 + |d|) // (2 |d|))`` hundredths.
"""

from __future__ import annotations

from channelwise.plans.load_sql import WAREHOUSE_CTES


def ratio_sql(num: str, den: str) -> str:
    """num / den rounded half up to 2 places as DECIMAL(20,2); NULL on 0 or NULL."""
    n = f"CAST(round(({num}) * 100) AS HUGEINT)"
    d = f"CAST(round(({den}) * 100) AS HUGEINT)"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({n}) * sign({d}) * ((abs({n}) * 200 + abs({d})) // (2 * abs({d}))) "
        f"AS DECIMAL(38,0)) / 100 AS DECIMAL(20,2)) END"
    )


METRIC_CTES = (
    WAREHOUSE_CTES
    + """,
daily_rev AS (
    SELECT CAST(o.order_timestamp AS DATE) AS order_date, c.channel_name,
           CAST(sum(o.revenue) AS DECIMAL(20,2)) AS total_revenue, count(*) AS order_count
    FROM clean_orders o JOIN channels c ON o.channel_id = c.channel_id
    GROUP BY 1, 2
),
daily_sp AS (
    SELECT s.spend_date, c.channel_name,
           CAST(sum(s.raw_spend) AS DECIMAL(20,2)) AS total_raw_spend,
           CAST(sum(s.net_spend) AS DECIMAL(20,2)) AS total_net_spend
    FROM clean_spend s JOIN channels c ON s.channel_id = c.channel_id
    GROUP BY 1, 2
),
per_channel AS (
    SELECT c.channel_name,
           coalesce(o.orders, 0) AS orders,
           CAST(coalesce(o.revenue, 0) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(s.spend, 0) AS DECIMAL(20,2)) AS spend,
           s.spend AS raw_spend_sum
    FROM channels c
    LEFT JOIN (SELECT channel_id, count(*) AS orders, sum(revenue) AS revenue
               FROM clean_orders GROUP BY 1) o ON o.channel_id = c.channel_id
    LEFT JOIN (SELECT channel_id, sum(net_spend) AS spend FROM clean_spend GROUP BY 1) s
           ON s.channel_id = c.channel_id
)"""
)

DAILY_REVENUE_SQL = METRIC_CTES + "\nSELECT * FROM daily_rev"

DAILY_SPEND_SQL = METRIC_CTES + "\nSELECT * FROM daily_sp"

DAILY_ROAS_SQL = (
    METRIC_CTES
    + f"""
SELECT r.order_date, r.channel_name, r.total_revenue, s.total_net_spend,
       {ratio_sql("r.total_revenue", "s.total_net_spend")} AS roas
FROM daily_rev r JOIN daily_sp s
  ON r.order_date = s.spend_date AND r.channel_name = s.channel_name"""
)

MONTHLY_REVENUE_SQL = (
    METRIC_CTES
    + """
SELECT channel_name, strftime(order_date, '%Y-%m') AS month,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS monthly_revenue
FROM daily_rev GROUP BY 1, 2"""
)

CHANNEL_ROAS_SQL = (
    METRIC_CTES
    + f"""
SELECT channel_name, revenue AS total_revenue, spend AS total_spend,
       {ratio_sql("revenue", "spend")} AS overall_roas
FROM per_channel"""
)

CHANNEL_SCORECARD_SQL = (
    METRIC_CTES
    + f"""
SELECT channel_name, orders, revenue, spend,
       CASE WHEN spend = 0 THEN NULL ELSE {ratio_sql("spend", "orders")} END AS cpa,
       {ratio_sql("revenue", "spend")} AS roas
FROM per_channel"""
)

KPI_TOTALS_SQL = (
    METRIC_CTES
    + f"""
SELECT spend, revenue, {ratio_sql("revenue", "spend")} AS roas, orders, unpaid_orders
FROM (SELECT CAST(coalesce(sum(spend), 0) AS DECIMAL(20,2)) AS spend,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue,
             CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
             CAST(coalesce(sum(CASE WHEN channel_name IN ('Email', 'Organic') THEN orders END), 0)
                  AS BIGINT) AS unpaid_orders
      FROM per_channel)"""
)

ALERTS_WITH_REVENUE_SQL = (
    METRIC_CTES
    + """
SELECT a.alert_date, c.channel_name, a.metric, a.current_period_value,
       a.comparison_period_value, r.total_revenue AS revenue_that_day
FROM clean_alerts a JOIN channels c ON a.channel_id = c.channel_id
LEFT JOIN daily_rev r ON r.order_date = a.alert_date AND r.channel_name = c.channel_name"""
)

MONTHLY_CHANNEL_ROAS_SQL = (
    METRIC_CTES
    + f"""
SELECT channel_name, month, revenue, net_spend, {ratio_sql("revenue", "net_spend")} AS roas
FROM (
    SELECT channel_name, month,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(20,2)) AS revenue,
           CAST(coalesce(sum(net_spend), 0) AS DECIMAL(20,2)) AS net_spend
    FROM (
        SELECT c.channel_name, strftime(o.order_timestamp, '%Y-%m') AS month,
               o.revenue, NULL AS net_spend
        FROM clean_orders o JOIN channels c ON o.channel_id = c.channel_id
        UNION ALL
        SELECT c.channel_name, strftime(s.spend_date, '%Y-%m') AS month,
               NULL AS revenue, s.net_spend
        FROM clean_spend s JOIN channels c ON s.channel_id = c.channel_id
    ) GROUP BY 1, 2
)"""
)

MISSING_SPEND_DAYS_SQL = (
    METRIC_CTES
    + """
, o AS (SELECT DISTINCT CAST(o.order_timestamp AS DATE) AS day, c.channel_name
        FROM clean_orders o JOIN channels c ON o.channel_id = c.channel_id
        WHERE c.channel_name IN ('Google Ads', 'Meta Ads')),
s AS (SELECT DISTINCT s.spend_date AS day, c.channel_name
      FROM clean_spend s JOIN channels c ON s.channel_id = c.channel_id
      WHERE c.channel_name IN ('Google Ads', 'Meta Ads'))
SELECT coalesce(o.day, s.day) AS day, coalesce(o.channel_name, s.channel_name) AS channel_name,
       CASE WHEN s.day IS NULL THEN 'no_spend' ELSE 'no_orders' END AS side
FROM o FULL OUTER JOIN s ON o.day = s.day AND o.channel_name = s.channel_name
WHERE o.day IS NULL OR s.day IS NULL"""
)

MISSING_ORDER_DAYS_SQL = (
    METRIC_CTES
    + """
, d AS (SELECT DISTINCT CAST(o.order_timestamp AS DATE) AS day, c.channel_name
        FROM clean_orders o JOIN channels c ON o.channel_id = c.channel_id
        WHERE CAST(o.order_timestamp AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2026-07-01'),
spans AS (SELECT channel_name, min(day) AS lo, max(day) AS hi FROM d GROUP BY 1),
calendar AS (SELECT channel_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
             FROM spans)
SELECT channel_name, day FROM calendar
EXCEPT
SELECT channel_name, day FROM d"""
)

"""Expected results of the post-load audits and the quality log, as DuckDB SQL."""

from __future__ import annotations

from channelwise.plans.load_sql import WAREHOUSE_CTES

ROW_COUNT_RECONCILIATION_SQL = (
    WAREHOUSE_CTES
    + """
SELECT 'staging_orders' AS tbl, count(*) AS row_count FROM staging_orders
UNION ALL SELECT 'orders', count(*) FROM clean_orders
UNION ALL SELECT 'staging_spend', count(*) FROM staging_spend
UNION ALL SELECT 'spend', count(*) FROM clean_spend
UNION ALL SELECT 'staging_alerts', count(*) FROM staging_alerts
UNION ALL SELECT 'alerts', count(*) FROM clean_alerts"""
)

LOADED_DUPLICATE_KEYS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT arg_min(transaction_id, (export_file, line_no)) AS transaction_id, count(*) AS n
FROM order_typed WHERE transaction_id IS NOT NULL
GROUP BY upper(transaction_id) HAVING count(*) > 1"""
)

ORDERS_NULL_PROFILE_SQL = (
    WAREHOUSE_CTES
    + """
SELECT count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE product IS NULL) AS null_product,
       count(*) FILTER (WHERE revenue IS NULL) AS null_revenue
FROM order_typed"""
)

ORDERS_OUT_OF_RANGE_SQL = (
    WAREHOUSE_CTES
    + """
SELECT * FROM clean_orders
WHERE order_timestamp < TIMESTAMP '2020-01-01 00:00:00'
   OR order_timestamp > TIMESTAMP '2026-07-01 00:00:00'"""
)

NEGATIVE_REVENUE_ORDERS_SQL = WAREHOUSE_CTES + "\nSELECT * FROM clean_orders WHERE revenue < 0"

NEGATIVE_SPEND_ROWS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT export_file, line_no, spend_date, channel_id, campaign_name, raw_spend, net_spend
FROM spend_typed WHERE raw_spend < 0 OR net_spend < 0"""
)

UNKNOWN_ORDER_CHANNELS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT arg_min(channel, (export_file, line_no)) AS channel
FROM staging_orders s
WHERE channel IS NOT NULL AND upper(trim(channel, ' ')) NOT IN (SELECT k FROM ch)
GROUP BY upper(channel)"""
)

UNKNOWN_ALERT_METRICS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT arg_min(metric, (export_file, line_no)) AS metric
FROM clean_alerts
WHERE upper(metric) NOT IN ('ROAS', 'CPA', 'CTR', 'CONVERSION RATE')
GROUP BY upper(metric)"""
)

DUPLICATE_ORDER_ROWS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT transaction_id, customer_id, order_timestamp, channel_id, revenue, product, count(*) AS n
FROM order_typed GROUP BY ALL HAVING count(*) > 1"""
)

DUPLICATE_SPEND_ROWS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT spend_date, channel_id, campaign_name, raw_spend, net_spend, count(*) AS n
FROM clean_spend GROUP BY ALL HAVING count(*) > 1"""
)

ORPHAN_ORDERS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT export_file, line_no, channel_id FROM order_typed t
WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = t.channel_id)"""
)

ORPHAN_SPEND_SQL = (
    WAREHOUSE_CTES
    + """
SELECT export_file, line_no, channel_id FROM spend_typed t
WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = t.channel_id)"""
)

REVENUE_OUTLIERS_SQL = (
    WAREHOUSE_CTES
    + """
SELECT * FROM clean_orders
WHERE CAST(revenue AS DOUBLE) > (
    SELECT avg(CAST(revenue AS DOUBLE)) + 3 * stddev_pop(CAST(revenue AS DOUBLE)) FROM clean_orders)"""
)

ZERO_SPEND_COUNT_SQL = (
    WAREHOUSE_CTES + "\nSELECT count(*) FILTER (WHERE raw_spend = 0) AS zero_spend_rows FROM clean_spend"
)

CHANNEL_LABEL_MAP_SQL = (
    WAREHOUSE_CTES
    + """
, names AS (SELECT upper(channel_name) AS k, channel_name FROM channels)
SELECT 'staging_orders' AS source_table, s.channel AS raw_label, n.channel_name AS canonical_name,
       count(*) AS rows
FROM staging_orders s LEFT JOIN names n ON n.k = upper(trim(s.channel, ' '))
WHERE s.channel IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'staging_spend', s.channel, n.channel_name, count(*)
FROM staging_spend s
LEFT JOIN (SELECT * FROM names WHERE channel_name IN ('Google Ads', 'Meta Ads')) n
       ON n.k = upper(replace(trim(s.channel, ' '), '_', ' '))
WHERE s.channel IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'staging_alerts', s.channel, n.channel_name, count(*)
FROM staging_alerts s LEFT JOIN names n ON n.k = upper(trim(s.channel, ' '))
WHERE s.channel IS NOT NULL GROUP BY 1, 2, 3"""
)

NONSTANDARD_SPEND_LABELS_SQL = """
SELECT raw_label, canonical, count(*) AS rows FROM (
    SELECT channel AS raw_label,
           CASE upper(replace(trim(channel, ' '), '_', ' '))
               WHEN 'GOOGLE ADS' THEN 'Google Ads' WHEN 'META ADS' THEN 'Meta Ads' END AS canonical
    FROM staging_spend)
WHERE raw_label IS DISTINCT FROM canonical
GROUP BY 1, 2"""

QUALITY_LOG_SUMMARY_SQL = """
WITH order_copies AS (
    SELECT count(*) - 1 AS n FROM staging_orders
    GROUP BY upper(transaction_id), upper(customer_id), upper(order_timestamp), upper(channel),
             upper(revenue), upper(product)
),
spend_copies AS (
    SELECT count(*) - 1 AS n FROM staging_spend
    GROUP BY upper(spend_date), upper(channel), upper(campaign_name), upper(raw_spend),
             upper(net_spend)
),
entries AS (
    SELECT 'exact_duplicate' AS issue_type, (SELECT sum(n) FROM order_copies)
                                           + (SELECT sum(n) FROM spend_copies) AS flagged_rows
    UNION ALL
    SELECT 'null_revenue', count(*) FROM staging_orders
    WHERE revenue IS NULL OR trim(revenue, ' ') = ''
    UNION ALL
    SELECT 'zero_spend_suspicious', count(*) FROM staging_spend
    WHERE regexp_full_match(trim(raw_spend, ' '), '[+-]?[0-9]+(\\.[0-9]*)?')
      AND TRY_CAST(trim(raw_spend, ' ') AS DECIMAL(10,2)) = 0
)
SELECT issue_type, CAST(flagged_rows AS BIGINT) AS flagged_rows FROM entries WHERE flagged_rows > 0"""

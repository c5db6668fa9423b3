"""Expected results of the warehouse loads, as DuckDB SQL.

Each constant states, over tables registered under their own names
(``staging_orders``, ``staging_spend``, ``staging_alerts``, ``channels``),
the rows the matching load returns.  The tests run them in DuckDB and compare
with the Spark jobs; the shared CTEs are reused by the metric and audit SQL.
Columns whose values are open (surrogate ids) are left out.
"""

from __future__ import annotations

CHANNEL_KEYS_CTE = """
ch AS (
    SELECT upper(channel_name) AS k, min(channel_id) AS channel_id
    FROM channels GROUP BY 1
),
paid_ch AS (
    SELECT upper(channel_name) AS k, min(channel_id) AS channel_id
    FROM channels WHERE channel_name IN ('Google Ads', 'Meta Ads') GROUP BY 1
)"""

PLAIN_DECIMAL = r"'[+-]?[0-9]+(\.[0-9]*)?'"


def _decimal(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, {PLAIN_DECIMAL}) THEN TRY_CAST({t} AS DECIMAL(10,2)) END"


def _date(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


ORDER_TYPED_CTE = f"""
order_survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT export_file, line_no, transaction_id, customer_id, order_timestamp, channel,
               revenue, product,
               row_number() OVER (
                   PARTITION BY upper(transaction_id), upper(customer_id), upper(order_timestamp),
                                upper(channel), upper(revenue), upper(product)
                   ORDER BY export_file, line_no) AS rn
        FROM staging_orders)
    WHERE rn = 1
),
order_typed AS (
    SELECT s.export_file, s.line_no,
           s.transaction_id AS raw_transaction_id, s.customer_id AS raw_customer_id,
           s.order_timestamp AS raw_order_timestamp, s.channel AS raw_channel,
           s.revenue AS raw_revenue, s.product AS raw_product,
           s.transaction_id, s.customer_id,
           CASE WHEN regexp_full_match(s.order_timestamp,
                    '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}')
                THEN try_strptime(s.order_timestamp, '%d/%m/%Y %H:%M') END AS order_timestamp,
           ch.channel_id,
           coalesce(trim(s.revenue, ' ') = '', true) AS revenue_blank,
           CASE WHEN coalesce(trim(s.revenue, ' ') = '', true) THEN NULL
                ELSE {_decimal("s.revenue")} END AS revenue,
           trim(s.product, ' ') AS product
    FROM order_survivors s LEFT JOIN ch ON ch.k = upper(trim(s.channel, ' '))
),
order_conflicts AS (
    SELECT upper(transaction_id) AS k FROM order_survivors
    WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
),
order_checked AS (
    SELECT t.*, list_filter([
        CASE WHEN t.order_timestamp IS NULL THEN 'bad_order_timestamp' END,
        CASE WHEN NOT t.revenue_blank AND t.revenue IS NULL THEN 'bad_revenue' END,
        CASE WHEN t.channel_id IS NULL THEN 'unknown_channel' END,
        CASE WHEN t.transaction_id IS NULL THEN 'missing_transaction_id' END,
        CASE WHEN length(t.transaction_id) > 20 THEN 'transaction_id_too_long' END,
        CASE WHEN t.customer_id IS NULL THEN 'missing_customer_id' END,
        CASE WHEN length(t.customer_id) > 20 THEN 'customer_id_too_long' END,
        CASE WHEN t.product IS NULL THEN 'missing_product' END,
        CASE WHEN length(t.product) > 100 THEN 'product_too_long' END,
        CASE WHEN c.k IS NOT NULL THEN 'conflicting_transaction_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM order_typed t LEFT JOIN order_conflicts c ON c.k = upper(t.transaction_id)
),
clean_orders AS (
    SELECT transaction_id, customer_id, order_timestamp, channel_id, revenue, product
    FROM order_checked WHERE len(reasons) = 0
)"""

SPEND_TYPED_CTE = f"""
spend_survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT export_file, line_no, spend_date, channel, campaign_name, raw_spend, net_spend,
               row_number() OVER (
                   PARTITION BY upper(spend_date), upper(channel), upper(campaign_name),
                                upper(raw_spend), upper(net_spend)
                   ORDER BY export_file, line_no) AS rn
        FROM staging_spend)
    WHERE rn = 1
),
spend_typed AS (
    SELECT s.export_file, s.line_no,
           s.spend_date AS raw_spend_date, s.channel AS raw_channel,
           s.campaign_name AS raw_campaign_name, s.raw_spend AS raw_raw_spend,
           s.net_spend AS raw_net_spend,
           {_date("s.spend_date")} AS spend_date,
           paid_ch.channel_id,
           trim(s.campaign_name, ' ') AS campaign_name,
           {_decimal("s.raw_spend")} AS raw_spend,
           {_decimal("s.net_spend")} AS net_spend
    FROM spend_survivors s
    LEFT JOIN paid_ch ON paid_ch.k = upper(replace(trim(s.channel, ' '), '_', ' '))
),
spend_checked AS (
    SELECT t.*, list_filter([
        CASE WHEN t.spend_date IS NULL THEN 'bad_spend_date' END,
        CASE WHEN t.channel_id IS NULL THEN 'channel_not_paid_or_unknown' END,
        CASE WHEN t.campaign_name IS NULL THEN 'missing_campaign_name' END,
        CASE WHEN length(t.campaign_name) > 100 THEN 'campaign_name_too_long' END,
        CASE WHEN t.raw_spend IS NULL THEN 'bad_raw_spend' END,
        CASE WHEN t.net_spend IS NULL THEN 'bad_net_spend' END,
        CASE WHEN t.raw_spend < 0 THEN 'negative_raw_spend' END,
        CASE WHEN t.net_spend < 0 THEN 'negative_net_spend' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM spend_typed t
),
clean_spend AS (
    SELECT spend_date, channel_id, campaign_name, raw_spend, net_spend
    FROM spend_checked WHERE len(reasons) = 0
)"""

ALERT_TYPED_CTE = f"""
alert_typed AS (
    SELECT s.export_file, s.line_no,
           s.alert_date AS raw_alert_date, s.channel AS raw_channel, s.metric AS raw_metric,
           s.old_alert AS raw_old_alert, s.current_period_value AS raw_current_period_value,
           s.comparison_period_value AS raw_comparison_period_value,
           {_date("s.alert_date")} AS alert_date,
           ch.channel_id,
           trim(s.metric, ' ') AS metric,
           CAST(CASE WHEN upper(trim(s.old_alert, ' ')) = 'YES' THEN 1 ELSE 0 END AS TINYINT)
               AS old_alert,
           {_decimal("s.current_period_value")} AS current_period_value,
           {_decimal("s.comparison_period_value")} AS comparison_period_value
    FROM staging_alerts s LEFT JOIN ch ON ch.k = upper(trim(s.channel, ' '))
),
alert_checked AS (
    SELECT t.*, list_filter([
        CASE WHEN t.alert_date IS NULL THEN 'bad_alert_date' END,
        CASE WHEN t.channel_id IS NULL THEN 'unknown_channel' END,
        CASE WHEN t.metric IS NULL THEN 'missing_metric' END,
        CASE WHEN length(t.metric) > 30 THEN 'metric_too_long' END,
        CASE WHEN t.current_period_value IS NULL THEN 'bad_current_period_value' END,
        CASE WHEN t.comparison_period_value IS NULL THEN 'bad_comparison_period_value' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM alert_typed t
),
clean_alerts AS (
    SELECT export_file, line_no, alert_date, channel_id, metric, old_alert,
           current_period_value, comparison_period_value
    FROM alert_checked WHERE len(reasons) = 0
)"""

WAREHOUSE_CTES = "WITH " + ",".join([CHANNEL_KEYS_CTE, ORDER_TYPED_CTE, SPEND_TYPED_CTE, ALERT_TYPED_CTE])

TYPED_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT export_file, line_no, transaction_id, customer_id, order_timestamp, channel_id, revenue,
       product
FROM order_typed"""

ORDERS_LOAD_SQL = WAREHOUSE_CTES + """
SELECT * FROM clean_orders"""

ORDERS_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT export_file, line_no, raw_transaction_id AS transaction_id, raw_customer_id AS customer_id,
       raw_order_timestamp AS order_timestamp, raw_channel AS channel, raw_revenue AS revenue,
       raw_product AS product, reasons
FROM order_checked WHERE len(reasons) > 0"""

TYPED_SPEND_SQL = WAREHOUSE_CTES + """
SELECT export_file, line_no, spend_date, channel_id, campaign_name, raw_spend, net_spend
FROM spend_typed"""

SPEND_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT export_file, line_no, raw_spend_date AS spend_date, raw_channel AS channel,
       raw_campaign_name AS campaign_name, raw_raw_spend AS raw_spend,
       raw_net_spend AS net_spend, reasons
FROM spend_checked WHERE len(reasons) > 0"""

ALERTS_REJECTS_SQL = WAREHOUSE_CTES + """
SELECT export_file, line_no, raw_alert_date AS alert_date, raw_channel AS channel,
       raw_metric AS metric, raw_old_alert AS old_alert,
       raw_current_period_value AS current_period_value,
       raw_comparison_period_value AS comparison_period_value, reasons
FROM alert_checked WHERE len(reasons) > 0"""

"""Business constants of the shop's marketing warehouse.

Every job takes these as parameter defaults, so the checks work on other
tables and thresholds without code changes.
"""

from __future__ import annotations

import datetime as dt

# The four marketing channels, in dimension id order.
CHANNELS = ("Google Ads", "Meta Ads", "Email", "Organic")
# Channels that buy media and therefore have spend rows.
PAID_CHANNELS = ("Google Ads", "Meta Ads")
# Channels without spend.
UNPAID_CHANNELS = ("Email", "Organic")
# Performance metrics an alert may name.
KNOWN_METRICS = ("ROAS", "CPA", "CTR", "Conversion Rate")

# Run time used by date-range and future-date checks unless a job is given one.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)
# Earliest order or spend date treated as plausible.
EARLIEST_VALID = dt.datetime(2020, 1, 1, 0, 0, 0)

# Column length limits of the warehouse facts.
MAX_ID_LEN = 20
MAX_PRODUCT_LEN = 100
MAX_CAMPAIGN_LEN = 100
MAX_METRIC_LEN = 30

# Outlier rules: revenue above mean + K standard deviations.
OUTLIER_K = 3

# Lineage columns the loader adds to every staged export row.
LINEAGE = ("export_file", "line_no", "loaded_at")
# Source order of staged rows.
SOURCE_ORDER = ("export_file", "line_no")

ORDER_COLUMNS = ("transaction_id", "customer_id", "order_timestamp", "channel", "revenue", "product")
SPEND_COLUMNS = ("spend_date", "channel", "campaign_name", "raw_spend", "net_spend")
ALERT_COLUMNS = (
    "alert_date",
    "channel",
    "metric",
    "old_alert",
    "current_period_value",
    "comparison_period_value",
)

# Quality log sentences, one per issue type and source.
DETAIL_ORDER_COPY = "Exact copy of an earlier order row; only the first occurrence is loaded"
DETAIL_NULL_REVENUE = (
    "Revenue is missing; the order is kept for volume counts and left out of revenue sums"
)
DETAIL_SPEND_COPY = "Exact copy of an earlier spend row; only the first occurrence is loaded"
DETAIL_ZERO_SPEND = "Raw spend is zero; check whether the campaign was paused that day"

"""DuckDB SQL reference queries for the expected results of ``features``."""

from cardpulse.plans.common_sql import (
    FEATURES,
    card_features,
    confusion_counts,
    daily_aggregates,
    sample_stddev,
    finite_or_null,
    hourly_aggregates,
    aggregate_by_window,
    zscore,
)

_WINDOWABLE_TRANSACTIONS = f"""(
    SELECT * REPLACE ({finite_or_null("amount")} AS amount) FROM card_txns
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL)"""

_USABLE = """
usable AS (
    SELECT DISTINCT * FROM card_txns
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND amount > 0 AND amount <= 1000000
)"""

HOURLY_FEATURES = aggregate_by_window(
    _WINDOWABLE_TRANSACTIONS, "hour", hourly_aggregates()
)
DAILY_FEATURES = aggregate_by_window(
    _WINDOWABLE_TRANSACTIONS, "day", daily_aggregates()
)
WEEKLY_FEATURES = aggregate_by_window(
    _WINDOWABLE_TRANSACTIONS,
    "week",
    "count(*) AS txn_count_7d, avg(amount) AS avg_amount_7d",
)
CARD_FEATURES = card_features(_WINDOWABLE_TRANSACTIONS, _WINDOWABLE_TRANSACTIONS)

USER_ACTIVITY_FEATURES = f"""
WITH placed AS (
    SELECT user_id, event_type, {finite_or_null("value")} AS amount,
           time_bucket(INTERVAL 15 minute, ts) AS window_start, time_bucket(INTERVAL 6 hour, ts) AS period
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
quarters AS (
    SELECT user_id, period, window_start, count(*) AS count_15m, sum(amount) AS sum_15m, min(amount) AS min_15m
    FROM placed GROUP BY ALL
),
periods AS (
    SELECT user_id, period, count(*) AS count_6h, avg(amount) AS avg_6h, count(DISTINCT event_type) AS types_6h
    FROM placed GROUP BY ALL
)
SELECT * EXCLUDE (period) FROM quarters JOIN periods USING (user_id, period)
"""

TRAILING_FEATURES = f"""
WITH {_USABLE},
figures AS (
    SELECT *, {hourly_aggregates("OVER last_hour")}, {daily_aggregates("OVER last_day")} FROM usable
    WINDOW last_hour AS (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 1 hour PRECEDING),
           last_day AS (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 24 hour PRECEDING)
)
SELECT txn_id, card_id, event_time, {FEATURES}
FROM (SELECT *, {zscore("amount")} AS amount_zscore_vs_24h FROM figures)
"""

RUNNING_FEATURES = f"""
WITH {_USABLE},
figures AS (
    SELECT *, {hourly_aggregates("OVER own_hour")}, {daily_aggregates("OVER own_day")} FROM usable
    WINDOW own_hour AS (PARTITION BY card_id, date_trunc('hour', event_time) ORDER BY event_time),
           own_day AS (PARTITION BY card_id, date_trunc('day', event_time) ORDER BY event_time)
)
SELECT txn_id, card_id, event_time, {FEATURES}, txn_amount_stddev_24h, is_fraud_label
FROM (SELECT *, {zscore("txn_amount_max_1h")} AS amount_zscore_vs_24h FROM figures)
"""

CATEGORY_RISK = f"""
WITH {_USABLE}
SELECT coalesce(merchant_category, 'unknown') AS merchant_category, count(*) AS n_txns,
       count(DISTINCT card_id) AS n_cards, count(*) FILTER (WHERE is_fraud_label IN (0, 1)) AS n_labelled,
       count(*) FILTER (WHERE is_fraud_label = 1) AS n_fraud, n_fraud / nullif(n_labelled, 0) AS fraud_rate,
       avg(amount) AS avg_amount, coalesce(sum(amount) FILTER (WHERE is_fraud_label = 1), 0) AS fraud_amount
FROM usable GROUP BY 1
"""

PRIOR_MERCHANT_RISK = f"""
WITH {_USABLE}
SELECT txn_id, count(*) OVER week AS prior_txns,
       count(*) FILTER (WHERE is_fraud_label IN (0, 1)) OVER week AS prior_labelled,
       count(*) FILTER (WHERE is_fraud_label = 1) OVER week AS prior_fraud,
       prior_fraud / nullif(prior_labelled, 0) AS prior_fraud_rate, avg(amount) OVER week AS prior_avg_amount
FROM usable WHERE merchant <> ''
WINDOW week AS (
    PARTITION BY merchant ORDER BY date_trunc('day', event_time)
    RANGE BETWEEN INTERVAL 7 day PRECEDING AND INTERVAL 1 day PRECEDING
)
"""

CARD_SPENDING_PROFILES = f"""
WITH {_USABLE},
honest AS (FROM usable WHERE is_fraud_label IS DISTINCT FROM 1),
uses AS (SELECT card_id, merchant_category, count(*) AS n FROM honest WHERE merchant_category IS NOT NULL GROUP BY ALL),
favourites AS (
    SELECT card_id, list(merchant_category ORDER BY n DESC, merchant_category) AS names,
           list_sum(list(n ORDER BY n DESC)[1:3]) AS preferred
    FROM uses GROUP BY 1
),
amounts AS (
    SELECT card_id, count(*) AS n_txns, avg(amount) AS avg_amount, {sample_stddev("amount")} AS stddev_amount
    FROM honest GROUP BY 1
)
SELECT amounts.*, names[1] AS category_1, names[2] AS category_2, names[3] AS category_3,
       coalesce(preferred, 0) / n_txns AS preferred_share
FROM amounts LEFT JOIN favourites USING (card_id)
"""

CARD_TESTING_BURSTS = f"""
WITH {_USABLE}
SELECT txn_id, card_id, event_time, count(*) OVER burst AS burst_count, min(event_time) OVER burst AS burst_start
FROM usable WHERE amount BETWEEN 1 AND 5
WINDOW burst AS (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 10 minute PRECEDING)
QUALIFY burst_count >= 3
"""

AMOUNT_ANOMALIES = f"""
WITH {_USABLE}
SELECT txn_id, card_id, amount, count(*) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_mean,
       amount / prior_mean AS amount_ratio
FROM usable
WINDOW earlier AS (PARTITION BY card_id ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY amount >= 8 * prior_mean
"""

CATEGORY_JUMPS = f"""
WITH {_USABLE}
SELECT txn_id, card_id, merchant_category, lag(merchant_category) OVER card AS previous_category,
       (epoch_us(event_time) - lag(epoch_us(event_time)) OVER card) / 1e6 AS gap_seconds
FROM usable WHERE merchant_category IS NOT NULL
WINDOW card AS (PARTITION BY card_id ORDER BY event_time, txn_id)
QUALIFY previous_category IS NOT NULL
    AND row_number() OVER (PARTITION BY card_id, merchant_category ORDER BY event_time, txn_id) = 1
"""

RULE_BACKTEST = f"""
WITH {_USABLE},
flags AS (
    SELECT is_fraud_label,
           txn_id IN (SELECT txn_id FROM ({CARD_TESTING_BURSTS})) AS testing,
           txn_id IN (SELECT txn_id FROM ({AMOUNT_ANOMALIES})) AS anomaly,
           txn_id IN (SELECT txn_id FROM ({CATEGORY_JUMPS})) AS jump
    FROM usable
),
per_rule AS (
    SELECT is_fraud_label, unnest(['card_testing', 'amount_anomaly', 'category_jump', 'any']) AS rule_name,
           unnest([testing, anomaly, jump, testing OR anomaly OR jump]) AS flagged
    FROM flags
)
SELECT rule_name, {confusion_counts("flagged")},
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_score, 400 * fn + 8 * fp AS total_cost
FROM per_rule GROUP BY 1
"""

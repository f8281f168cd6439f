"""DuckDB SQL reference queries for the expected results of ``ingest``."""

from cardpulse.plans.common_sql import ARRIVAL_ORDER, EVENTS, PARSED, VALID_EVENT

_PAYMENT_REJECTION_RULES = """
    CASE WHEN coalesce(card_id, '') = '' THEN 'no_card_id' END,
    CASE WHEN coalesce(merchant, '') = '' THEN 'no_merchant' END,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 'no_amount'
         WHEN amount <= 0 THEN 'amount_not_positive'
         WHEN amount > 1000000 THEN 'amount_too_large' END"""

_TRANSACTION_REASONS = f"""concat_ws(',',
    CASE WHEN coalesce(txn_id, '') = '' THEN 'no_txn_id' END, {_PAYMENT_REJECTION_RULES},
    CASE WHEN event_time IS NULL THEN 'bad_timestamp' END)"""

PARSED_MESSAGES = f"WITH {PARSED} SELECT * EXCLUDE (msg_key) FROM parsed"

MESSAGE_VALIDATION_RESULTS = f"""
WITH {PARSED},
judged AS (SELECT *, CASE WHEN readable THEN {_TRANSACTION_REASONS} ELSE 'unreadable' END AS reasons FROM parsed)
SELECT msg_partition, msg_offset, reasons = '' AS is_valid, reasons FROM judged
"""

TRANSACTION_VALIDATION_RESULTS = f"""
SELECT txn_id, reasons = '' AS is_valid, reasons FROM (SELECT *, {_TRANSACTION_REASONS} AS reasons FROM card_txns)
"""

REQUEST_VALIDATION_RESULTS = f"""
SELECT request_id, coalesce(merchant_category, 'unknown') AS merchant_category, reasons = '' AS is_valid, reasons
FROM (SELECT *, concat_ws(',', {_PAYMENT_REJECTION_RULES}) AS reasons FROM score_requests)
"""

FIRST_ARRIVALS = f"""
WITH {EVENTS}
SELECT txn_id, msg_partition, msg_offset, card_id, amount, event_time,
       count(*) OVER copies AS n_copies, count(DISTINCT amount) OVER copies > 1 AS amounts_differ
FROM txn_events WINDOW copies AS (PARTITION BY txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {ARRIVAL_ORDER}) = 1
"""

TOPIC_QUALITY = f"""
WITH {PARSED},
judged AS (SELECT *, coalesce({VALID_EVENT}, false) AS is_event FROM parsed),
numbered AS (SELECT *, row_number() OVER (PARTITION BY txn_id, is_event ORDER BY {ARRIVAL_ORDER}) AS copy_no FROM judged)
SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (WHERE NOT readable) AS n_unreadable,
       count(*) FILTER (WHERE readable AND NOT is_event) AS n_invalid,
       count(*) FILTER (WHERE is_event) AS n_events,
       count(*) FILTER (WHERE is_event AND copy_no > 1) AS n_resent,
       count(*) FILTER (WHERE is_event AND msg_key IS DISTINCT FROM encode(card_id)) AS n_wrong_key
FROM numbered GROUP BY 1
"""

LATE_EVENTS = f"""
WITH {EVENTS},
marked AS (
    SELECT *, max(event_time) OVER (ORDER BY epoch_us(broker_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - INTERVAL 5 minute AS watermark_ts
    FROM txn_events
)
SELECT msg_partition, msg_offset, card_id, event_time, watermark_ts,
       date_trunc('day', event_time) + INTERVAL 1 day <= watermark_ts AS lost_from_day
FROM marked WHERE date_trunc('hour', event_time) + INTERVAL 1 hour <= watermark_ts
"""

LATENESS_COSTS = f"""
WITH {EVENTS},
choices AS (
    SELECT window_name, unit, length, unnest([0, 2, 5, 15, 60, 1440]) AS allowance_minutes
    FROM (VALUES ('1h', 'hour', INTERVAL 1 hour), ('24h', 'day', INTERVAL 1 day)) windows(window_name, unit, length)
),
judged AS (
    SELECT *, date_trunc(unit, event_time) AS window_start,
           broker_ts > window_start + length + to_minutes(allowance_minutes) AS late
    FROM choices LEFT JOIN txn_events ON true
)
SELECT window_name, allowance_minutes, count(txn_id) AS n_events, count(*) FILTER (WHERE late) AS n_late,
       coalesce(sum(amount) FILTER (WHERE late), 0) AS late_amount,
       count(DISTINCT (card_id, window_start)) FILTER (WHERE late) AS n_windows_hit
FROM judged GROUP BY 1, 2
"""

MERGED_LABELS = f"""
WITH {EVENTS},
arrived AS (
    FROM txn_events WHERE is_fraud_label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ({ARRIVAL_ORDER}) DESC) = 1
)
SELECT coalesce(k.txn_id, a.txn_id) AS txn_id,
       CASE WHEN k.txn_id IS NULL THEN a.card_id ELSE k.card_id END AS card_id,
       CASE WHEN k.txn_id IS NULL THEN a.event_time ELSE k.event_time END AS event_time,
       coalesce(a.is_fraud_label, k.is_fraud_label) AS is_fraud_label,
       CASE WHEN k.txn_id IS NULL THEN 'inserted'
            WHEN a.txn_id IS NOT NULL AND a.is_fraud_label IS DISTINCT FROM k.is_fraud_label THEN 'updated'
            ELSE 'kept' END AS change_kind
FROM (SELECT DISTINCT * FROM fraud_labels) k FULL JOIN arrived a ON a.txn_id = k.txn_id
"""

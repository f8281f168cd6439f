"""DuckDB SQL equivalents of the queries in ``streams``, computed in batch over the full input."""

from cardpulse.plans.common_sql import (
    ARRIVAL_ORDER,
    COLUMN_VECTOR,
    EVENTS,
    MODELS,
    PROBABILITIES,
    VALID_EVENT,
    card_features,
    confusion_counts,
    daily_aggregates,
    decision,
    hourly_aggregates,
    on_time_events,
    aggregate_by_window,
    zscore,
)
from cardpulse.plans.ingest_sql import MERGED_LABELS
from cardpulse.plans.serving_sql import RESPONSES

_CARD_FEATURES = card_features(on_time_events("hour", 5), on_time_events("day", 5))

DUAL_WRITTEN_FEATURES = f"""
WITH {EVENTS}
SELECT *, window_end::DATE AS event_date, window_start = max(window_start) OVER (PARTITION BY card_id) AS is_online
FROM ({_CARD_FEATURES})
"""

LIVE_HOURLY_FEATURES = f"WITH {EVENTS} {aggregate_by_window(on_time_events('hour', 2), 'hour', hourly_aggregates())}"

CLOSED_DAY_FEATURES = f"""
WITH {EVENTS}
SELECT * FROM ({_CARD_FEATURES})
WHERE date_trunc('day', window_start) + INTERVAL 1 day + INTERVAL 5 minute < (SELECT max(broker_ts) FROM txn_events)
"""

DEDUPLICATED_DAILY_FEATURES = f"""
WITH {EVENTS},
first_copies AS (
    FROM {on_time_events("day", 5)}
    QUALIFY row_number() OVER (PARTITION BY card_id, event_time::DATE, txn_id ORDER BY {ARRIVAL_ORDER}) = 1
)
{aggregate_by_window("first_copies", "day", daily_aggregates())}
"""

LIVE_CATEGORY_RISK = f"""
WITH {EVENTS}
SELECT coalesce(merchant_category, 'unknown') AS merchant_category, date_trunc('hour', event_time) AS window_start,
       count(*) AS n_txns, sum(amount) AS amount_sum, count(*) FILTER (WHERE is_fraud_label IN (0, 1)) AS n_labelled,
       count(*) FILTER (WHERE is_fraud_label = 1) AS n_fraud, n_fraud / nullif(n_labelled, 0) AS fraud_rate
FROM {on_time_events("hour", 5)} GROUP BY 1, 2
"""

CARD_TESTING_ALERTS = f"""
WITH {EVENTS},
charges AS (
    SELECT DISTINCT card_id, txn_id, event_time FROM txn_events
    WHERE amount BETWEEN 1 AND 5 AND broker_ts <= event_time + INTERVAL 5 minute
)
SELECT *, count(*) OVER (PARTITION BY card_id ORDER BY event_time RANGE INTERVAL 10 minute PRECEDING) AS burst_count
FROM charges QUALIFY burst_count >= 3
"""

AMOUNT_ANOMALY_ALERTS = f"""
WITH {EVENTS}
SELECT msg_partition, msg_offset, txn_id, card_id, amount,
       count(*) OVER earlier AS prior_count, avg(amount) OVER earlier AS prior_mean
FROM txn_events
WINDOW earlier AS (PARTITION BY card_id ORDER BY {ARRIVAL_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY amount >= 8 * prior_mean
"""

_SCORED_EVENTS = f"""
WITH RECURSIVE {EVENTS}, {MODELS},
with_day AS (
    SELECT *, {daily_aggregates("OVER own_day")} FROM {on_time_events("day", 5)}
    WINDOW own_day AS (PARTITION BY card_id, date_trunc('day', event_time) ORDER BY {ARRIVAL_ORDER})
),
with_hour AS (
    SELECT *, {hourly_aggregates("OVER own_hour")} FROM {on_time_events("hour", 5, "with_day")}
    WINDOW own_hour AS (PARTITION BY card_id, date_trunc('hour', event_time) ORDER BY {ARRIVAL_ORDER})
),
vectors AS (
    SELECT *, {COLUMN_VECTOR} AS vector
    FROM (SELECT *, {zscore("txn_amount_max_1h")} AS amount_zscore_vs_24h FROM with_hour) JOIN saved_models ON deployed
),
{PROBABILITIES}"""

EVENT_DECISIONS = f"""{_SCORED_EVENTS}
SELECT msg_partition, msg_offset, txn_id, card_id, txn_count_1h, txn_count_24h, amount_zscore_vs_24h,
       round(probability, 4) AS fraud_score, {decision("probability")} AS decision
FROM scored
"""

STREAMED_RESPONSES = RESPONSES

SCORE_OUTCOMES = f"""
SELECT scored_at::DATE AS score_date, {confusion_counts("raw_score >= 0.75")}, 400 * fn + 8 * fp AS total_cost
FROM score_log JOIN (SELECT DISTINCT * FROM fraud_labels) USING (txn_id)
WHERE raw_score BETWEEN 0 AND 1 AND is_fraud_label IN (0, 1)
  AND scored_at BETWEEN event_time - INTERVAL 1 hour AND event_time + INTERVAL 1 hour
GROUP BY 1
"""

REPLAYED_ARCHIVE = f"""
WITH valid AS (SELECT DISTINCT * FROM card_txns WHERE {VALID_EVENT})
SELECT *, window_end::DATE AS event_date, window_start = max(window_start) OVER (PARTITION BY card_id) AS is_online
FROM ({card_features("valid", "valid")})
"""

DECISION_OUTCOMES = f"""{_SCORED_EVENTS}
SELECT broker_ts::DATE AS score_date, count(*) AS n_responses,
       count(*) FILTER (WHERE {decision("probability")} = 'FLAG') AS n_flag,
       count(*) FILTER (WHERE {decision("probability")} = 'BLOCK') AS n_block,
       {confusion_counts("probability >= 0.75")},
       count(*) - count(is_fraud_label) AS n_unmatched, 400 * fn + 8 * fp AS total_cost
FROM (SELECT txn_id, broker_ts, probability FROM scored) s LEFT JOIN ({MERGED_LABELS}) l
  ON l.txn_id = s.txn_id AND is_fraud_label IN (0, 1)
 AND broker_ts BETWEEN event_time - INTERVAL 1 hour AND event_time + INTERVAL 1 hour
GROUP BY 1
"""

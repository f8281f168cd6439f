"""DuckDB SQL reference queries for the expected results of ``serving``."""

from cardpulse.plans.common_sql import (
    COLUMN_VECTOR,
    DOCUMENT_VECTOR,
    DOCUMENTS,
    DUMPED_AT,
    FEATURES,
    LABELS_AS_OF,
    MODELS,
    PROBABILITIES,
    VALID_PAYMENT,
    current_versions,
    decision,
    format_per_feature,
    json_number,
)
from cardpulse.plans.stores_sql import DECODED_DOCUMENTS

_FEATURE_LOOKUP = f"""{DOCUMENTS},
looked_up AS (
    SELECT r.*, doc, CASE WHEN doc IS NULL THEN 'cold_start_default' ELSE 'online_store' END AS feature_source
    FROM score_requests r LEFT JOIN card_documents d ON d.card_id = r.card_id AND received_at < expires_at
),
valid_requests AS (FROM looked_up WHERE {VALID_PAYMENT})"""

RESPONSES = f"""
WITH RECURSIVE {_FEATURE_LOOKUP}, {MODELS},
vectors AS (SELECT *, {DOCUMENT_VECTOR} AS vector FROM valid_requests JOIN saved_models ON deployed),
{PROBABILITIES}
SELECT request_id, card_id, received_at, feature_source, round(probability, 4) AS fraud_score,
       {decision("probability")} AS decision
FROM scored
"""

SCORED_REQUESTS = f"""
SELECT request_id, r.card_id, decision IS NOT NULL AS accepted, feature_source, fraud_score, decision
FROM score_requests r LEFT JOIN ({RESPONSES}) USING (request_id)
"""

CUSTOM_MODEL_SCORES = f"""
WITH {_FEATURE_LOOKUP}
SELECT request_id, feature_source,
       CASE WHEN {json_number("doc", "'amount_zscore_vs_24h'")} > 2.5 THEN 0.95 ELSE 0.05 END::DOUBLE AS fraud_score,
       {decision("fraud_score")} AS decision
FROM valid_requests
"""

SERVED_FEATURES = f"""
WITH {_FEATURE_LOOKUP}
SELECT request_id, feature_source,
       {format_per_feature("coalesce(" + json_number("doc", "'{name}'") + ", {default}) AS {name}")}
FROM looked_up
"""

MODEL_INPUTS = f"""
WITH {DOCUMENTS}, {MODELS}
SELECT model_id, card_id, {DOCUMENT_VECTOR} AS input_vector,
       len(list_filter(inputs, lambda name: {json_number("doc", "name")} IS NULL))::INTEGER AS n_defaulted
FROM card_documents, saved_models
"""

LOGGED_DECISIONS = f"""
SELECT response_id, card_id, round(raw_score::DECIMAL(18, 15), 4)::DOUBLE AS fraud_score,
       {decision("raw_score")} AS decision
FROM score_log WHERE raw_score BETWEEN 0 AND 1
"""

MODEL_COMPARISON = f"""
WITH RECURSIVE {_FEATURE_LOOKUP}, {MODELS},
vectors AS (SELECT *, {DOCUMENT_VECTOR} AS vector FROM valid_requests, saved_models),
{PROBABILITIES}
SELECT s.model_id, {decision("s.probability")} AS decision, {decision("d.probability")} AS deployed_decision,
       count(*) AS n_requests, avg(s.probability) AS mean_score
FROM scored s JOIN scored d ON d.request_id = s.request_id AND d.deployed GROUP BY 1, 2, 3
"""

DECISION_BACKTEST = f"""
WITH RECURSIVE {LABELS_AS_OF}, {MODELS},
served AS (
    SELECT event_time, is_fraud_label, coalesce(feature_age_seconds >= 86400, true) AS cold,
           {format_per_feature("CASE WHEN NOT cold THEN {name} END AS {name}")}
    FROM labels_as_of
),
vectors AS (SELECT *, {COLUMN_VECTOR} AS vector FROM served JOIN saved_models ON deployed),
{PROBABILITIES}
SELECT event_time::DATE AS txn_date, {decision("probability")} AS decision, count(*) AS n_txns,
       count(*) FILTER (WHERE is_fraud_label = 1) AS n_fraud, count(*) FILTER (WHERE cold) AS n_cold_start,
       CASE WHEN decision = 'ALLOW' THEN 400 * n_fraud ELSE 8 * (n_txns - n_fraud) END AS error_cost
FROM scored GROUP BY 1, 2
"""

DECISIONS_BY_STORE = f"""
WITH RECURSIVE {DOCUMENTS}, {MODELS},
sides AS (
    SELECT card_id, doc, {FEATURES}, model_id, inputs
    FROM card_documents JOIN {current_versions(f"emitted_at <= {DUMPED_AT}")} USING (card_id)
    JOIN saved_models ON deployed
),
vectors AS (
    SELECT card_id, model_id, true AS is_online, {DOCUMENT_VECTOR} AS vector FROM sides
    UNION ALL SELECT card_id, model_id, false, {COLUMN_VECTOR} FROM sides
),
{PROBABILITIES}
SELECT card_id, max(probability) FILTER (WHERE is_online) AS online_score,
       max(probability) FILTER (WHERE NOT is_online) AS offline_score,
       {decision("online_score")} AS online_decision, {decision("offline_score")} AS offline_decision,
       online_decision <> offline_decision AS flipped
FROM scored GROUP BY 1
"""

SCORING_HEALTH = f"""
SELECT CASE WHEN bool_or(doc_status = 'live') THEN 'ok' ELSE 'degraded' END AS status,
       (SELECT max(model_id) FROM model_artifacts) AS model_id,
       count(*) FILTER (WHERE doc_status = 'live') AS n_live,
       count(*) FILTER (WHERE doc_status = 'expired') AS n_expired,
       count(*) FILTER (WHERE doc_status = 'unreadable') AS n_unreadable, max(updated_at) AS newest_update
FROM ({DECODED_DOCUMENTS})
"""

COLD_STARTS = f"""
WITH {DOCUMENTS},
outcomes AS (
    SELECT received_at, (epoch_us(received_at) - epoch_us(expires_at)) / 1e6 + 86400 AS age,
           CASE WHEN expires_at IS NULL THEN 'absent' WHEN expires_at <= received_at THEN 'expired'
                WHEN doc IS NULL THEN 'unreadable' ELSE 'served' END AS outcome
    FROM score_requests LEFT JOIN card_entries USING (card_id) WHERE {VALID_PAYMENT}
)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_requests,
       count(*) FILTER (WHERE outcome = 'absent') AS n_absent,
       count(*) FILTER (WHERE outcome = 'expired') AS n_expired,
       count(*) FILTER (WHERE outcome = 'unreadable') AS n_unreadable,
       count(*) FILTER (WHERE outcome = 'served') AS n_served, 1 - n_served / n_requests AS cold_start_rate,
       avg(age) FILTER (WHERE outcome = 'served') AS mean_age_seconds
FROM outcomes GROUP BY 1
"""

FEATURE_FRESHNESS = """
SELECT emitted_at::DATE AS emit_date, count(*) AS n_versions, quantile_cont(delay, 0.5) AS p50_seconds,
       quantile_cont(delay, 0.99) AS p99_seconds, max(delay) AS max_seconds,
       avg((delay < 1.5)::INTEGER) AS share_on_target
FROM (SELECT DISTINCT *, (epoch_us(emitted_at) - epoch_us(ingested_at)) / 1e6 AS delay FROM offline_features)
WHERE ingested_at IS NOT NULL GROUP BY 1
"""

DAILY_RANKING_QUALITY = """
WITH ranked AS (
    SELECT scored_at::DATE AS score_date, is_fraud_label AS label,
           rank() OVER (PARTITION BY score_date ORDER BY raw_score)
               + (count(*) OVER (PARTITION BY score_date, raw_score) - 1) / 2 AS mid_rank,
           avg(label) OVER (PARTITION BY score_date ORDER BY raw_score DESC) AS precision_score
    FROM score_log JOIN (SELECT DISTINCT txn_id, is_fraud_label FROM fraud_labels) USING (txn_id)
    WHERE raw_score BETWEEN 0 AND 1 AND is_fraud_label IN (0, 1)
)
SELECT score_date, count(*) FILTER (WHERE label = 1) AS n_positive, count(*) FILTER (WHERE label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_auc,
       avg(precision_score) FILTER (WHERE label = 1) AS average_precision
FROM ranked GROUP BY 1
"""

CUSTOM_STORE_SCORES = f"""
WITH RECURSIVE {MODELS},
served AS (
    SELECT request_id, v.* FROM (FROM score_requests WHERE {VALID_PAYMENT}) r
    LEFT JOIN {current_versions(f"emitted_at <= {DUMPED_AT}")} v
      ON v.card_id = r.card_id AND received_at < emitted_at + INTERVAL 86400 second
),
vectors AS (SELECT *, {COLUMN_VECTOR} AS vector FROM served JOIN saved_models ON deployed),
{PROBABILITIES}
SELECT request_id, CASE WHEN card_id IS NULL THEN 'cold_start_default' ELSE 'online_store' END AS feature_source,
       probability AS raw_score, {decision("probability")} AS decision
FROM scored
"""

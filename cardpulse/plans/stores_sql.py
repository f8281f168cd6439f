"""DuckDB SQL reference queries for the expected results of ``stores``."""

from cardpulse.plans.common_sql import (
    DOCUMENTS,
    DUMPED_AT,
    EVENTS,
    FEATURE_NAMES,
    FEATURES,
    VALID_EVENT,
    card_features,
    current_versions,
    format_per_feature,
    finite_or_null,
    hourly_aggregates,
    json_number,
    json_object,
    aggregate_by_window,
)

_STORED = "stored AS (SELECT DISTINCT *, window_end::DATE AS event_date FROM offline_features)"
_FINITE_FEATURES = f"[{format_per_feature(finite_or_null('{name}'))}]"

BACKFILLED_STORE = f"""
WITH valid AS (FROM card_txns WHERE {VALID_EVENT}),
computed AS ({card_features("valid", "valid")}),
streamed AS (
    SELECT card_id, window_start, window_end, {FEATURES}, txn_amount_stddev_24h
    FROM offline_features ANTI JOIN computed USING (card_id, window_start) WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, window_start ORDER BY batch_id DESC) = 1
)
SELECT *, window_end::DATE AS event_date, 'backfill' AS origin FROM computed
UNION ALL
SELECT *, window_end::DATE, 'stream' FROM streamed
"""

PARTITION_CONTENTS = f"""
WITH {_STORED}
SELECT event_date, count(*) AS n_rows, count(DISTINCT card_id) AS n_cards, count(DISTINCT batch_id) AS n_batches,
       min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       sum(txn_count_1h)::BIGINT AS total_txn_count
FROM stored GROUP BY 1
"""

VERSIONS_IN_RANGE = f"""
WITH {_STORED}
SELECT card_id, window_start, batch_id, event_date, {FEATURES}
FROM stored WHERE card_id IS NOT NULL AND event_date BETWEEN DATE '2025-04-02' AND DATE '2025-04-04'
"""

COMPACTED_HISTORY = f"""
WITH {_STORED}
SELECT card_id, window_start, window_end, {FEATURES}, txn_amount_stddev_24h, batch_id, emitted_at,
       count(*) OVER versions AS n_versions, min(emitted_at) OVER versions AS first_emitted_at
FROM stored WHERE card_id IS NOT NULL WINDOW versions AS (PARTITION BY card_id, window_start)
QUALIFY batch_id = max(batch_id) OVER versions
"""

WAREHOUSE_LOADS = f"""
WITH {_STORED}
SELECT emitted_at::DATE AS load_date, count(*) AS rows_loaded,
       (sum(count(*)) OVER (ORDER BY load_date))::BIGINT AS rows_total, max(batch_id) AS max_batch_id,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM stored GROUP BY 1
"""

REFRESHED_FEATURES = f"""
WITH {EVENTS},
runs AS (SELECT card_id, event_time::DATE AS day, max(broker_ts::DATE) AS refreshed_on FROM txn_events GROUP BY ALL)
SELECT f.*, refreshed_on
FROM ({card_features("txn_events", "txn_events")}) f JOIN runs r ON r.card_id = f.card_id AND day = window_start::DATE
"""

# Excludes the payload column, whose whitespace and number formatting are unspecified.
ONLINE_SNAPSHOT_VALUES = f"""
SELECT 'features:' || card_id AS store_key, {FEATURES}, emitted_at + INTERVAL 86400 second AS expires_at
FROM {current_versions("emitted_at <= TIMESTAMPTZ '2025-04-09 00:00:00+00'")}
WHERE expires_at > TIMESTAMPTZ '2025-04-09 00:00:00+00'
"""

UPDATED_ONLINE_STORE = f"""
WITH changes AS (SELECT 'features:' || card_id AS store_key, * FROM {current_versions(f"emitted_at > {DUMPED_AT}")}),
dump AS (SELECT *, {json_object("payload")} AS doc FROM online_vectors)
SELECT store_key,
       CASE WHEN store_key IN (SELECT store_key FROM dump) THEN 'replaced' ELSE 'inserted' END AS change_kind,
       emitted_at + INTERVAL 86400 second AS expires_at, txn_count_1h::DOUBLE AS txn_count_1h,
       {finite_or_null("amount_zscore_vs_24h")} AS amount_zscore_vs_24h
FROM changes
UNION ALL
SELECT store_key, 'kept', expires_at, {json_number("doc", "'txn_count_1h'")},
       {json_number("doc", "'amount_zscore_vs_24h'")}
FROM dump ANTI JOIN changes USING (store_key)
"""

DECODED_DOCUMENTS = f"""
WITH {DOCUMENTS},
judged AS (
    SELECT card_id,
           CASE WHEN expires_at <= {DUMPED_AT} THEN 'expired'
                WHEN doc IS NULL THEN 'unreadable' ELSE 'live' END AS doc_status,
           CASE WHEN doc_status = 'live' THEN doc END AS live
    FROM card_entries
)
SELECT card_id, doc_status, {format_per_feature(json_number("live", "'{name}'") + " AS {name}")},
       try_cast(json_extract_string(live, '_updated_at') AS TIMESTAMPTZ) AS updated_at
FROM judged
"""

_COMPARED = f"""{DOCUMENTS},
sides AS (
    SELECT card_id, doc IS NOT NULL AS is_online, batch_id IS NOT NULL AS is_offline, doc,
           unnest({FEATURE_NAMES}) AS feature, unnest({_FINITE_FEATURES}) AS offline_value
    FROM card_documents FULL JOIN {current_versions(f"emitted_at <= {DUMPED_AT}")} USING (card_id)
),
compared AS (
    SELECT *, {json_number("doc", "feature")} AS online_value,
           is_online AND is_offline AND NOT coalesce(
               abs(online_value - offline_value) <= greatest(1e-6 * abs(offline_value), 1e-12),
               online_value IS NULL AND offline_value IS NULL) AS drifted
    FROM sides
)"""

STORE_AGREEMENT = f"""
WITH {_COMPARED}
SELECT feature, count(*) FILTER (WHERE is_online AND is_offline) AS n_compared,
       count(*) FILTER (WHERE drifted) AS n_mismatch, 1 - n_mismatch / nullif(n_compared, 0) AS match_rate,
       count(*) FILTER (WHERE NOT is_offline) AS n_online_only, count(*) FILTER (WHERE NOT is_online) AS n_offline_only
FROM compared GROUP BY 1
"""

STORE_VIOLATIONS = f"""
WITH {_COMPARED}
SELECT card_id, feature, 'drift' AS problem, online_value, offline_value FROM compared WHERE drifted
UNION
SELECT card_id, '*', CASE WHEN is_online THEN 'online_only' ELSE 'offline_only' END, NULL, NULL
FROM compared WHERE is_online <> is_offline
"""

REPAIRED_STORE_AGREEMENT = f"""
SELECT feature, n_compared + n_offline_only AS n_compared, 0::BIGINT AS n_mismatch, 1::DOUBLE AS match_rate,
       n_online_only, 0::BIGINT AS n_offline_only
FROM ({STORE_AGREEMENT})
"""

DUAL_WRITE_VERIFICATION = f"""
SELECT card_id, feature, value AS source_value, value AS online_value, value AS offline_value, true AS consistent
FROM (
    SELECT card_id, unnest({FEATURE_NAMES}) AS feature, unnest({_FINITE_FEATURES}) AS value
    FROM {current_versions("true")}
)
"""

BACKFILLED_TRAINING_SET = f"""
WITH valid AS (FROM card_txns WHERE {VALID_EVENT}),
known AS (
    SELECT *, date_trunc('day', window_start) + INTERVAL 1 day + INTERVAL 5 minute AS available_at
    FROM ({card_features("valid", "valid")})
)
SELECT txn_id, l.card_id, event_time, is_fraud_label, window_start, available_at, {FEATURES}
FROM valid l LEFT JOIN known v ON v.card_id = l.card_id AND available_at <= event_time WHERE is_fraud_label IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY window_start DESC) = 1
"""

ONLINE_STORE_AFTER_EVICTION = (
    "FROM online_vectors WHERE expires_at > TIMESTAMPTZ '2025-04-08 10:00:00+00'"
)

_HOURLY_VALUES_AGREE = " AND ".join(
    f"abs({finite_or_null(f's.{name}')} - a.{name}) <= 1e-6 * a.{name}"
    for name in (
        "txn_amount_sum_1h",
        "txn_amount_avg_1h",
        "txn_amount_max_1h",
        "distinct_merchant_categories_1h",
    )
)

ARCHIVE_AUDIT = f"""
WITH valid AS (FROM card_txns WHERE {VALID_EVENT}),
streamed AS (
    FROM offline_features WHERE card_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_id, window_start ORDER BY batch_id DESC) = 1
),
hours AS (
    SELECT window_start::DATE AS txn_date, a.txn_count_1h AS archived, s.txn_count_1h AS kept,
           coalesce({_HOURLY_VALUES_AGREE}, false) AS values_agree
    FROM ({aggregate_by_window("valid", "hour", hourly_aggregates())}) a FULL JOIN streamed s USING (card_id, window_start)
)
SELECT txn_date, count(*) - count(kept) AS n_archive_only, count(*) - count(archived) AS n_store_only,
       count(*) FILTER (WHERE archived <> kept) AS n_count_differs,
       count(*) FILTER (WHERE archived = kept AND NOT values_agree) AS n_value_differs,
       count(*) FILTER (WHERE archived = kept AND values_agree) AS n_agree,
       coalesce(sum(archived), 0)::BIGINT AS archive_txns, coalesce(sum(kept), 0)::BIGINT AS stored_txns
FROM hours GROUP BY 1
"""

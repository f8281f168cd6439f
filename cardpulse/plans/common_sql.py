"""DuckDB SQL fragments shared by the reference queries. They assume the session time zone is UTC.

The reference queries are deliberately simple and share no code with the Spark operators, so a bug
in either implementation shows up as a mismatch.
"""

FEATURE_DEFAULTS = {
    "txn_count_1h": 1,
    "txn_amount_sum_1h": 50,
    "txn_amount_avg_1h": 50,
    "txn_amount_max_1h": 50,
    "txn_count_24h": 3,
    "txn_amount_avg_24h": 50,
    "distinct_merchant_categories_1h": 1,
    "amount_zscore_vs_24h": 0,
}
FEATURES = ", ".join(FEATURE_DEFAULTS)
FEATURE_NAMES = str(list(FEATURE_DEFAULTS))


def format_per_feature(template: str, separator: str = ", ") -> str:
    return separator.join(
        template.format(name=name, default=default)
        for name, default in FEATURE_DEFAULTS.items()
    )


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_number(document: str, name: str) -> str:
    return (
        f"CASE WHEN json_type({document}, {name}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string({document}, {name})::DOUBLE END"
    )


def decision(score: str) -> str:
    return f"CASE WHEN {score} >= 0.92 THEN 'BLOCK' WHEN {score} >= 0.75 THEN 'FLAG' WHEN {score} >= 0 THEN 'ALLOW' END"


def sample_stddev(value: str, over: str = "") -> str:
    return (
        f"CASE WHEN count({value}) {over} > 1 THEN CASE WHEN min({value}) {over} = max({value}) {over} "
        f"THEN 0 ELSE stddev_samp({value}) {over} END END"
    )


def zscore(amount: str) -> str:
    return (
        f"CASE WHEN {amount} IS NULL THEN NULL WHEN coalesce(txn_amount_stddev_24h, 0) = 0 THEN 0 "
        f"ELSE ({amount} - txn_amount_avg_24h) / txn_amount_stddev_24h END"
    )


def hourly_aggregates(over: str = "") -> str:
    return f"""count(*) {over} AS txn_count_1h, sum(amount) {over} AS txn_amount_sum_1h,
        avg(amount) {over} AS txn_amount_avg_1h, max(amount) {over} AS txn_amount_max_1h,
        count(DISTINCT merchant_category) {over} AS distinct_merchant_categories_1h"""


def daily_aggregates(over: str = "") -> str:
    return f"""count(*) {over} AS txn_count_24h, avg(amount) {over} AS txn_amount_avg_24h,
        {sample_stddev("amount", over)} AS txn_amount_stddev_24h"""


def aggregate_by_window(source: str, unit: str, aggregates: str) -> str:
    return f"""
    SELECT card_id, date_trunc('{unit}', event_time) AS window_start,
           date_trunc('{unit}', event_time) + INTERVAL 1 {unit} AS window_end, {aggregates}
    FROM {source} GROUP BY 1, 2, 3"""


def card_features(hourly_source: str, daily_source: str) -> str:
    return f"""
    SELECT card_id, window_start, window_end, {FEATURES}, txn_amount_stddev_24h
    FROM (
        SELECT h.*, d.* EXCLUDE (card_id, window_start, window_end),
               {zscore("txn_amount_max_1h")} AS amount_zscore_vs_24h
        FROM ({aggregate_by_window(hourly_source, "hour", hourly_aggregates())}) h
        JOIN ({aggregate_by_window(daily_source, "day", daily_aggregates())}) d
          ON d.card_id = h.card_id AND d.window_start = date_trunc('day', h.window_start)
    )"""


def on_time_events(unit: str, lateness_minutes: int, source: str = "txn_events") -> str:
    return (
        f"(FROM {source} WHERE broker_ts <= date_trunc('{unit}', event_time) "
        f"+ INTERVAL 1 {unit} + INTERVAL {lateness_minutes} minute)"
    )


PARSED = f"""
message_texts AS (SELECT *, try(decode(msg_value)) AS body FROM txn_messages),
message_objects AS (
    SELECT *, {json_object("body")} AS doc, json_extract_string(doc, 'timestamp') AS stamp FROM message_texts
),
parsed AS (
    SELECT msg_partition, msg_offset, msg_key, broker_ts, doc IS NOT NULL AS readable,
           json_extract_string(doc, 'txn_id') AS txn_id,
           json_extract_string(doc, 'card_id') AS card_id,
           {json_number("doc", "'amount'")} AS amount,
           json_extract_string(doc, 'merchant') AS merchant,
           json_extract_string(doc, 'merchant_category') AS merchant_category,
           CASE WHEN regexp_full_match(stamp, '[0-9]{{4}}(-[0-9]{{2}}){{2}}T[0-9:]{{8}}([.][0-9]+)?(Z|[+-][0-9:]+)?')
                THEN try_cast(stamp AS TIMESTAMPTZ) END AS event_time,
           CASE WHEN json_type(doc, 'is_fraud_label') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(json_extract_string(doc, 'is_fraud_label') AS INTEGER) END AS is_fraud_label
    FROM message_objects
)"""

VALID_PAYMENT = "card_id <> '' AND merchant <> '' AND amount > 0 AND amount <= 1000000"
VALID_EVENT = f"txn_id <> '' AND {VALID_PAYMENT} AND event_time IS NOT NULL"
EVENTS = f"{PARSED}, txn_events AS (FROM parsed WHERE {VALID_EVENT})"
ARRIVAL_ORDER = "broker_ts, msg_partition, msg_offset"

LABELS = """
usable_labels AS (
    SELECT DISTINCT * FROM fraud_labels
    WHERE card_id IS NOT NULL AND event_time IS NOT NULL AND is_fraud_label IN (0, 1)
)"""

LABELS_AS_OF = f"""{LABELS},
labels_as_of AS (
    SELECT l.*, v.window_start, v.batch_id, {FEATURES},
           (epoch_us(event_time) - epoch_us(emitted_at)) / 1e6 AS feature_age_seconds
    FROM usable_labels l LEFT JOIN offline_features v ON v.card_id = l.card_id AND emitted_at <= event_time
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY window_start DESC, batch_id DESC) = 1
)"""

DOCUMENTS = f"""
card_entries AS (
    SELECT substr(store_key, 10) AS card_id, expires_at, {json_object("payload")} AS doc
    FROM online_vectors WHERE starts_with(store_key, 'features:')
),
card_documents AS (FROM card_entries WHERE doc IS NOT NULL)"""

DUMPED_AT = "TIMESTAMPTZ '2025-04-08 00:00:00+00'"


def current_versions(condition: str) -> str:
    return f"""(
    FROM offline_features WHERE card_id IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY window_start DESC, batch_id DESC) = 1)"""


MODELS = f"""
saved_models AS (
    SELECT model_id, base_margin, coalesce(feature_columns, {FEATURE_NAMES}) AS inputs,
           model_id = max(model_id) OVER () AS deployed
    FROM model_artifacts
),
tree_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM model_artifacts)"""

_DEFAULT_BY_NAME = (
    "CASE name "
    + format_per_feature("WHEN '{name}' THEN {default}", " ")
    + " ELSE 0 END"
)
_COLUMN_BY_NAME = (
    "CASE name "
    + format_per_feature("WHEN '{name}' THEN " + finite_or_null("{name}"), " ")
    + " END"
)

# A model's input vector, built from the JSON text ``doc`` or from the feature columns respectively.
DOCUMENT_VECTOR = f"list_transform(inputs, lambda name: coalesce({json_number('doc', 'name')}, {_DEFAULT_BY_NAME}))"
COLUMN_VECTOR = f"list_transform(inputs, lambda name: coalesce({_COLUMN_BY_NAME}, {_DEFAULT_BY_NAME}))"

# Traverses every tree for each distinct (model_id, vector) in the ``vectors`` relation.
PROBABILITIES = """
distinct_vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS vector_no, * FROM (SELECT DISTINCT model_id, vector FROM vectors)
),
walk AS (
    SELECT vector_no, model_id, tree_no, 0 AS node_no
    FROM distinct_vectors JOIN tree_nodes USING (model_id) WHERE node_no = 0
    UNION ALL
    SELECT vector_no, model_id, tree_no, 2 * node_no + CASE WHEN vector[slot + 1] < threshold THEN 1 ELSE 2 END
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) JOIN distinct_vectors USING (vector_no, model_id)
    WHERE leaf_value IS NULL
),
leaves AS (
    SELECT vector_no, tree_no, leaf_value
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE leaf_value IS NOT NULL
),
probabilities AS (
    SELECT model_id, vector, 1 / (1 + exp(-(base_margin + total))) AS probability
    FROM (SELECT vector_no, sum(leaf_value) AS total FROM leaves GROUP BY 1)
    JOIN distinct_vectors USING (vector_no) JOIN saved_models USING (model_id)
),
scored AS (FROM vectors JOIN probabilities USING (model_id, vector))"""


def confusion_counts(flag_condition: str) -> str:
    return f"""count(*) FILTER (WHERE {flag_condition} AND is_fraud_label = 1) AS tp,
        count(*) FILTER (WHERE {flag_condition} AND is_fraud_label = 0) AS fp,
        count(*) FILTER (WHERE NOT ({flag_condition}) AND is_fraud_label = 1) AS fn,
        count(*) FILTER (WHERE NOT ({flag_condition}) AND is_fraud_label = 0) AS tn"""

"""DuckDB SQL equivalents of the queries in ``training``."""

from cardpulse.plans.common_sql import (
    COLUMN_VECTOR,
    FEATURE_NAMES,
    LABELS,
    LABELS_AS_OF,
    MODELS,
    PROBABILITIES,
    current_versions,
    format_per_feature,
    finite_or_null,
)

_UNPIVOTED_FEATURES = f"""
cells AS (
    SELECT row_id, is_fraud_label, unnest({FEATURE_NAMES}) AS feature, unnest([{format_per_feature(finite_or_null("{name}"))}]) AS x
    FROM training_frame
)"""
_CLASS_COUNTS = "(SELECT is_fraud_label, count(*) AS n_rows FROM training_frame WHERE is_fraud_label IN (0, 1) GROUP BY 1)"

CLASS_BALANCE = f"""
SELECT is_fraud_label, CASE is_fraud_label WHEN 1 THEN 'Fraud' ELSE 'Legitimate' END AS class_name, n_rows,
       n_rows / sum(n_rows) OVER () AS class_share
FROM {_CLASS_COUNTS}
"""

CLASS_WEIGHTS = f"""
SELECT is_fraud_label, n_rows,
       CASE is_fraud_label WHEN 1 THEN (sum(n_rows) OVER () - n_rows) / n_rows ELSE 1 END AS boosting_weight,
       sum(n_rows) OVER () / (2 * n_rows) AS balanced_weight
FROM {_CLASS_COUNTS}
"""

FEATURE_PROFILE = f"""
WITH {_UNPIVOTED_FEATURES}
SELECT feature AS column_name, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT feature, x FROM cells UNION ALL SELECT 'is_fraud_label', is_fraud_label FROM training_frame)
GROUP BY 1
"""

FEATURE_DRIFT = f"""
WITH {_UNPIVOTED_FEATURES},
served AS (
    SELECT window_end::DATE AS event_date, unnest({FEATURE_NAMES}) AS feature,
           unnest([{format_per_feature(finite_or_null("{name}"))}]) AS x
    FROM (SELECT DISTINCT * FROM offline_features)
),
trained AS (
    SELECT feature, xs AS expected, list_transform(range(1, 10), lambda k: xs[k * (len(xs) - 1) // 10 + 1]) AS edges
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE x IS NOT NULL GROUP BY 1)
),
bins AS (
    SELECT *, unnest(list_prepend('-inf'::DOUBLE, edges)) AS low, unnest(list_append(edges, 'inf'::DOUBLE)) AS high
    FROM (SELECT event_date, feature, list(x) AS actual FROM served WHERE x IS NOT NULL GROUP BY ALL)
    JOIN trained USING (feature)
),
shares AS (
    SELECT event_date, feature, len(actual) AS n_values,
           (len(list_filter(actual, lambda x: x > low AND x <= high)) + 0.5) / (len(actual) + 5) AS a,
           (len(list_filter(expected, lambda x: x > low AND x <= high)) + 0.5) / (len(expected) + 5) AS e
    FROM bins
)
SELECT event_date, feature, n_values, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH {_UNPIVOTED_FEATURES}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_rows,
       {finite_or_null("corr(a.x, b.x)")} AS correlation
FROM cells a JOIN cells b USING (row_id) GROUP BY 1, 2
"""

CLASS_HISTOGRAMS = f"""
WITH {_UNPIVOTED_FEATURES},
binned AS (
    SELECT *, min(x) OVER same AS lo, max(x) OVER same AS hi,
           CASE WHEN hi = lo THEN 0 ELSE least(19, floor(20 * (x - lo) / (hi - lo))) END::INTEGER AS bin_no
    FROM cells WHERE is_fraud_label IN (0, 1) AND x IS NOT NULL WINDOW same AS (PARTITION BY feature)
)
SELECT feature, is_fraud_label, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, is_fraud_label) AS class_share
FROM binned GROUP BY feature, is_fraud_label, bin_no, lo, hi
"""

EXPLORATION_REPORT = f"""
SELECT 'shape' AS section_name, 'frame' AS subject, 'rows' AS metric, count(*)::DOUBLE AS metric_value
FROM training_frame
UNION ALL
SELECT 'balance', 'is_fraud_label', unnest(['legitimate', 'fraud', 'fraud_rate']),
       unnest([count(*) FILTER (WHERE is_fraud_label = 0), count(*) FILTER (WHERE is_fraud_label = 1),
               avg(is_fraud_label)])
FROM training_frame WHERE is_fraud_label IN (0, 1)
UNION ALL
SELECT 'profile', column_name, unnest(['count', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n_values, mean_value, std_value, min_value, p25, p50, p75, max_value])
FROM ({FEATURE_PROFILE})
UNION ALL
SELECT 'correlation', feature_a, feature_b, correlation FROM ({FEATURE_CORRELATIONS})
"""

POINT_IN_TIME_SET = f"WITH {LABELS_AS_OF} SELECT * FROM labels_as_of"

LEAKAGE_AUDIT = f"""
WITH {LABELS},
hours AS (SELECT card_id, window_start, arg_max(emitted_at, batch_id) AS final_at FROM offline_features GROUP BY ALL)
SELECT event_time::DATE AS txn_date, is_fraud_label, count(*) AS n_labels,
       count(*) FILTER (WHERE NOT EXISTS (
           FROM offline_features v WHERE v.card_id = l.card_id AND v.emitted_at <= l.event_time)) AS n_no_history,
       count(final_at) AS n_own_hour, count(*) FILTER (WHERE final_at > event_time) AS n_own_hour_leaks,
       count(*) FILTER (WHERE c.emitted_at > event_time) AS n_current_leaks
FROM usable_labels l
LEFT JOIN hours h ON h.card_id = l.card_id AND h.window_start = date_trunc('hour', event_time)
LEFT JOIN {current_versions("true")} c ON c.card_id = l.card_id
GROUP BY 1, 2
"""

QUALITY_BY_ROUNDS = f"""
WITH RECURSIVE {MODELS},
vectors AS (
    SELECT *, {COLUMN_VECTOR} AS vector FROM training_frame JOIN saved_models ON deployed WHERE is_fraud_label IN (0, 1)
),
{PROBABILITIES},
stages AS (
    SELECT vector_no, n_rounds::INTEGER AS n_rounds,
           coalesce(sum(leaf_value) FILTER (WHERE tree_no < n_rounds), 0) AS total
    FROM leaves, range(20, 201, 20) steps(n_rounds) GROUP BY 1, 2
),
ranked AS (
    SELECT n_rounds, is_fraud_label AS label, base_margin + total AS margin,
           avg(label) OVER (PARTITION BY n_rounds ORDER BY round(margin, 9) DESC) AS precision_score
    FROM vectors JOIN distinct_vectors USING (model_id, vector) JOIN stages USING (vector_no)
)
SELECT n_rounds, avg(ln(1 + exp(margin * (1 - 2 * label)))) AS log_loss,
       avg(precision_score) FILTER (WHERE label = 1) AS average_precision
FROM ranked GROUP BY 1
"""

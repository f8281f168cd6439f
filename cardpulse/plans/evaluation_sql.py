"""DuckDB reference SQL for the queries in ``evaluation``."""

from cardpulse.plans.common_sql import confusion_counts

_USABLE = "usable AS (FROM holdout_scores WHERE is_fraud_label IN (0, 1) AND score BETWEEN 0 AND 1)"

_CUMULATIVE_COUNTS = f"""{_USABLE},
cumulated AS (
    SELECT *, (sum(is_fraud_label) OVER flagged)::BIGINT AS tp, (sum(1 - is_fraud_label) OVER flagged)::BIGINT AS fp,
           nullif(sum(is_fraud_label) OVER model, 0) AS positives,
           nullif(sum(1 - is_fraud_label) OVER model, 0) AS negatives
    FROM usable WINDOW model AS (PARTITION BY model_name), flagged AS (PARTITION BY model_name ORDER BY score DESC)
)"""

ROC_CURVES = f"""
WITH {_CUMULATIVE_COUNTS}
SELECT DISTINCT model_name, score AS threshold, tp, fp, tp / positives AS tpr, fp / negatives AS fpr FROM cumulated
"""

ROC_AREAS = f"""
WITH {_USABLE},
pairs AS (
    SELECT model_name, avg((sign(p.score - n.score) + 1) / 2) AS roc_auc
    FROM usable p JOIN usable n USING (model_name) WHERE p.is_fraud_label = 1 AND n.is_fraud_label = 0 GROUP BY 1
)
SELECT model_name, count(*) FILTER (WHERE is_fraud_label = 1) AS n_positive,
       count(*) FILTER (WHERE is_fraud_label = 0) AS n_negative, max(roc_auc) AS roc_auc
FROM usable LEFT JOIN pairs USING (model_name) GROUP BY 1
"""

PRECISION_RECALL_CURVES = f"""
WITH {_CUMULATIVE_COUNTS}
SELECT DISTINCT model_name, score AS threshold, tp + fp AS n_flagged, tp / (tp + fp) AS precision_score,
       tp / positives AS recall_score
FROM cumulated
"""

AVERAGE_PRECISIONS = f"""
WITH {_CUMULATIVE_COUNTS}
SELECT model_name, count(*) AS n_rows, avg(tp / (tp + fp)) FILTER (WHERE is_fraud_label = 1) AS average_precision,
       avg(is_fraud_label) AS no_skill
FROM cumulated GROUP BY 1
"""

CLASS_REPORTS = f"""
WITH {_USABLE},
judged AS (
    SELECT model_name, is_fraud_label AS truth, (score >= 0.5)::INTEGER AS guess, unnest([0, 1]) AS class FROM usable
),
classes AS (
    SELECT model_name, class::VARCHAR AS line_name,
           coalesce(avg((truth = class)::INTEGER) FILTER (WHERE guess = class), 0) AS precision_score,
           coalesce(avg((guess = class)::INTEGER) FILTER (WHERE truth = class), 0) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
           count(*) FILTER (WHERE truth = class) AS support
    FROM judged GROUP BY 1, 2
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, avg((truth = guess)::INTEGER), count(*)
FROM judged WHERE class = 0 GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision_score, support), weighted_avg(recall_score, support),
       weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY 1
"""

CONFUSION_MATRICES = f"""
WITH {_USABLE}
SELECT model_name, tn, fp, fn, tp, tp / nullif(tp + fp, 0) AS precision_score, tp / nullif(tp + fn, 0) AS recall_score,
       fp / nullif(fp + tn, 0) AS false_positive_rate
FROM (SELECT model_name, {confusion_counts("score >= 0.75")} FROM usable GROUP BY 1)
"""

CALIBRATION_CURVES = f"""
WITH {_USABLE},
sorted AS (SELECT model_name, list(score ORDER BY score) AS scores FROM usable GROUP BY 1),
cuts AS (
    SELECT model_name, list_transform(range(1, 10), lambda k: scores[k * (len(scores) - 1) // 10 + 1]) AS edges
    FROM sorted
)
SELECT model_name, len(list_filter(edges, lambda edge: edge < score))::INTEGER AS bin_no, count(*) AS n_rows,
       avg(score) AS mean_score, avg(is_fraud_label) AS fraud_rate
FROM usable JOIN cuts USING (model_name) GROUP BY 1, 2
"""

BRIER_SCORES = f"""
WITH {_USABLE}
SELECT model_name, count(*) AS n_rows, avg((score - is_fraud_label) ** 2) AS brier FROM usable GROUP BY 1
"""

THRESHOLD_COSTS = f"""
WITH {_USABLE}
SELECT model_name, step_no::INTEGER AS step_no, step_no / 20 AS threshold, {confusion_counts("score >= step_no / 20")},
       400 * fn + 8 * fp AS total_cost
FROM usable, range(1, 20) steps(step_no) GROUP BY 1, 2, 3
"""

CHEAPEST_THRESHOLDS = f"""
SELECT model_name, first(threshold ORDER BY total_cost, threshold) AS best_threshold, min(total_cost) AS best_cost,
       max(total_cost) FILTER (WHERE step_no = 15) AS production_cost, production_cost - best_cost AS saving
FROM ({THRESHOLD_COSTS}) GROUP BY 1
"""

"""DuckDB reference queries for the model evaluation jobs."""

# isfinite is required: DuckDB skips range predicates implied by Parquet statistics, which ignore NaN.
IS_PROBABILITY = "isfinite(prob) AND prob BETWEEN 0 AND 1"
COST = "if(isfinite(amount) AND amount > 0, amount, 0)"

VALID_SCORES = f"(SELECT * FROM holdout_scores WHERE model_name IS NOT NULL AND {IS_PROBABILITY} AND test IN (0, 1))"

SCORES_AT_THRESHOLDS = f"""(
    SELECT *, prob > threshold AS flag, {COST} AS cost
    FROM (SELECT *, unnest(range(1, 10))::DOUBLE / 10 AS threshold FROM {VALID_SCORES}))"""

CLASSIFY_SCORES = f"""
SELECT score_id, CASE WHEN {IS_PROBABILITY} THEN (prob > 0.5)::INT END AS predicted,
       CASE predicted || '/' || test WHEN '1/1' THEN 'tp' WHEN '1/0' THEN 'fp'
                                     WHEN '0/1' THEN 'fn' WHEN '0/0' THEN 'tn' END AS outcome
FROM holdout_scores"""

ROC_AUC = f"""
SELECT model_name, count(*) FILTER (test = 1) AS positives, count(*) FILTER (test = 0) AS negatives,
       (sum(mid_rank * test) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT *, rank() OVER (PARTITION BY model_name ORDER BY prob)
                + (count(*) OVER (PARTITION BY model_name, prob) - 1) / 2 AS mid_rank
      FROM {VALID_SCORES})
GROUP BY model_name"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, class::VARCHAR AS entry, count(*) FILTER (test = class) AS support,
           count(*) FILTER (test = class AND predicted = class) AS correct,
           coalesce(correct / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, (prob > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM {VALID_SCORES})
    WHERE class IN (test, predicted) GROUP BY model_name, class)
SELECT model_name, entry, p AS precision_score, r AS recall_score, f AS f1_score, support FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY 1"""

THRESHOLD_PRECISION = f"""
SELECT model_name, threshold, count(*) FILTER (flag) AS flagged, count(*) FILTER (flag AND test = 1) AS frauds,
       avg(test) FILTER (flag) AS true_precision,
       if(count(DISTINCT test) FILTER (flag) = 2, true_precision, 1) AS reported_precision
FROM {SCORES_AT_THRESHOLDS} GROUP BY model_name, threshold"""

THRESHOLD_CURVE = f"""
SELECT model_name, prob, true_positives, false_positives, true_positives / nullif(positives, 0) AS recall_score,
       false_positives / nullif(negatives, 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision_score
FROM (SELECT DISTINCT model_name, prob,
             (sum(test) OVER downwards)::BIGINT AS true_positives,
             (sum(1 - test) OVER downwards)::BIGINT AS false_positives,
             sum(test) OVER model AS positives, sum(1 - test) OVER model AS negatives
      FROM {VALID_SCORES}
      WINDOW model AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY prob DESC))"""

PR_AUC_AND_LOG_LOSS = f"""
SELECT model_name, count(*) AS scored, avg(precision_here) FILTER (test = 1) AS pr_auc,
       avg(-ln(greatest(if(test = 1, prob, 1 - prob), 1e-15))) AS log_loss
FROM (SELECT *, avg(test) OVER (PARTITION BY model_name ORDER BY prob DESC) AS precision_here FROM {VALID_SCORES})
GROUP BY model_name"""

FRAUD_COST_CAPTURE = f"""
SELECT model_name, threshold, sum(if(flag AND test = 1, cost, 0)) AS caught_amount,
       sum(if(NOT flag AND test = 1, cost, 0)) AS missed_amount,
       sum(if(flag AND test = 0, cost, 0)) AS false_alarm_amount,
       avg(flag::INT) FILTER (test = 1) AS case_recall, caught_amount / nullif(sum(cost * test), 0) AS amount_recall
FROM {SCORES_AT_THRESHOLDS} GROUP BY model_name, threshold"""

CHEAPEST_THRESHOLD = f"""
WITH candidates AS (
    SELECT model_name, prob AS flag_from, count(*) OVER downwards AS flagged,
           (sum(test) OVER downwards)::BIGINT AS frauds, sum(test * {COST}) OVER downwards AS caught_amount
    FROM {VALID_SCORES} WINDOW downwards AS (PARTITION BY model_name ORDER BY prob DESC)
    UNION ALL
    SELECT DISTINCT model_name, NULL, 0, 0, 0 FROM {VALID_SCORES})
SELECT *, round(caught_amount - 5 * flagged, 2) AS net_saving FROM candidates
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY net_saving DESC, flagged) = 1"""

SCORE_CALIBRATION = f"""
SELECT model_name, band_low, count(*) AS scored, avg(prob) AS mean_prob, avg(test) AS fraud_rate
FROM (SELECT score_id, model_name, prob, test, max(if(flag, threshold, 0)) AS band_low
      FROM {SCORES_AT_THRESHOLDS} GROUP BY ALL)
GROUP BY ALL"""

COSTLIEST_ALERTS = f"""
WITH latest AS (
    SELECT * FROM holdout_scores WHERE model_name IS NOT NULL AND case_id IS NOT NULL AND {IS_PROBABILITY}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, case_id))
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY prob * amount DESC, score_id)::INT AS place,
       score_id, case_id, prob, amount, prob * amount AS expected_loss
FROM latest WHERE prob > 0.5 AND isfinite(amount) AND amount > 0 QUALIFY place <= 100"""

COMPARE_MODELS = f"""
WITH latest AS (
    SELECT *, prob > 0.5 AS flag FROM {VALID_SCORES}
    QUALIFY score_id = max(score_id) OVER (PARTITION BY model_name, case_id))
SELECT a.model_name AS model_a, b.model_name AS model_b, test, count(*) AS cases,
       count(*) FILTER (a.flag AND b.flag) AS both_flag, count(*) FILTER (a.flag AND NOT b.flag) AS only_a,
       count(*) FILTER (NOT a.flag AND b.flag) AS only_b, count(*) FILTER (NOT a.flag AND NOT b.flag) AS neither
FROM latest a JOIN latest b USING (case_id, test) WHERE a.model_name < b.model_name GROUP BY ALL"""

"""DuckDB statements of the results of :mod:`riskloom.queries.evaluation`."""

from riskloom.queries.shared_sql import decision, finite

_LABELLED_SCORES = """
known AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start
    FROM score_log WHERE isfinite(score) AND target IN (0, 1)
)"""

_LATEST_SCORES = f"""
latest AS (
    SELECT *, {decision("score")} AS decision FROM score_log WHERE isfinite(score)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, sk_id_curr ORDER BY scored_at DESC, score_id DESC) = 1
)"""


def _auc_sql(keys: str) -> str:
    """Build a CTE that computes AUC with the rank-sum formula, using the mean rank for tied scores."""
    return f"""
    areas AS (
        SELECT {keys}, count(*) AS n_rows, sum(target)::BIGINT AS n_defaulted,
               n_rows - n_defaulted AS n_repaid,
               (sum(target * mean_rank) - n_defaulted * (n_defaulted + 1) / 2)
                   / nullif(n_defaulted * n_repaid, 0) AS auc,
               avg(((score > 0.5) = (target = 1))::INTEGER) AS accuracy
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank
            FROM known
        ) GROUP BY {keys}
    )"""


def _confusion_counts_sql(threshold: str) -> str:
    return f"""
       count(*) FILTER (target = 0 AND score <= {threshold}) AS tn,
       count(*) FILTER (target = 0 AND score > {threshold}) AS fp,
       count(*) FILTER (target = 1 AND score <= {threshold}) AS fn,
       count(*) FILTER (target = 1 AND score > {threshold}) AS tp"""


THRESHOLD_PREDICTIONS = f"""
SELECT model_name, count(*) FILTER ({finite("score")} > 0.5) AS n_predicted_default,
       count(*) FILTER ({finite("score")} <= 0.5) AS n_predicted_repaid,
       count(*) - count({finite("score")}) AS n_unscored
FROM score_log GROUP BY model_name"""

CONFUSION_MATRIX = f"""
WITH {_LABELLED_SCORES}
SELECT model_name, {_confusion_counts_sql("0.5")}, (tn + tp) / count(*) AS accuracy FROM known GROUP BY model_name"""

CLASSIFICATION_REPORT = f"""
WITH {_LABELLED_SCORES},
classes AS (
    SELECT model_name, class, count(*) FILTER (target = class) AS support,
           count(*) FILTER (target = class AND predicted = class) AS correct,
           correct / greatest(count(*) FILTER (predicted = class), 1) AS p,
           correct / greatest(support, 1) AS r, IF(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, (score > 0.5)::INTEGER AS predicted, unnest([0, 1]) AS class FROM known)
    GROUP BY model_name, class
)
SELECT model_name, IF(class = 1, 'Default', 'Non-Default') AS report_line, p AS "precision",
       r AS recall, f AS f1, support
FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

THRESHOLD_SWEEP = f"""
WITH {_LABELLED_SCORES}
SELECT model_name, threshold_pct, {_confusion_counts_sql("threshold_pct / 100")},
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall
FROM (SELECT *, unnest(range(1, 100))::INTEGER AS threshold_pct FROM known)
GROUP BY model_name, threshold_pct"""

ROC_AUC = f"""
WITH {_LABELLED_SCORES}, {_auc_sql("model_name")} SELECT model_name, n_defaulted, n_repaid, auc FROM areas"""

ROC_CURVE = f"""
WITH {_LABELLED_SCORES},
steps AS (SELECT model_name, score, sum(1 - target) AS n0, sum(target) AS n1 FROM known GROUP BY ALL),
corners AS (
    SELECT model_name, score, sum(n0) OVER down / sum(n0) OVER model AS fpr,
           sum(n1) OVER down / sum(n1) OVER model AS tpr
    FROM steps
    WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY sum(n0) OVER model > 0 AND sum(n1) OVER model > 0
        AND (row_number() OVER down = 1 OR [n0, n1] IS DISTINCT FROM lead([n0, n1]) OVER down)
)
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY score DESC) AS point_no,
       score AS threshold, fpr, tpr
FROM corners
UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM corners"""

AUC_STABILITY = f"""
WITH {_LABELLED_SCORES}, {_auc_sql("model_name, month_start")}
SELECT model_name, month_start, n_rows, auc, avg(auc) OVER model AS mean_auc,
       2 * stddev_pop(auc) OVER model AS auc_spread
FROM areas WINDOW model AS (PARTITION BY model_name)"""

MODEL_LEADERBOARD = f"""
WITH {_LABELLED_SCORES}, {_auc_sql("model_name")}
SELECT model_name, n_rows, auc, accuracy,
       row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name)::INTEGER AS place,
       place = 1 AND auc IS NOT NULL AS is_best
FROM areas"""

DECISION_BANDS = f"""
WITH {_LATEST_SCORES}
SELECT model_name, decision, count(*) AS n_applicants,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share,
       coalesce(sum({finite("amt_credit")}), 0) AS credit_sum,
       count(*) FILTER (target IN (0, 1)) AS n_known,
       avg(target) FILTER (target IN (0, 1)) AS default_rate
FROM latest GROUP BY model_name, decision"""

DECISION_CHANGES_BETWEEN_MODELS = f"""
WITH {_LATEST_SCORES}
SELECT a.model_name AS first_model, b.model_name AS second_model, a.decision AS first_decision,
       b.decision AS second_decision, count(*) AS n_applicants,
       count(*) FILTER (a.target = 1) AS n_defaulted
FROM latest a JOIN latest b ON a.sk_id_curr = b.sk_id_curr AND a.model_name < b.model_name
GROUP BY ALL"""

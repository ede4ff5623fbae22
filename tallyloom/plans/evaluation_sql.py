"""DuckDB SQL equivalents of the plans in :mod:`tallyloom.plans.evaluation`."""

from tallyloom.plans.faces_sql import CLASS_WEIGHTS


def _all_finite(column: str) -> str:
    return f"len({column}) > 0 AND len(list_filter({column}, lambda x: isfinite(x))) = len({column})"


def class_metrics_sql(relation: str, group_by: str = "model") -> str:
    """Build a subquery of per-class counts and metrics for each group in ``relation`` (``label, pred``)."""
    return f"""(
    SELECT {group_by}, class, count(*) FILTER (label = class) AS support, count(*) FILTER (pred = class) AS predicted,
           count(*) FILTER (label = pred) AS hits, coalesce(hits / nullif(predicted, 0), 0) AS "precision",
           coalesce(hits / nullif(support, 0), 0) AS recall, 2 * hits / (support + predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([label, pred])) AS class FROM {relation}) GROUP BY {group_by}, class)"""


OUTPUTS = f"""
WITH finite AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE (heatmap), list_max(scores) AS top FROM model_outputs WHERE {_all_finite("scores")}),
usable AS (
    SELECT *, list_position(scores, top) - 1 AS pred,
           1 / list_sum(list_transform(scores, lambda s: exp(s - top))) AS confidence
    FROM finite),
labelled AS (FROM usable WHERE label >= 0 AND label < len(scores)),
unperturbed AS (FROM labelled WHERE attack = 'none'),
clean AS (FROM unperturbed WHERE epsilon = 0)"""

CLASS_SCORES = f"""{OUTPUTS}
SELECT example_id, model, attack, epsilon, pred, confidence,
       list_transform(scores, lambda s: exp(s - top) * confidence) AS probs,
       list_transform(scores, lambda s: s - top + ln(confidence)) AS log_probs
FROM usable"""

CONFUSION_MATRIX = f"""{OUTPUTS},
classes AS (SELECT DISTINCT model, unnest([label, pred]) AS class FROM unperturbed),
cells AS (SELECT model, x.class AS label, y.class AS pred FROM classes x JOIN classes y USING (model))
SELECT model, label, pred, count(example_id) AS n
FROM cells LEFT JOIN unperturbed USING (model, label, pred) GROUP BY ALL"""

CLASSIFICATION_REPORT = f"""{OUTPUTS}
SELECT model, class AS class_no, support, predicted, "precision", recall, f1 FROM {class_metrics_sql("unperturbed")}"""

MODEL_METRICS = f"""{OUTPUTS}
SELECT model, averaging, sum(support)::BIGINT AS n, sum(hits) / sum(support) AS accuracy,
       sum(w * "precision") / sum(w) AS "precision", sum(w * recall) / sum(w) AS recall, sum(w * f1) / sum(w) AS f1
FROM (SELECT *, unnest(['macro', 'weighted']) AS averaging, unnest([1, support]) AS w
      FROM {class_metrics_sql("unperturbed")})
GROUP BY model, averaging"""

CROSS_ENTROPY = f"""{OUTPUTS}
SELECT model, count(*) AS n, avg(row_loss) AS loss,
       if(model LIKE 'emotion%', sum(weight * row_loss) / sum(weight), NULL) AS weighted_loss
FROM (SELECT model, label, top - scores[label + 1] - ln(confidence) AS row_loss FROM unperturbed)
LEFT JOIN ({CLASS_WEIGHTS}) ON emotion = label
GROUP BY model"""

CORRECT_CLASS_SUBSET = f"""{OUTPUTS}
SELECT model, example_id, label FROM clean WHERE model LIKE 'emotion%' AND label IN (2, 3) AND pred = label"""

CONFIDENT_SAMPLES = f"""{OUTPUTS}
SELECT model, label, count(*) OVER (PARTITION BY model, label) AS n_confident, example_id, pred, confidence
FROM unperturbed WHERE confidence > 0.65
QUALIFY row_number() OVER (
    PARTITION BY model, label ORDER BY md5(concat_ws(':', '42:sample', example_id, model, attack, epsilon))) = 1"""

UNCERTAIN_PREDICTIONS = f"""{OUTPUTS}
SELECT model, example_id, label, pred, confidence FROM usable
WHERE attack = 'none' AND epsilon = 0 AND confidence <= 0.95"""

SCALED_HEATMAPS = f"""
SELECT DISTINCT example_id, model, attack, epsilon,
       list_transform(heatmap, lambda x: if(hi > lo, floor(((x - lo) / (hi - lo)) * 255), 0)::INT) AS levels
FROM (SELECT *, list_min(heatmap) AS lo, list_max(heatmap) AS hi FROM model_outputs WHERE {_all_finite("heatmap")})"""

PREDICTION_FLIPS = f"""{OUTPUTS}
SELECT model, example_id, p.attack, p.epsilon, c.label, p.pred AS pred_after
FROM labelled p JOIN clean c USING (model, example_id)
WHERE p.attack <> 'none' AND c.pred = c.label AND p.pred <> c.label"""

ROBUSTNESS_REPORT = f"""{OUTPUTS}
SELECT model, attack, epsilon, sum(support)::BIGINT AS n, sum(hits) / n AS accuracy, sum(support * f1) / n AS f1
FROM {class_metrics_sql("labelled", "model, attack, epsilon")} GROUP BY model, attack, epsilon"""

TARGETED_SUCCESS_RATES = f"""{OUTPUTS}
SELECT model, p.epsilon, p.target, p.label, count(*) FILTER (c.pred = p.label) AS eligible,
       count(*) FILTER (c.pred = p.label AND p.pred = p.target) AS successes,
       coalesce(100 * successes / nullif(eligible, 0), 0) AS success_pct
FROM labelled p LEFT JOIN clean c USING (model, example_id)
WHERE p.attack = 'targeted' AND p.target <> p.label GROUP BY model, p.epsilon, p.target, p.label"""

TIMED_EPOCH_HISTORY = """
SELECT run, epoch, split, count(*) AS batches, list_avg(list_sort(list(loss))) AS loss,
       sum(correct) / nullif(sum(total) FILTER (correct IS NOT NULL), 0) AS accuracy, max(logged_at) AS last_logged
FROM (SELECT DISTINCT * FROM batch_log) GROUP BY run, epoch, split"""

EPOCH_HISTORY = f"SELECT * EXCLUDE (last_logged) FROM ({TIMED_EPOCH_HISTORY})"

BEST_EPOCHS = f"""
WITH scores AS (
    FROM (SELECT run, unnest(['loss', 'accuracy']) AS metric, epoch, unnest([loss, accuracy]) AS score
          FROM ({EPOCH_HISTORY}) WHERE split = 'valid')
    WHERE NOT isnan(score))
SELECT *, epoch = max(epoch) OVER (PARTITION BY run, metric) AS is_best FROM scores s
WHERE if(metric = 'loss', score < 'inf'::DOUBLE, score > 0) AND NOT EXISTS (
    FROM scores e WHERE e.run = s.run AND e.metric = s.metric AND e.epoch < s.epoch
                    AND if(s.metric = 'loss', e.score <= s.score, e.score >= s.score))"""

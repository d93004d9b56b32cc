"""DuckDB reference queries for the score jobs."""

from panelwise.plans.shared_sql import (
    ALL_LABELS,
    VALID_SCORES,
    PANEL_VALUES,
    PREDICTIONS,
    TOP_PREDICTIONS,
    percent_range,
)

_PREDICTIONS_WITH_ACTUALS = (
    f"(SELECT * FROM {TOP_PREDICTIONS} LEFT JOIN {PANEL_VALUES} USING (uid, attribute))"
)
_ACCURACY_FLOOR = "CASE label WHEN 'f' THEN 0.76 WHEN 'm' THEN 0.78 ELSE 0.75 END"


def _sweep_sql(step: int) -> str:
    return f"""(
        SELECT grid.attribute, grid.label, threshold_pct, count(uid) AS coverage,
               count(actual) AS matched, count(*) FILTER (actual = grid.label) AS correct
        FROM (SELECT * FROM {ALL_LABELS}, {percent_range(65, 90, step)}) grid
        LEFT JOIN {_PREDICTIONS_WITH_ACTUALS} won
            ON won.label = grid.label AND round(score, 9) > threshold_pct / 100
        GROUP BY grid.attribute, grid.label, threshold_pct)"""


PREDICTED_LABELS = f"SELECT * FROM {PREDICTIONS}"

SCORE_THRESHOLD_SWEEP = f"""
SELECT *, correct / nullif(matched, 0) AS "precision",
       correct / nullif((SELECT count(*) FROM {_PREDICTIONS_WITH_ACTUALS} WHERE actual = sweep.label), 0) AS recall
FROM {_sweep_sql(5)} sweep
"""

CHOOSE_THRESHOLDS = f"""
SELECT attribute, label, threshold_pct, coverage, accuracy
FROM {ALL_LABELS} LEFT JOIN (
    SELECT *, correct / nullif(matched, 0) AS accuracy FROM {_sweep_sql(1)} WHERE accuracy >= {_ACCURACY_FLOOR}
    QUALIFY row_number() OVER (
        PARTITION BY label ORDER BY coverage DESC, accuracy DESC, threshold_pct) = 1
) USING (attribute, label)
"""

BALANCE_GENDER_THRESHOLDS = f"""
WITH men AS (
    SELECT male_threshold_pct, count(uid) AS male
    FROM {percent_range(65, 90, 5, "male_threshold_pct")}
    LEFT JOIN {TOP_PREDICTIONS} ON label = 'm' AND round(score, 9) > male_threshold_pct / 100 GROUP BY ALL),
women AS (
    SELECT female_threshold_pct, count(uid) AS female
    FROM {percent_range(50, 99, 1, "female_threshold_pct")}
    LEFT JOIN {TOP_PREDICTIONS} ON label = 'f' AND round(score, 9) > female_threshold_pct / 100
    GROUP BY ALL)
SELECT *, female / nullif(female + male, 0) AS female_share FROM men, women
QUALIFY row_number() OVER (
    PARTITION BY male_threshold_pct ORDER BY abs(female - male), female_threshold_pct) = 1
"""

SCORE_RANKING_AUC = f"""
WITH trials AS (
    SELECT label, uid, label = actual AS positive, coalesce(max(score), 0) AS score
    FROM (SELECT DISTINCT uid, attribute FROM {VALID_SCORES})
    JOIN {PANEL_VALUES} USING (uid, attribute) JOIN {ALL_LABELS} USING (attribute)
    LEFT JOIN {VALID_SCORES} USING (uid, attribute, label) GROUP BY ALL),
areas AS (
    SELECT label, avg((1 + sign(hit.score - miss.score)) / 2) AS auc
    FROM trials hit JOIN trials miss USING (label)
    WHERE hit.positive AND NOT miss.positive GROUP BY label)
SELECT attribute, label, count(*) FILTER (positive) AS positives,
       count(*) FILTER (NOT positive) AS negatives, auc
FROM {ALL_LABELS} LEFT JOIN trials USING (label) LEFT JOIN areas USING (label)
GROUP BY attribute, label, auc
"""

# Isotonic regression in max-min form: for each start at or before a point, take the minimum
# accuracy over all intervals with that start. The fitted value is the maximum of those minima.
SCORE_CALIBRATION = f"""
WITH points AS (
    SELECT attribute, label, round(score * 1000)::INT AS score_milli, count(*) AS matched,
           count(*) FILTER (label = actual) AS correct
    FROM {_PREDICTIONS_WITH_ACTUALS} WHERE actual IS NOT NULL GROUP BY attribute, label, score_milli),
runs AS (
    SELECT label, head.score_milli,
           sum(tail.correct) OVER run / sum(tail.matched) OVER run AS accuracy
    FROM points head JOIN points tail USING (label) WHERE tail.score_milli >= head.score_milli
    WINDOW run AS (PARTITION BY label, head.score_milli ORDER BY tail.score_milli))
SELECT points.*, max(lowest) OVER (PARTITION BY label ORDER BY score_milli) AS calibrated
FROM points JOIN (SELECT label, score_milli, min(accuracy) AS lowest FROM runs GROUP BY ALL)
    USING (label, score_milli)
"""

CALIBRATED_LABELS = f"""
SELECT * FROM (
    SELECT uid, attribute, label, score,
           coalesce(max(curve.calibrated) FILTER (score_milli <= round(score * 1000)),
                    min(curve.calibrated)) AS calibrated
    FROM {TOP_PREDICTIONS} JOIN ({SCORE_CALIBRATION}) curve USING (attribute, label)
    GROUP BY uid, attribute, label, score)
WHERE calibrated >= {_ACCURACY_FLOOR}
"""

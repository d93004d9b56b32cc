"""DuckDB reference queries for the monthly jobs."""

from panelwise.plans.shared_sql import (
    ADULT_LABELS,
    PANEL_AGES,
    PANEL_VALUES,
    POPULATION_SHARES,
    PREDICTIONS,
    REFRESHED_RATINGS,
    SOURCES,
    SUPPLIED_GENDERS,
    WEIGHTED_ACCURACY,
    TOP_PREDICTIONS,
    deduplicated_stats,
    leaders,
    own,
    per_bracket,
    percent_range,
    votes,
)


def _combined_labels_sql(ratings: str) -> str:
    return f"""(
        SELECT uid, attribute, cs, label AS pred
        FROM (SELECT uid, 'age' AS attribute, label AS cs
              FROM {leaders(votes(ratings))} WHERE score > 0.66
              UNION ALL SELECT uid, 'gender', label FROM {SUPPLIED_GENDERS})
        FULL JOIN {PREDICTIONS} USING (uid, attribute))"""


def _scorecard_sql(segment_pattern: str, metrics_sql: str) -> str:
    return f"""
    WITH cells AS (
        SELECT run_id, label, source, {metrics_sql}
        FROM (SELECT *, split_part(segment, '_', 2) AS label, split_part(segment, '_', 3) AS source
              FROM {deduplicated_stats("monthly")} WHERE regexp_full_match(segment, '{segment_pattern}_(cs|pred)'))
        LEFT JOIN (
            SELECT run_id, label, source, sum(coverage)::BIGINT AS coverage,
                   max(accuracy) FILTER (isfinite(accuracy)) AS typed
            FROM run_counts WHERE report = 'monthly' GROUP BY ALL) USING (run_id, label, source))
    SELECT * FROM cells
    UNION ALL BY NAME
    SELECT run_id, 'all' AS label, 'all' AS source, {WEIGHTED_ACCURACY} AS accuracy,
           sum(coverage)::BIGINT AS coverage
    FROM cells GROUP BY run_id
    """


MONTHLY_PROFILE_BUILD = f"""
SELECT uid, attribute, coalesce(cs, pred) AS label, if(cs IS NULL, 'pred', 'cs') AS source,
       country, DATE '2024-01-31' AS period
FROM {_combined_labels_sql(REFRESHED_RATINGS)} LEFT JOIN user_store USING (uid)
"""

CURRENT_PROFILE_UPSERT = """
SELECT uid, attribute, label, source, country, period, min(period) OVER person AS first_period,
       count(*) OVER person AS periods, count(*) FILTER (changed) OVER person AS label_changes
FROM (SELECT *, label != lag(label) OVER (PARTITION BY uid, attribute ORDER BY period) AS changed
      FROM profile_history)
WINDOW person AS (PARTITION BY uid, attribute)
QUALIFY period = max(period) OVER person
"""

SOURCE_OVERLAP = f"""
WITH cases AS (
    SELECT *, CASE WHEN cs = pred THEN 'agree' WHEN cs != pred THEN 'disagree'
                   WHEN cs IS NULL THEN 'pred_only' ELSE 'cs_only' END AS overlap
    FROM {_combined_labels_sql("bundle_ratings")} LEFT JOIN {PANEL_VALUES} USING (uid, attribute)),
grid AS (
    SELECT * FROM (SELECT unnest(['age', 'gender']) AS attribute),
                  (SELECT unnest(['cs_only', 'pred_only', 'agree', 'disagree']) AS overlap))
SELECT attribute, overlap, count(uid) AS users, count(actual) AS matched,
       avg((cs = actual)::INT) AS acc_cs, avg((pred = actual)::INT) AS acc_pred
FROM grid LEFT JOIN cases USING (attribute, overlap) GROUP BY ALL
"""

MONTHLY_AGE_SCORECARD = _scorecard_sql(
    "age_(18|25|35|45|55|65)", f"{own('p#')} AS accuracy, coverage, {per_bracket('p#')}"
)

MONTHLY_GENDER_SCORECARD = _scorecard_sql(
    "gender_[fm]", "coalesce(typed, if(label = 'f', f, m)) AS accuracy, coverage"
)

SCORECARD_RUN_COMPARISON = f"""
WITH cards AS (
    SELECT 'age' AS attribute, * FROM ({MONTHLY_AGE_SCORECARD})
    UNION ALL BY NAME SELECT 'gender' AS attribute, * FROM ({MONTHLY_GENDER_SCORECARD})),
runs AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id FROM cards)),
wanted AS (
    SELECT DISTINCT runs.run_id, attribute, label, source, previous_run_id
    FROM runs JOIN cards ON cards.run_id IN (runs.run_id, previous_run_id)),
old AS (
    SELECT run_id AS previous_run_id, attribute, label, source, coverage AS old_coverage,
           accuracy AS old_accuracy
    FROM cards)
SELECT wanted.*,
       CASE WHEN old.label IS NULL THEN 'new' WHEN cards.label IS NULL THEN 'gone'
            ELSE 'both' END AS status,
       coverage, accuracy, coverage - old_coverage AS coverage_change,
       round(accuracy - old_accuracy, 9) AS accuracy_change,
       coverage_change / nullif(old_coverage, 0) AS coverage_growth
FROM wanted LEFT JOIN cards USING (run_id, attribute, label, source)
            LEFT JOIN old USING (previous_run_id, attribute, label, source)
"""

PROFILE_THRESHOLD_TUNING = f"""
WITH pairs AS (
    SELECT * FROM {percent_range(66, 82, 2, "vote_pct")}, {percent_range(65, 90, 5, "model_pct")}),
offers AS (
    SELECT vote_pct, model_pct, uid, label, 'cs' AS source FROM pairs, {leaders(votes())}
    WHERE score > vote_pct / 100
    UNION ALL SELECT vote_pct, model_pct, uid, label, 'pred' FROM pairs, {TOP_PREDICTIONS}
    WHERE attribute = 'age' AND round(score, 9) > model_pct / 100),
chosen AS (
    SELECT * FROM offers WHERE uid IN (SELECT uid FROM user_store WHERE country = 'us')
    QUALIFY source = min(source) OVER (PARTITION BY vote_pct, model_pct, uid)),
cells AS (
    SELECT vote_pct, model_pct, label, source, count(uid) AS coverage,
           avg((label = actual)::INT) AS accuracy
    FROM (SELECT * FROM pairs, {ADULT_LABELS}, {SOURCES})
    LEFT JOIN chosen USING (vote_pct, model_pct, label, source) LEFT JOIN {PANEL_AGES} USING (uid)
    GROUP BY ALL),
summed AS (
    SELECT vote_pct, model_pct, coalesce(label, 'all') AS label,
           sum(coverage) FILTER (source = 'cs')::BIGINT AS coverage_cs,
           sum(coverage) FILTER (source = 'pred')::BIGINT AS coverage_pred,
           sum(coverage)::BIGINT AS coverage, {WEIGHTED_ACCURACY} AS accuracy
    FROM cells GROUP BY vote_pct, model_pct, ROLLUP (cells.label))
SELECT summed.*,
       coverage / nullif(sum(coverage) FILTER (label != 'all') OVER pair, 0) / part::DOUBLE AS lift
FROM summed LEFT JOIN {POPULATION_SHARES} USING (label)
WINDOW pair AS (PARTITION BY vote_pct, model_pct)
"""

"""DuckDB reference queries for the benchmark jobs."""

from panelwise.plans.shared_sql import deduplicated_stats, own, per_bracket

TRAINING_LABEL_QUALITY = f"""
SELECT run_id, segment, label, matched, {own("p#")} AS "precision",
       {own("matched * p# / nullif(sum(matched * p#) OVER (PARTITION BY run_id), 0)")} AS recall
FROM (SELECT *, segment[5:6] AS label FROM {deduplicated_stats("benchmark")}
      WHERE regexp_matches(segment, '^age_(18|25|35|45|55|65)_samp'))
"""

GENDER_SWEEP_REPORT = f"""
WITH counts AS (SELECT * FROM run_counts WHERE report = 'benchmark'),
named AS (
    SELECT *, regexp_extract(segment, 'gender_[0-9]{{6}}_[fm]_us_[0-9]{{2}}') AS name
    FROM {deduplicated_stats("benchmark")}),
points AS (
    SELECT run_id, name[15] AS label, right(name, 2)::INT AS threshold_pct, 'panel' AS origin,
           if(name[15] = 'f', f, m) AS accuracy
    FROM named WHERE name != ''
    UNION ALL
    SELECT run_id, label, threshold_pct, 'typed', accuracy FROM counts
    WHERE label IN ('f', 'm') AND threshold_pct IS NOT NULL AND isfinite(accuracy))
SELECT run_id, label, threshold_pct, origin, coverage, accuracy
FROM points LEFT JOIN (
    SELECT run_id, label, threshold_pct, sum(coverage)::BIGINT AS coverage FROM counts GROUP BY ALL
) USING (run_id, label, threshold_pct)
"""

AGE_SWEEP_REPORT = f"""
WITH kept AS {deduplicated_stats("benchmark")},
swept AS MATERIALIZED (
    SELECT *, segment[5:6] AS label FROM kept
    WHERE regexp_matches(segment, '^age_(18|25|35|45|55|65)_[0-9]{{6}}_[0-9]{{2}}'))
SELECT s.run_id, s.segment, label, s.segment[15:16]::INT AS threshold_pct,
       {own("s.p#")} AS accuracy,
       {own("s.p# * q.p#")} / nullif({per_bracket("s.p# * q.p#", " + ")}, 0)
           AS prior_weighted_recall
FROM swept s
LEFT JOIN kept q ON q.run_id = s.run_id AND q.segment = 'age_demo_' || s.segment[8:13] || '_us'
"""

SWEEP_REGRESSIONS = f"""
WITH sweep AS (SELECT * FROM ({AGE_SWEEP_REPORT}) WHERE length(segment) = 16),
points AS (
    SELECT *, 'accuracy' AS metric, round(accuracy, 9) AS value FROM sweep
    UNION ALL SELECT *, 'prior_weighted_recall', round(prior_weighted_recall, 9) FROM sweep)
SELECT run_id, segment, metric, label, threshold_pct,
       lag(threshold_pct) OVER series AS previous_threshold_pct,
       value, lag(value) OVER series AS previous_value
FROM points WHERE value IS NOT NULL
WINDOW series AS (PARTITION BY run_id, segment[1:13], metric ORDER BY threshold_pct)
QUALIFY value < previous_value
"""

"""DuckDB reference queries for the reach jobs, with exact counts for the approximate jobs."""

from panelwise.plans.shared_sql import (
    ADULT_LABELS,
    MEASUREMENTS,
    OBSERVATIONS,
    percent_range,
    utc_date,
    votes,
)

DISTINCT_REACH_CURVE = f"""
SELECT grid.label, threshold_pct, count(DISTINCT uid) AS users
FROM (SELECT * FROM {ADULT_LABELS}, {percent_range(70, 95, 5)}) grid
LEFT JOIN (SELECT * FROM {OBSERVATIONS} JOIN {MEASUREMENTS} USING (bundle, label)) seen
    ON seen.label = grid.label AND round(accuracy, 9) > threshold_pct / 100
GROUP BY ALL
"""

EXACT_COVERAGE_ROLLUP = f"""
SELECT coalesce(month, 'all') AS seen_month, coalesce(bracket, 'all') AS label,
       count(DISTINCT uid) AS users
FROM (SELECT uid, label AS bracket, strftime({utc_date("seen_at")}, '%Y-%m') AS month
      FROM {OBSERVATIONS} WHERE seen_at IS NOT NULL)
GROUP BY CUBE (month, bracket) HAVING users > 0
"""

_GREEDY_SELECTION_CTES = "".join(
    f""",
    picks{step + 1} AS MATERIALIZED (
        SELECT * FROM picks{step}
        UNION ALL
        SELECT label, {step + 1}, bundle, count(*)
        FROM links ANTI JOIN (
            SELECT label, uid FROM links JOIN picks{step} USING (label, bundle)) USING (label, uid)
        GROUP BY label, bundle
        QUALIFY row_number() OVER (PARTITION BY label ORDER BY count(*) DESC, bundle) = 1)"""
    for step in range(10)
)
GREEDY_BUNDLE_SELECTION = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT label, bundle, uid FROM {votes()} WHERE round(rating, 9) > 0.70),
picks0 AS (SELECT label, 0 AS step, bundle, 0::BIGINT AS added FROM links WHERE false){_GREEDY_SELECTION_CTES}
SELECT *, sum(added) OVER (PARTITION BY label ORDER BY step)::BIGINT AS covered FROM picks10
"""

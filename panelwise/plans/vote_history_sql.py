"""DuckDB reference queries for the monthly vote jobs."""

from panelwise.plans.shared_sql import (
    AGE_BRACKET,
    OBSERVATIONS,
    PANEL_AGES,
    leaders,
    per_bracket,
    rating,
    utc_date,
)

_PERIOD = f"last_day({utc_date('seen_at')})"

MONTHLY_RATING_CYCLE = f"""
WITH dated AS (SELECT *, {_PERIOD} AS period FROM {OBSERVATIONS} WHERE seen_at IS NOT NULL),
measured AS (
    SELECT period AS since, bundle, label, {rating("0.2::DOUBLE")} AS rating
    FROM (SELECT period, bundle, label, {per_bracket("avg((actual = '#')::INT) AS p#")}
          FROM (SELECT DISTINCT period, uid, bundle, label FROM dated) JOIN {PANEL_AGES} USING (uid)
          WHERE uid % 5 != 0 GROUP BY ALL)
    UNION ALL SELECT NULL, bundle, label, rating FROM bundle_ratings),
grid AS (
    SELECT DISTINCT period, rating_list
    FROM dated, (SELECT unnest(['stale', 'refreshed']) AS rating_list)),
lists AS (
    SELECT period, rating_list, bundle, label, rating FROM grid, measured
    WHERE since IS NULL OR since < period OR since = period AND rating_list = 'refreshed'
    QUALIFY isfinite(rating) AND row_number() OVER (
        PARTITION BY period, rating_list, bundle, label ORDER BY since DESC NULLS LAST) = 1),
cast_votes AS (SELECT * FROM dated JOIN lists USING (period, bundle, label)),
labelled AS (
    SELECT * FROM {leaders("cast_votes", "period, rating_list, uid")}
    LEFT JOIN (SELECT * FROM {PANEL_AGES} WHERE uid % 5 = 0) USING (uid) WHERE score > 0.66),
sizes AS (
    SELECT period, rating_list, count(rating) AS rated_pairs
    FROM grid LEFT JOIN lists USING (period, rating_list) GROUP BY ALL)
SELECT period, rating_list, rated_pairs, count(uid) AS coverage, count(actual) AS matched,
       avg((label = actual)::INT) AS accuracy
FROM sizes LEFT JOIN labelled USING (period, rating_list) GROUP BY ALL
"""

COVERAGE_LOSS_CAUSES = f"""
WITH dated AS (
    SELECT *, bundle IS NOT NULL AND label IS NOT NULL AS is_claim
    FROM (SELECT *, {_PERIOD} AS period, {AGE_BRACKET} AS label FROM supply_records
          WHERE uid IS NOT NULL AND seen_at IS NOT NULL)
    LEFT JOIN (SELECT * FROM bundle_ratings WHERE isfinite(rating)) USING (bundle, label)),
cast_votes AS (SELECT * FROM dated WHERE rating IS NOT NULL),
led AS {leaders("cast_votes", "period, uid")},
had AS (SELECT last_day(period + 1) AS period, uid, label AS old_label FROM led WHERE score > 0.66),
seen AS (
    SELECT period, uid, count(*) FILTER (is_claim) AS claims, count(rating) AS rated
    FROM dated GROUP BY ALL)
SELECT period, uid, old_label,
       CASE WHEN claims IS NULL THEN 'not_seen' WHEN claims = 0 THEN 'no_claim'
            WHEN rated = 0 THEN 'unrated' WHEN rated < claims THEN 'partly_unrated'
            ELSE 'below_threshold' END AS cause, score
FROM had LEFT JOIN seen USING (period, uid) LEFT JOIN led USING (period, uid)
WHERE period IN (SELECT period FROM dated) AND (score IS NULL OR score <= 0.66)
"""

"""DuckDB reference queries for the panel jobs."""

from panelwise.plans.shared_sql import (
    ADULT_BRACKETS,
    ADULT_LABELS,
    ALL_LABELS,
    TOP_PREDICTIONS,
    leaders,
    per_bracket,
    percent_range,
    votes,
)

_COMPLETE_PANEL_USERS = f"(SELECT * FROM panel_users WHERE gender IN ('f', 'm') AND bracket IN {ADULT_BRACKETS})"

SWEEP_SEGMENT_EXPORT = f"""
SELECT if(grid.attribute = 'age', 'age_' || grid.label || '_240131_',
          'gender_240131_' || grid.label || '_us_') || threshold_pct AS segment,
       grid.label, threshold_pct, count(uid) AS coverage
FROM (SELECT * FROM {ALL_LABELS}, {percent_range(65, 90, 5)}) grid
LEFT JOIN (SELECT * FROM {TOP_PREDICTIONS}
           WHERE attribute = 'age' OR uid IN (SELECT uid FROM user_store WHERE country = 'us')) won
    ON won.label = grid.label AND round(score, 9) > threshold_pct / 100
GROUP BY ALL
"""

VOTE_SEGMENT_EXPORT = f"""
SELECT 'vote_' || threshold_pct || '_' || grid.label AS segment, grid.label, threshold_pct,
       count(uid) AS coverage
FROM (SELECT * FROM {ADULT_LABELS}, {percent_range(66, 82, 2)}) grid
LEFT JOIN {leaders(votes())} led ON led.label = grid.label AND score > threshold_pct / 100
GROUP BY ALL
"""

_AGE_SHARES_BY_GENDER = ", ".join(
    per_bracket(
        "if(matched = 0, NULL, "
        f"coalesce(avg((bracket = '#')::INT) FILTER (gender = '{gender}'), 0))"
        f" AS {gender}#"
    )
    for gender in "fm"
)
MEASURE_SEGMENTS = f"""
SELECT segment, count(uid) AS coverage, count(bracket) AS matched,
       avg((gender = 'f')::INT) AS f, avg((gender = 'm')::INT) AS m, {_AGE_SHARES_BY_GENDER}
FROM (SELECT DISTINCT * FROM segment_members) LEFT JOIN {_COMPLETE_PANEL_USERS} USING (uid) GROUP BY segment
"""

_RAKING_CTES = "".join(f""",
    raked{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (
            weight * {margin}_users / sum(weight) OVER (PARTITION BY {margin}) AS weight)
        FROM raked{step})""" for step, margin in enumerate(["country", "os"] * 20))
PANEL_REWEIGHTING = f"""
WITH raked0 AS (
    SELECT *, 1::DOUBLE AS weight
    FROM (SELECT uid, country, os, count(*) OVER (PARTITION BY country) AS country_users,
                 count(*) OVER (PARTITION BY os) AS os_users
          FROM user_store)
    JOIN {_COMPLETE_PANEL_USERS} USING (uid)){_RAKING_CTES}
SELECT gender, bracket, count(uid) AS matched,
       count(uid) / nullif((SELECT count(*) FROM raked40), 0) AS raw_share,
       coalesce(sum(weight), 0) / (SELECT sum(weight) FROM raked40) AS weighted_share
FROM (SELECT unnest(['f', 'm']) AS gender, label AS bracket FROM {ADULT_LABELS})
LEFT JOIN raked40 USING (gender, bracket) GROUP BY gender, bracket
"""

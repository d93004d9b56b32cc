"""DuckDB reference queries for the validation jobs."""

from panelwise.plans.shared_sql import (
    ADULT_BRACKETS,
    ADULT_LABELS,
    SOURCES,
    deduplicated_stats,
    own,
    per_bracket,
)

_COUNTS = f"""(
    SELECT run_id, label, source, sum(coverage)::BIGINT AS coverage FROM run_counts
    WHERE report = 'validation' AND label IN {ADULT_BRACKETS} AND source IN ('cs', 'pred') GROUP BY ALL)"""

_CELLS = f"""(
    SELECT *, {own("p#")} AS hit,
           coverage / nullif(sum(coverage) OVER (PARTITION BY run_id), 0) AS weight
    FROM (SELECT *, segment[5:6] AS label, segment[11:] AS source FROM {deduplicated_stats("validation")}
          WHERE regexp_full_match(segment, 'age_(18-24|25-34|35-44|45-54|55-64|65-99)_(cs|pred)'))
    JOIN {_COUNTS} USING (run_id, label, source)
    WHERE coverage IS NOT NULL AND {per_bracket("p# IS NOT NULL", " AND ")}
    QUALIFY count(*) OVER (PARTITION BY run_id) = 12)"""

VALIDATION_GENDER_ACCURACY = f"""
SELECT run_id, segment[8] AS label, segment[10:] AS source, matched,
       if(label = 'f', f, m) AS accuracy
FROM {deduplicated_stats("validation")} WHERE regexp_full_match(segment, 'gender_[fm]_(cs|pred)')
"""

SOURCE_MIX = f"""
WITH filled AS (
    SELECT run_id, label, source, coalesce(coverage, 0) AS coverage
    FROM (SELECT * FROM (SELECT DISTINCT run_id FROM {_COUNTS}), {ADULT_LABELS}, {SOURCES})
    LEFT JOIN {_COUNTS} USING (run_id, label, source))
SELECT *, coverage / nullif(sum(coverage) OVER run, 0) AS share_of_total,
       coverage / nullif(sum(coverage) OVER bracket, 0) AS share_of_label,
       sum(coverage) OVER bracket / nullif(sum(coverage) OVER run, 0) AS label_share
FROM filled WINDOW run AS (PARTITION BY run_id), bracket AS (PARTITION BY run_id, label)
"""

WEIGHTED_CONFUSION = f"""
WITH cells AS {_CELLS},
masses AS (
    SELECT run_id, weighting, cell.label, source, seen.label AS bracket,
           {own("cell.p#", "seen.label")} * if(weighting = 'segment', cell.weight, seen.weight)
               AS mass
    FROM cells cell JOIN cells seen USING (run_id, source),
         (SELECT unnest(['true_class', 'segment']) AS weighting))
SELECT *, mass / nullif(sum(mass) OVER (PARTITION BY run_id, weighting, bracket), 0)
    AS bracket_share
FROM masses
"""

TPR_BY_BRACKET = f"""
SELECT run_id, weighting, bracket, sum(mass) AS mass,
       sum(bracket_share) FILTER (label = bracket) AS tpr
FROM ({WEIGHTED_CONFUSION}) GROUP BY run_id, weighting, bracket
"""

SOURCE_VALIDATION_REPORT = f"""
SELECT run_id, label, max(hit) FILTER (source = 'cs') AS acc_cs,
       max(hit) FILTER (source = 'pred') AS acc_pred,
       sum(weight * hit) / nullif(sum(weight), 0) AS accuracy, tpr
FROM {_CELLS}
JOIN (SELECT run_id, bracket AS label, tpr FROM ({TPR_BY_BRACKET}) WHERE weighting = 'true_class')
    USING (run_id, label)
GROUP BY run_id, label, tpr
UNION ALL
SELECT run_id, 'all', NULL, NULL, sum(weight * hit), sum(weight * hit) FROM {_CELLS} GROUP BY run_id
"""

"""DuckDB reference queries for the jobs that validate the panel's files."""

from panelwise.plans.shared_sql import (
    ADULT_LABELS,
    AGE_SHARES,
    ALL_LABELS,
    FINITE_SHARES,
    MATCHED_DESC_ORDER,
    SHARES,
    SOURCES,
    own,
    per_bracket,
    percent_range,
)

STATS_ROW_VALIDATION = f"""
SELECT run_id, report, verdict, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, report) AS share
FROM (
    SELECT *, CASE
        WHEN coalesce(segment, '') = '' THEN 'no_segment'
        WHEN coalesce(matched, 0) < 1 THEN 'no_match'
        WHEN len(list_filter([{", ".join(SHARES)}], lambda x: NOT isnan(x))) < 14
            THEN 'missing_share'
        WHEN {" OR ".join(f"{name} NOT BETWEEN 0 AND 1" for name in SHARES)} THEN 'out_of_range'
        WHEN round(abs(f + m - 1), 9) > 0.03 THEN 'gender_sum'
        WHEN f > 0 AND round(abs({per_bracket("f#", " + ")} - 1), 9) > 0.03
          OR m > 0 AND round(abs({per_bracket("m#", " + ")} - 1), 9) > 0.03 THEN 'age_sum'
        ELSE 'ok' END AS verdict
    FROM audience_stats)
GROUP BY run_id, report, verdict
"""

REPORT_COMPLETENESS = f"""
WITH names AS (
    SELECT 'vote' AS report, 'vote_' || threshold_pct || '_' || label AS segment
    FROM {ADULT_LABELS}, {percent_range(66, 82, 2)}
    UNION ALL
    SELECT 'monthly', attribute || '_' || label || '_' || source FROM {ALL_LABELS}, {SOURCES}),
wanted AS (SELECT *, true AS expected FROM (SELECT DISTINCT run_id FROM audience_stats), names),
found AS (
    SELECT run_id, report, coalesce(segment, '') AS segment, count(*) AS n
    FROM audience_stats WHERE report IN ('vote', 'monthly') GROUP BY 1, 2, 3)
SELECT run_id, report, segment,
       CASE WHEN n IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected'
            WHEN n > 1 THEN 'repeated' END AS problem,
       coalesce(n, 0) AS row_count
FROM wanted FULL JOIN found USING (run_id, report, segment) WHERE problem IS NOT NULL
"""

PARSE_SEGMENT_NAMES = r"""
WITH kinds AS (
    SELECT DISTINCT run_id, report, segment,
           regexp_extract(segment, 'gender_\d{6}_[fm]_[a-z]{2}_\d\d') AS gendered,
           CASE report
               WHEN 'benchmark' THEN CASE
                   WHEN regexp_matches(segment, '^age_\d\d_samp') THEN 'label_sample'
                   WHEN regexp_full_match(segment, 'age_demo_\d{6}_[a-z]{2}') THEN 'population'
                   WHEN regexp_matches(segment, '^age_\d\d_\d{6}_\d\d') THEN 'age_sweep'
                   WHEN gendered != '' THEN 'gender_sweep' END
               WHEN 'vote' THEN
                   if(regexp_full_match(segment, 'vote_\d\d_\d\d'), 'vote_sweep', NULL)
               WHEN 'monthly' THEN
                   if(regexp_full_match(segment, '(age_\d\d|gender_[fm])_(cs|pred)'), report, NULL)
               WHEN 'validation' THEN
                   if(regexp_full_match(segment, 'age_\d\d-\d\d_(cs|pred)'), report, NULL)
           END AS kind
    FROM audience_stats WHERE segment IS NOT NULL),
cut AS (
    SELECT *, string_split(if(kind = 'gender_sweep', gendered, segment), '_') AS part FROM kinds)
SELECT run_id, report, segment, coalesce(kind, 'other') AS kind,
       CASE WHEN kind IN ('gender_sweep', 'vote_sweep') THEN part[3]
            WHEN kind != 'population' THEN part[2][1:2] END AS label,
       CASE WHEN kind IN ('monthly', 'validation') THEN part[3] END AS source,
       CASE kind WHEN 'age_sweep' THEN part[4][1:2] WHEN 'gender_sweep' THEN part[5]
                 WHEN 'vote_sweep' THEN part[2] END::INT AS threshold_pct,
       try_strptime('20' || CASE WHEN kind IN ('population', 'age_sweep') THEN part[3]
                                 WHEN kind = 'gender_sweep' THEN part[2] END,
                    '%Y%m%d')::DATE AS period,
       CASE WHEN kind IN ('population', 'gender_sweep') THEN part[4] END AS country
FROM cut
"""

LABEL_BY_POSITION = r"""
WITH numbered AS (
    SELECT run_id, report, segment,
           row_number() OVER (PARTITION BY run_id, report ORDER BY segment NULLS LAST) - 1 AS n
    FROM audience_stats
    WHERE report = 'monthly' OR report = 'validation' AND regexp_matches(segment, '\d\d-\d\d')),
cells AS (
    SELECT *, list_position(if(report = 'monthly', range(16), [1, 2, 5, 6] || range(9, 17)), n) - 1
        AS cell
    FROM numbered)
SELECT run_id, report, n::INT AS "position", segment,
       ['18', '25', '35', '45', '55', '65', 'f', 'm'][cell // 2 + 1] AS label,
       if(cell % 2 = 0, 'cs', 'pred') AS source
FROM cells WHERE cell IS NOT NULL
"""

FIRST_SEGMENTS = """
SELECT run_id, report, 'name' AS ordering, row_number() OVER (
           PARTITION BY run_id, report ORDER BY segment NULLS LAST, matched DESC NULLS LAST
       )::INT AS place, segment, matched
FROM audience_stats QUALIFY place <= 5
UNION ALL
SELECT run_id, report, 'matched', row_number() OVER (
           PARTITION BY run_id, report ORDER BY matched DESC NULLS LAST, segment NULLS LAST
       )::INT AS place, segment, matched
FROM audience_stats QUALIFY place <= 5
"""

BEST_MEASUREMENTS = f"""
SELECT run_id, report, segment,
       count(*) OVER (PARTITION BY run_id, report, segment) AS measurements,
       * EXCLUDE (run_id, report, segment)
FROM (SELECT {FINITE_SHARES} FROM audience_stats WHERE segment IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY run_id, report, segment ORDER BY {MATCHED_DESC_ORDER}) = 1
"""

SEGMENT_AGE_PROFILES = f"""
SELECT run_id, report, segment, matched, label AS bracket, {own("p#")} AS share
FROM (SELECT *, {AGE_SHARES} FROM audience_stats), {ADULT_LABELS}
"""

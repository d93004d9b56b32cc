"""DuckDB reference queries for the supply jobs."""

from panelwise.plans.shared_sql import (
    AGE_BRACKET,
    OBSERVATIONS,
    PANEL_AGES,
    SUPPLIED_GENDERS,
    bracket_index,
    own,
    per_bracket,
    rating,
    utc_date,
    votes,
)

SUPPLY_RECORD_INTAKE = f"""
SELECT {utc_date("received_at")} AS load_date, outcome,
       if(outcome = 'accepted', {AGE_BRACKET}, 'none') AS label,
       count(*) AS records, count(DISTINCT uid) AS users
FROM (SELECT *, CASE WHEN uid IS NULL THEN 'no_uid' WHEN coalesce(bundle, '') = '' THEN 'no_bundle'
                     WHEN age IS NULL THEN 'no_age' WHEN age < 18 THEN 'under_18'
                     ELSE 'accepted' END AS outcome
      FROM supply_records)
GROUP BY ALL
"""

SUPPLIED_GENDER_LABELS = f"SELECT * FROM {SUPPLIED_GENDERS}"

COUNT_BUNDLE_COVERAGE = f"""
SELECT bundle, label, count(DISTINCT uid) AS coverage, count(*) AS records
FROM {OBSERVATIONS} GROUP BY ALL
"""

_ACTUAL_AGE_SHARES = per_bracket("avg((actual = '#')::INT) AS p#")
MEASURE_BUNDLE_BRACKETS = f"""
SELECT *, {own("p#")} AS accuracy, {rating("0.2::DOUBLE")} AS rating
FROM (SELECT bundle, label, count(*) AS matched, {_ACTUAL_AGE_SHARES}
      FROM (SELECT DISTINCT uid, bundle, label FROM {OBSERVATIONS}) JOIN {PANEL_AGES} USING (uid)
      GROUP BY ALL)
"""

_TRUST_ITERATION_CTES = "".join(f""",
    trust{iteration + 1} AS MATERIALIZED (
        SELECT bundle, label, count(*) AS claims, count(support) AS checked,
               (1 + coalesce(sum(support), 0)) / (2 + count(support)) AS trust
        FROM (SELECT mine.uid, mine.bundle, mine.label,
                     sum(if(other.label = mine.label, other.trust, 0)) / sum(other.trust) AS support
              FROM made mine
              LEFT JOIN (SELECT * FROM made JOIN trust{iteration} USING (bundle, label)) other
                  ON other.uid = mine.uid AND other.bundle != mine.bundle
              GROUP BY ALL)
        GROUP BY ALL)""" for iteration in range(10))
ITERATIVE_BUNDLE_TRUST = f"""
WITH made AS MATERIALIZED (SELECT DISTINCT uid, bundle, label FROM {OBSERVATIONS}),
trust0 AS (SELECT DISTINCT bundle, label, 0.5::DOUBLE AS trust FROM made){_TRUST_ITERATION_CTES}
SELECT * FROM trust10
"""

AGE_CONFLICTS = f"""
SELECT uid, string_agg(DISTINCT label, ',' ORDER BY label) AS labels,
       ({bracket_index("max(label)")} - {bracket_index("min(label)")})::INT AS spread,
       count(DISTINCT bundle) AS bundles,
       count(DISTINCT (bundle, label)) > count(DISTINCT bundle) AS within_bundle
FROM {OBSERVATIONS} GROUP BY uid HAVING count(DISTINCT label) > 1
"""

UNREACHED_USERS = """
SELECT uid, country, (SELECT count(*) FROM supply_records r WHERE r.uid = u.uid) AS other_records
FROM user_store u
WHERE NOT EXISTS (
    SELECT 1 FROM supply_records r
    WHERE r.uid = u.uid AND r.bundle IS NOT NULL AND r.age IS NOT NULL)
"""

UNRATED_SUPPLY = f"""
SELECT bundle, label, count(*) AS records, count(DISTINCT uid) AS users,
       count(DISTINCT uid) FILTER (uid NOT IN (SELECT uid FROM {votes()})) AS lost_users,
       bundle IN (SELECT bundle FROM bundle_ratings) AS known_bundle
FROM {OBSERVATIONS}
ANTI JOIN (SELECT * FROM bundle_ratings WHERE isfinite(rating)) USING (bundle, label)
GROUP BY bundle, label
"""

"""DuckDB SQL queries that define the expected results of the vote jobs."""

from panelwise.plans.shared_sql import (
    ADULT_LABELS,
    AGE_BRACKET,
    MATCHED_DESC_ORDER,
    MEASUREMENTS,
    OBSERVATIONS,
    PANEL_AGES,
    PREDICTIONS,
    REFRESHED_RATINGS,
    VOTED_AGES,
    WEIGHTED_ACCURACY,
    bracket_index,
    deduplicated_stats,
    label_mix,
    leaders,
    own,
    per_bracket,
    percent_range,
    rating,
    utc_date,
    votes,
)

INFER_AGE_BY_VOTE = f"SELECT * FROM {VOTED_AGES}"

MONTHLY_VOTE_BACKFILL = f"""
WITH dated AS (
    SELECT *, last_day({utc_date("seen_at")}) AS period FROM {votes()} WHERE seen_at IS NOT NULL)
SELECT period, uid, label, score FROM {leaders("dated", "period, uid")} WHERE score > 0.66
"""

VOTE_SWEEP_REPORT = f"""
WITH named AS (
    SELECT *, try_cast(segment[6:7] AS INT) AS threshold_pct, segment[9:10] AS label
    FROM {deduplicated_stats("vote")}
    WHERE regexp_full_match(segment, 'vote_[0-9]{{2}}_(18|25|35|45|55|65)')),
cells AS (
    SELECT run_id, threshold_pct, label, coverage, {own("p#")} AS accuracy
    FROM named LEFT JOIN (
        SELECT run_id, threshold_pct, label, sum(coverage)::BIGINT AS coverage
        FROM run_counts WHERE report = 'vote' GROUP BY ALL) USING (run_id, threshold_pct, label))
SELECT * FROM cells
UNION ALL
SELECT run_id, threshold_pct, 'all', sum(coverage)::BIGINT, {WEIGHTED_ACCURACY}
FROM cells GROUP BY run_id, threshold_pct
"""

VOTE_THRESHOLD_SWEEP = f"""
WITH cells AS (
    SELECT threshold_pct, grid.label, count(uid) AS coverage, count(actual) AS matched,
           avg((actual = grid.label)::INT) AS accuracy
    FROM (SELECT * FROM {ADULT_LABELS}, {percent_range(66, 82, 2)}) grid
    LEFT JOIN (SELECT * FROM {leaders(votes())} LEFT JOIN {PANEL_AGES} USING (uid)) led
        ON led.label = grid.label AND score > threshold_pct / 100
    GROUP BY threshold_pct, grid.label)
SELECT * FROM cells
UNION ALL
SELECT threshold_pct, 'all', sum(coverage)::BIGINT, sum(matched)::BIGINT, {WEIGHTED_ACCURACY}
FROM cells GROUP BY threshold_pct
"""

VOTE_LABEL_MIX = label_mix(VOTE_THRESHOLD_SWEEP)

VOTE_SETTINGS_GRID = f"""
WITH settings AS (
    SELECT * FROM {percent_range(0, 40, 10, "neighbor_pct")},
                  (SELECT unnest(['every_record', 'once']) AS counting)),
best AS (
    SELECT * FROM {MEASUREMENTS} WHERE {per_bracket("p# IS NOT NULL", " AND ")}
    QUALIFY row_number() OVER (PARTITION BY bundle, label ORDER BY {MATCHED_DESC_ORDER}) = 1),
ballots AS (
    SELECT uid, bundle, label, 'every_record' AS counting FROM {OBSERVATIONS}
    UNION ALL SELECT DISTINCT uid, bundle, label, 'once' FROM {OBSERVATIONS}),
rated AS (
    SELECT uid, label, neighbor_pct, counting, {rating("neighbor_pct / 100")} AS rating
    FROM ballots JOIN best USING (bundle, label) JOIN settings USING (counting)),
labelled AS (
    SELECT * FROM {leaders("rated", "neighbor_pct, counting, uid")}
    LEFT JOIN {PANEL_AGES} USING (uid) WHERE score > 0.66)
SELECT neighbor_pct, counting, count(uid) AS coverage, count(actual) AS matched,
       avg((actual = label)::INT) AS accuracy
FROM settings LEFT JOIN labelled USING (neighbor_pct, counting) GROUP BY ALL
"""

HELD_OUT_VOTE_ACCURACY = f"""
WITH known AS (SELECT uid, bundle, label, actual FROM {OBSERVATIONS} JOIN {PANEL_AGES} USING (uid)),
members AS (SELECT DISTINCT * FROM known),
left_out AS (
    SELECT mine.uid, bundle, label,
           avg((other.actual = label)::INT) + 0.2::DOUBLE
               * avg((abs({bracket_index("other.actual")} - {bracket_index("label")}) = 1)::INT)
               AS rating
    FROM members mine JOIN members other USING (bundle, label)
    WHERE other.uid != mine.uid GROUP BY mine.uid, bundle, label),
rated AS (SELECT * FROM known JOIN left_out USING (uid, bundle, label))
SELECT threshold_pct, count(uid) AS labelled, count(*) FILTER (label = actual) AS correct,
       avg((label = actual)::INT) AS accuracy
FROM {percent_range(66, 82, 2)}
LEFT JOIN {leaders("rated", "uid, actual")} ON score > threshold_pct / 100
GROUP BY threshold_pct
"""

RATING_REFRESH_IMPACT = f"""
SELECT coalesce(old.label, 'none') AS old_label, coalesce(new.label, 'none') AS new_label,
       count(*) AS users
FROM {VOTED_AGES} old
FULL JOIN (SELECT * FROM {leaders(votes(REFRESHED_RATINGS))} WHERE score > 0.66) new USING (uid)
GROUP BY ALL
"""

BUNDLE_REMOVAL_IMPACT = f"""
WITH cases AS (
    SELECT DISTINCT uid, bundle AS removed, voted.label AS before
    FROM {VOTED_AGES} voted JOIN {votes()} USING (uid)),
remaining AS (SELECT * FROM cases JOIN {votes()} USING (uid) WHERE bundle != removed)
SELECT removed AS bundle, count(*) AS labelled_users, count(*) FILTER (label IS NULL) AS lost,
       count(*) FILTER (label != before) AS changed
FROM cases
LEFT JOIN (SELECT * FROM {leaders("remaining", "uid, removed")} WHERE score > 0.66)
    USING (uid, removed)
GROUP BY removed
"""

AGE_MODEL_COMPARISON = f"""
WITH models(place, model) AS (VALUES (1, 'stored'), (2, 'classifier'), (3, 'vote')),
given AS (
    SELECT 'stored' AS model, uid, {AGE_BRACKET} AS label FROM user_store WHERE age >= 18
    UNION ALL SELECT 'classifier', uid, label FROM {PREDICTIONS} WHERE attribute = 'age'
    UNION ALL SELECT 'vote', uid, label FROM {VOTED_AGES}),
figures AS (
    SELECT place, model, count(uid) AS coverage, count(actual) AS matched,
           avg((label = actual)::INT) AS accuracy
    FROM models LEFT JOIN given USING (model) LEFT JOIN {PANEL_AGES} USING (uid) GROUP BY ALL)
SELECT * EXCLUDE (place), coverage - lag(coverage) OVER (ORDER BY place) AS coverage_change,
       accuracy - lag(accuracy) OVER (ORDER BY place) AS accuracy_change
FROM figures
"""

_MEAN_AGE_SHARES = per_bracket("avg(p#) AS p#")
_INITIAL_AGE_SHARES = per_bracket("coalesce((label = '#')::DOUBLE, 1 / 6) AS p#")
_PROPAGATION_CTES = "".join(f""",
    mix{step + 1} AS MATERIALIZED (
        SELECT * FROM mix{step} WHERE seed
        UNION ALL
        SELECT uid, seed, {_MEAN_AGE_SHARES}
        FROM links JOIN (
            SELECT bundle, {_MEAN_AGE_SHARES} FROM links JOIN mix{step} USING (uid) GROUP BY bundle
        ) USING (bundle)
        WHERE NOT seed GROUP BY uid, seed)""" for step in range(5))
AGE_PROPAGATION = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT uid, app.bundle AS bundle, label, label IS NOT NULL AS seed
    FROM (SELECT uid, unnest(apps) AS app FROM user_store) LEFT JOIN {VOTED_AGES} USING (uid)
    WHERE app.bundle IS NOT NULL),
mix0 AS (SELECT DISTINCT uid, seed, {_INITIAL_AGE_SHARES} FROM links){_PROPAGATION_CTES}
SELECT uid, bundles, {per_bracket("p#")}
FROM mix5 JOIN (SELECT uid, count(*) AS bundles FROM links GROUP BY uid) USING (uid)
WHERE NOT seed
"""

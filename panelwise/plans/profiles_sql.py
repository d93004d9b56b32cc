"""DuckDB reference queries for the profile jobs."""

from panelwise.plans.shared_sql import (
    ALL_LABELS,
    PANEL_AGES,
    PANEL_VALUES,
    SOURCES,
    VALID_LABEL,
    WEIGHTED_ACCURACY,
    percent_range,
)

_PUBLISHED_LABELS = (
    f"(SELECT * FROM profile_history WHERE {VALID_LABEL} AND source IN ('cs', 'pred'))"
)
_US_CELLS = f"""(
    SELECT period, attribute, label, source, count(*) AS coverage, count(actual) AS matched,
           avg((label = actual)::INT) AS accuracy
    FROM {_PUBLISHED_LABELS} LEFT JOIN {PANEL_VALUES} USING (uid, attribute)
    WHERE country = 'us' GROUP BY period, attribute, label, source)"""

PROFILE_SCORECARD = f"""
SELECT * FROM {_US_CELLS}
UNION ALL
SELECT period, attribute, 'all', 'all', sum(coverage)::BIGINT, sum(matched)::BIGINT,
       {WEIGHTED_ACCURACY}
FROM {_US_CELLS} GROUP BY period, attribute
"""

MONTH_OVER_MONTH_CHANGE = f"""
WITH filled AS (
    SELECT period, attribute, label, source, coalesce(coverage, 0) AS coverage, accuracy
    FROM (SELECT * FROM (SELECT DISTINCT period FROM {_US_CELLS}), {ALL_LABELS}, {SOURCES})
    LEFT JOIN {_US_CELLS} USING (period, attribute, label, source))
SELECT *, coverage - lag(coverage) OVER months AS coverage_change,
       accuracy - lag(accuracy) OVER months AS accuracy_change
FROM filled WINDOW months AS (PARTITION BY label, source ORDER BY period)
"""

LABEL_TRANSITIONS = f"""
WITH steps AS (
    SELECT period AS later, lag(period) OVER (ORDER BY period) AS earlier
    FROM (SELECT DISTINCT period FROM {_PUBLISHED_LABELS}) QUALIFY earlier IS NOT NULL),
old AS (SELECT * EXCLUDE (period) FROM {_PUBLISHED_LABELS} JOIN steps ON period = earlier),
new AS (SELECT * EXCLUDE (period) FROM {_PUBLISHED_LABELS} JOIN steps ON period = later)
SELECT later AS period, attribute,
       coalesce(old.label, 'none') AS old_label, coalesce(old.source, 'none') AS old_source,
       coalesce(new.label, 'none') AS new_label, coalesce(new.source, 'none') AS new_source,
       count(*) AS users
FROM old FULL JOIN new USING (uid, attribute, later) GROUP BY ALL
"""

PROFILE_CONFUSION_MATRIX = f"""
SELECT period, attribute, label, actual, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY period, attribute, label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY period, attribute, actual) AS share_of_actual
FROM profile_history JOIN {PANEL_VALUES} USING (uid, attribute)
WHERE {VALID_LABEL} GROUP BY period, attribute, label, actual
"""

BINARY_AGE_ACCURACY = f"""
SELECT period, source, split_age, count(*) AS matched,
       count(*) FILTER (label >= split_age::TEXT) AS labelled_older,
       count(*) FILTER (actual >= split_age::TEXT) AS actual_older,
       avg(((label >= split_age::TEXT) = (actual >= split_age::TEXT))::INT) AS accuracy
FROM {_PUBLISHED_LABELS} JOIN {PANEL_AGES} USING (uid), {percent_range(25, 65, 10, "split_age")}
WHERE attribute = 'age' GROUP BY period, source, split_age
"""

PROFILE_COVERAGE_ROLLUP = f"""
WITH cells AS (
    SELECT period, attribute, coalesce(place, 'all') AS country, coalesce(given, 'all') AS label,
           coalesce(origin, 'all') AS source, count(*) AS coverage
    FROM (SELECT period, attribute, if(country != 'all', country, 'unknown') AS place,
                 label AS given, source AS origin
          FROM {_PUBLISHED_LABELS})
    GROUP BY period, attribute, CUBE (place, given, origin))
SELECT cells.*, cells.coverage / whole.coverage AS share
FROM cells JOIN cells whole USING (period, attribute, country)
WHERE whole.label = 'all' AND whole.source = 'all'
"""

GENDER_BALANCE = f"""
SELECT period, country, source, count(*) FILTER (label = 'f') AS female,
       count(*) FILTER (label = 'm') AS male,
       female / (female + male) AS female_share, female / nullif(male, 0) AS female_per_male
FROM (SELECT period, coalesce(country, 'unknown') AS country, unnest([source, 'all']) AS source,
             label
      FROM {_PUBLISHED_LABELS} WHERE attribute = 'gender')
GROUP BY period, country, source
"""

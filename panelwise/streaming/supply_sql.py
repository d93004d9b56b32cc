"""DuckDB reference queries for the final output of the supply streams."""

from panelwise.plans.shared_sql import (
    OBSERVATIONS,
    PANEL_AGES,
    leaders,
    utc_date,
    votes,
)

STREAM_AGE_VOTES = f"""
SELECT uid, label AS leader, score, all_votes AS votes, if(score > 0.66, label, NULL) AS label
FROM {leaders(votes())}
"""

STREAM_DAILY_COVERAGE = f"""
SELECT {utc_date("seen_at")} AS seen_date, label, count(*) AS records, count(DISTINCT uid) AS users,
       count(*) FILTER (epoch_us(arrived) - epoch_us(seen_at) > 86400000000) AS late_records
FROM (SELECT * EXCLUDE (received_at), min(received_at) AS arrived
      FROM {OBSERVATIONS} WHERE seen_at IS NOT NULL GROUP BY ALL)
GROUP BY seen_date, label
"""

STREAM_BUNDLE_ACCURACY = f"""
SELECT last_day({utc_date("seen_at")}) AS period, bundle, label, count(DISTINCT uid) AS matched,
       count(DISTINCT uid) FILTER (actual = label) AS correct, correct / matched AS accuracy
FROM {OBSERVATIONS} JOIN {PANEL_AGES} USING (uid)
WHERE seen_at IS NOT NULL GROUP BY period, bundle, label
"""

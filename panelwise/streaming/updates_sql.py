"""DuckDB reference queries for the final output of the update streams."""

from panelwise.plans.shared_sql import PREDICTIONS
from panelwise.plans.stats_files_sql import BEST_MEASUREMENTS

STREAM_BEST_MEASUREMENTS = BEST_MEASUREMENTS

STREAM_PROFILE_UPDATES = f"""
WITH published AS (
    SELECT * FROM profile_history WHERE period = (SELECT max(period) FROM profile_history)),
applied AS (
    SELECT uid, attribute, predicted.label, 'pred' AS source,
           if(published.uid IS NULL, 'inserted', 'updated') AS action
    FROM {PREDICTIONS} predicted LEFT JOIN published USING (uid, attribute)
    WHERE published.source IS DISTINCT FROM 'cs')
SELECT * FROM applied
UNION ALL
SELECT uid, attribute, label, source, 'kept' FROM published ANTI JOIN applied USING (uid, attribute)
"""

"""DuckDB reference query for the classifier features."""

BUNDLE_TFIDF_FEATURES = """
WITH usage AS (
    SELECT uid, app.bundle AS bundle, sum(app.requests)::BIGINT AS tf
    FROM (SELECT uid, unnest(apps) AS app FROM user_store)
    WHERE app.bundle IS NOT NULL AND app.requests > 0 GROUP BY ALL)
SELECT *, tf * idf AS tfidf
FROM (SELECT *, ln(((SELECT count(DISTINCT uid) FROM usage) + 1) / (df + 1)) AS idf
      FROM (SELECT *, count(*) OVER (PARTITION BY bundle) AS df FROM usage))
"""

"""DuckDB reference queries for the bundle jobs."""

from panelwise.plans.shared_sql import (
    ADULT_LABELS,
    MEASUREMENTS,
    REFRESHED_RATINGS,
    label_mix,
    percent_range,
)

BUNDLE_QUALITY_REPORT = f"""
SELECT bundle, label, accuracy, matched, coverage
FROM {MEASUREMENTS} JOIN bundle_coverage USING (bundle, label)
"""

MATCHED_BY_LABEL = f"""
SELECT label, count(segment) AS segments, coalesce(sum(matched), 0)::BIGINT AS matched
FROM {ADULT_LABELS} LEFT JOIN bundle_stats ON ends_with(segment, '_' || label)
GROUP BY label
"""

BUNDLE_ACCURACY_BOX_STATS = f"""
WITH points AS (SELECT label, round(accuracy, 9) AS x FROM {MEASUREMENTS} WHERE x IS NOT NULL),
boxes AS (
    SELECT label, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3,
           round(q1 - 1.5 * (q3 - q1), 9) AS low, round(q3 + 1.5 * (q3 - q1), 9) AS high
    FROM points GROUP BY label)
SELECT label, n, q1, median, q3,
       least(q1, min(x) FILTER (x >= low)) AS whisker_low,
       greatest(q3, max(x) FILTER (x <= high)) AS whisker_high,
       count(*) FILTER (x NOT BETWEEN low AND high) AS outliers
FROM boxes JOIN points USING (label) GROUP BY label, n, q1, median, q3
"""

BUNDLE_ACCURACY_HISTOGRAM = f"""
WITH points AS (
    SELECT label, round(accuracy, 9) AS x, matched
    FROM ({BUNDLE_QUALITY_REPORT}) WHERE x IS NOT NULL),
ranges AS (
    SELECT label, if(min(x) < max(x), min(x), min(x) - 0.5) AS lo,
           if(min(x) < max(x), max(x), max(x) + 0.5) AS hi
    FROM points GROUP BY label),
bins AS (
    SELECT label, bin, lo + bin * ((hi - lo) / 10) AS bin_low,
           lo + (bin + 1) * ((hi - lo) / 10) AS bin_high
    FROM ranges, {percent_range(0, 9, 1, "bin")})
SELECT label, bin, bin_low, bin_high,
       coalesce(sum(matched) FILTER ((bin = 0 OR x >= bin_low) AND (bin = 9 OR x < bin_high)),
                0)::BIGINT AS weight
FROM bins JOIN points USING (label) GROUP BY label, bin, bin_low, bin_high
"""

COVERAGE_CURVE = f"""
SELECT grid.label, threshold_pct, count(paired.label) AS pairs,
       coalesce(sum(coverage), 0)::BIGINT AS coverage
FROM (SELECT * FROM {ADULT_LABELS}, {percent_range(70, 95, 5)}) grid
LEFT JOIN ({BUNDLE_QUALITY_REPORT}) paired
    ON paired.label = grid.label AND round(accuracy, 9) > threshold_pct / 100
GROUP BY ALL
"""

LABEL_MIX_BY_LEVEL = label_mix(COVERAGE_CURVE)

TOP_TRUSTED_BUNDLES = f"""
WITH best AS (
    SELECT bundle, label, round(accuracy, 9) AS rounded
    FROM {MEASUREMENTS} WHERE accuracy IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bundle, label ORDER BY matched DESC NULLS LAST, accuracy) = 1),
trusted AS (
    SELECT bundle, label, rounded AS accuracy, max(coverage) AS coverage
    FROM best JOIN bundle_coverage USING (bundle, label)
    WHERE rounded > 0.70 AND coverage IS NOT NULL GROUP BY ALL)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY coverage DESC, accuracy DESC, bundle)::INT
           AS place,
       bundle, accuracy, coverage
FROM trusted QUALIFY place <= 20
"""

BUNDLE_RATING_REFRESH = f"SELECT * FROM {REFRESHED_RATINGS}"

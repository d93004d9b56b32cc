"""Explicit schemas for all inputs. Schema inference is never used."""

from panelwise.domain import SHARE_COLUMNS

# The 17 columns of the panel's result files, in file order.
STATS = "app_id STRING, segment STRING, matched BIGINT, " + ", ".join(
    f"{share} DOUBLE" for share in SHARE_COLUMNS
)
COVERAGE = "bundle STRING, label STRING, coverage BIGINT"
COUNTS = (
    "label STRING, source STRING, threshold_pct INT, coverage BIGINT, accuracy DOUBLE"
)

# A run is one panel evaluation; ``report`` identifies a row's source file within the run.
RUN_KEYS = "run_id BIGINT, report STRING"

TABLES = {
    "supply_records": (
        "uid BIGINT, bundle STRING, age INT, gender STRING, "
        "seen_at TIMESTAMP_LTZ, received_at TIMESTAMP_LTZ"
    ),
    "user_store": (
        "uid BIGINT, country STRING, os STRING, age INT, "
        "apps ARRAY<STRUCT<bundle: STRING, requests: INT>>"
    ),
    "panel_users": "uid BIGINT, gender STRING, bracket STRING",
    "model_scores": "uid BIGINT, attribute STRING, label STRING, score DOUBLE",
    "profile_history": (
        "uid BIGINT, period DATE, attribute STRING, label STRING, source STRING, country STRING"
    ),
    "segment_members": "segment STRING, uid BIGINT",
    "audience_stats": f"{RUN_KEYS}, {STATS}",
    "run_counts": f"{RUN_KEYS}, {COUNTS}",
    "bundle_stats": STATS,
    "bundle_coverage": COVERAGE,
    "bundle_ratings": "bundle STRING, label STRING, rating DOUBLE",
}

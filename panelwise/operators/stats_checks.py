"""Data quality checks and profiling for panel files, run before any metrics are computed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    AGE_RANGES,
    AGE_BRACKETS,
    GENDERS,
    LABELS_BY_ATTRIBUTE,
    SHARE_COLUMNS,
    SOURCES,
    VOTE_THRESHOLDS,
)
from panelwise.functions.evaluation import once
from panelwise.functions.labels import is_one_of, lookup_constant
from panelwise.functions.literals import to_sql_literal_list
from panelwise.functions.numeric import exceeds
from panelwise.functions.segment_names import (
    KINDS_BY_REPORT,
    SegmentNameParser,
    stamp_to_date,
)
from panelwise.operators.ranking import get_top_n_per_group
from panelwise.operators.segments import FILE_KEYS, filter_segments, segment_sort_keys
from panelwise.operators.totals import share_of_total, union_all

# Allowed deviation from 1 for a sum of shares, since the input values are rounded.
SUM_TOLERANCE = 0.03

# Segments that must appear exactly once in each report's file.
EXPECTED_SEGMENTS = {
    "vote": [
        f"vote_{level}_{bracket}"
        for level in VOTE_THRESHOLDS
        for bracket in AGE_BRACKETS
    ],
    "monthly": [
        f"{attribute}_{label}_{source}"
        for attribute, labels in LABELS_BY_ATTRIBUTE.items()
        for label in labels
        for source in SOURCES
    ],
}

# Expected segment at each position of a file sorted by name. In a validation file, positions index
# the 17 segments whose names contain an age range; the twelve listed here are the adult cells.
POSITIONAL_LAYOUTS = {
    **{report: dict(enumerate(names)) for report, names in EXPECTED_SEGMENTS.items()},
    "validation": dict(
        zip(
            (1, 2, 5, 6, 9, 10, 11, 12, 13, 14, 15, 16),
            (
                f"age_{age_range}_{source}"
                for age_range in AGE_RANGES
                for source in SOURCES
            ),
            strict=True,
        )
    ),
}
_AGE_RANGE_PATTERN = "[0-9]{2}-[0-9]{2}"


def validate_rows(stats: DataFrame, tolerance: float = SUM_TOLERANCE) -> DataFrame:
    """Validate each row's distribution and add a ``verdict``: the first failed check, or ``ok``."""
    share_cols = ", ".join(SHARE_COLUMNS)
    has_missing_share = " OR ".join(
        f"{share} IS NULL OR isnan({share})" for share in SHARE_COLUMNS
    )
    age_errors = [
        f"IF({gender} > 0, abs({' + '.join(gender + bracket for bracket in AGE_BRACKETS)} - 1), 0)"
        for gender in GENDERS
    ]
    verdict = (
        F.when(F.expr("segment IS NULL OR segment = ''"), "no_segment")
        .when(F.expr("matched IS NULL OR matched < 1"), "no_match")
        .when(F.expr(has_missing_share), "missing_share")
        .when(
            F.expr(f"least({share_cols}) < 0 OR greatest({share_cols}) > 1"),
            "out_of_range",
        )
        .when(exceeds("abs(f + m - 1)", tolerance), "gender_sum")
        .when(exceeds(f"greatest({', '.join(age_errors)})", tolerance), "age_sum")
        .otherwise("ok")
    )
    return stats.withColumn("verdict", once(verdict))


def count_verdicts(validated_stats: DataFrame) -> DataFrame:
    """Return the count and share of rows with each verdict, per file."""
    verdict_counts = validated_stats.groupBy(*FILE_KEYS, "verdict").agg(
        F.expr("count(*) AS row_count")
    )
    return verdict_counts.withColumn("share", share_of_total("row_count", FILE_KEYS))


def find_segment_mismatches(stats: DataFrame) -> DataFrame:
    """Find ``missing``, ``repeated`` and ``unexpected`` segment names in each run's files."""
    expected_structs = ", ".join(
        f"struct({to_sql_literal_list([report, segment])})"
        for report, segments in EXPECTED_SEGMENTS.items()
        for segment in segments
    )
    runs = stats.select("run_id").distinct()
    expected = runs.selectExpr(
        "run_id",
        f"inline(array({expected_structs})) AS (report, segment)",
        "0 AS seen",
        "true AS expected",
    )
    actual = stats.filter(is_one_of("report", EXPECTED_SEGMENTS)).selectExpr(
        *FILE_KEYS, "coalesce(segment, '') AS segment", "1 AS seen", "false AS expected"
    )
    return (
        actual.unionByName(expected)
        .groupBy(*FILE_KEYS, "segment")
        .agg(F.expr("sum(seen) AS row_count"), F.expr("bool_or(expected) AS expected"))
        .filter("NOT expected OR row_count != 1")
        .selectExpr(
            *FILE_KEYS,
            "segment",
            "CASE WHEN NOT expected THEN 'unexpected' WHEN row_count = 0 THEN 'missing' "
            "ELSE 'repeated' END AS problem",
            "row_count",
        )
    )


def parse_segment_keys(stats: DataFrame) -> DataFrame:
    """Return each file's distinct segment names with their ``kind`` and parsed keys."""
    parsers = {
        (report, kind): SegmentNameParser(kind)
        for report, kinds in KINDS_BY_REPORT.items()
        for kind in kinds
    }
    kind_exprs = [
        F.when(F.expr(f"report = '{report}'") & parser.matches(), kind)
        for (report, kind), parser in parsers.items()
    ]
    key_exprs = {}
    for (_, kind), parser in parsers.items():
        is_kind = F.expr(f"kind = '{kind}'")
        for key, value in parser.keys().items():
            key_exprs.setdefault(key, []).append(F.when(is_kind, value))

    segments = (
        stats.select(*FILE_KEYS, "segment").filter("segment IS NOT NULL").distinct()
    )
    return (
        segments.withColumn("kind", F.coalesce(*kind_exprs, F.lit("other")))
        .withColumns({key: F.coalesce(*values) for key, values in key_exprs.items()})
        .withColumn("period", stamp_to_date())
        .select(
            *segments.columns,
            "kind",
            "label",
            "source",
            "threshold_pct",
            "period",
            "country",
        )
    )


def rename_by_position(stats: DataFrame, report: str) -> DataFrame:
    """Rename the segments in each run's ``report`` file by their ``position`` when sorted by name.

    The original name is used only for sorting and is preserved as ``delivered``, so one missing row
    shifts all subsequent names. Rows at positions not in the file's layout are dropped.
    """
    layout = POSITIONAL_LAYOUTS[report]
    if report == "validation":
        stats = filter_segments(stats, _AGE_RANGE_PATTERN)
    tiebreak_cols = [
        name for name in stats.columns if name not in (*FILE_KEYS, "segment")
    ]
    ranked = get_top_n_per_group(
        stats, FILE_KEYS, [F.asc_nulls_last("segment"), *tiebreak_cols], max(layout) + 1
    )
    return (
        ranked.selectExpr(
            *stats.columns, "place - 1 AS position", "segment AS delivered"
        )
        .filter(is_one_of("position", layout))
        .withColumn("segment", lookup_constant(layout, "position"))
    )


def label_by_position(stats: DataFrame, report: str) -> DataFrame:
    """Derive each row's label and source from its position in a monthly or validation file."""
    renamed = rename_by_position(stats.select(*FILE_KEYS, "segment"), report)
    return renamed.withColumns(SegmentNameParser(report).keys()).selectExpr(
        *FILE_KEYS, "position", "delivered AS segment", "label", "source"
    )


def select_top_segments(stats: DataFrame, n: int = 5) -> DataFrame:
    """Return each file's first ``n`` segments by name and top ``n`` by matched user count."""
    segment_sizes = stats.select(*FILE_KEYS, "segment", "matched")
    return union_all(
        get_top_n_per_group(
            segment_sizes, FILE_KEYS, segment_sort_keys(ordering), n
        ).selectExpr(
            *FILE_KEYS, f"'{ordering}' AS ordering", "place", "segment", "matched"
        )
        for ordering in ("name", "matched")
    )

"""Operators on the panel's stats: one row per measured segment, with its 14 shares."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_SHARE_COLUMNS, AGE_BRACKETS, GENDERS, SHARE_COLUMNS
from panelwise.functions.labels import lookup_expr
from panelwise.functions.numeric import finite_or_null
from panelwise.functions.segment_names import SegmentNameParser

# The columns that name one of the panel's files.
FILE_KEYS = ("run_id", "report")


def select_stats_columns(stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Keep ``keys`` and the panel's 17 columns, in file order, with non-finite shares as null."""
    shares = [finite_or_null(share).alias(share) for share in SHARE_COLUMNS]
    return stats.select(*keys, "app_id", "segment", "matched", *shares)


def filter_segments(stats: DataFrame, pattern: str) -> DataFrame:
    """Keep the rows whose name contains a match of the regular expression."""
    return stats.filter(F.col("segment").rlike(pattern))


def deduplicate_by_max_matched(
    stats: DataFrame, by: Sequence[str], count_as: str | None = None
) -> DataFrame:
    """Keep, per ``by``, the measurement with the most ``matched`` users. Works on streams too.

    Ties are settled by the other columns in their order, ascending, and nulls always come last,
    so row order never matters. ``count_as`` names a column for the number of measurements seen.
    """
    others = [name for name in stats.columns if name not in (*by, "matched")]
    # The complement reverses the order of integers and, unlike negation, cannot overflow.
    precedence = ["matched IS NULL", "~matched", "matched"]
    precedence += [f"{name} IS NULL, {name}" for name in others]
    kept = stats.groupBy(*by).agg(
        F.expr(f"min(struct({', '.join(precedence)})) AS _kept"),
        F.expr("count(*) AS _seen"),
    )
    columns = [name if name in by else f"_kept.{name}" for name in stats.columns]
    return kept.selectExpr(*columns, *([f"_seen AS {count_as}"] if count_as else []))


def best_measurements(stats: DataFrame) -> DataFrame:
    """The largest measurement of each file's named segments, and how many there were."""
    keys = [*FILE_KEYS, "segment"]
    named = select_stats_columns(stats.filter("segment IS NOT NULL"), FILE_KEYS)
    best = deduplicate_by_max_matched(named, keys, count_as="measurements")
    return best.selectExpr(*keys, "measurements", "app_id", "matched", *SHARE_COLUMNS)


def extract_segment_keys(stats: DataFrame, kind: str, **narrowed: str) -> DataFrame:
    """The best measurement of each run's segments of one ``kind``, with the keys in their names.

    Only adult brackets count. ``narrowed`` restricts other fields, as in ``country="us"``.
    """
    name = SegmentNameParser(kind, bracket="|".join(AGE_BRACKETS), **narrowed)
    candidates = select_stats_columns(filter_segments(stats, name.pattern), ["run_id"])
    return deduplicate_by_max_matched(candidates, ["run_id", "segment"]).withColumns(
        name.keys()
    )


def with_age_marginals(stats: DataFrame) -> DataFrame:
    """Add ``p18`` to ``p65``, each bracket's share of the whole segment; null unless finite.

    The panel gives age shares within each gender, so these are weighted by the gender shares.
    They are not renormalised.
    """
    return stats.withColumns(
        {
            name: finite_or_null(f"f * f{bracket} + m * m{bracket}")
            for bracket, name in AGE_SHARE_COLUMNS.items()
        }
    )


def with_label_accuracy(stats: DataFrame, attribute: str = "age") -> DataFrame:
    """Add ``accuracy``: the share of the segment that really has its ``label``.

    For age, ``stats`` must have the columns of :func:`age_marginals`.
    """
    shares = {
        "age": AGE_SHARE_COLUMNS,
        "gender": {gender: gender for gender in GENDERS},
    }
    return stats.withColumn("accuracy", lookup_expr(shares[attribute]))


def unpivot_age_shares(marginals: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Turn ``p18`` to ``p65`` into six rows of ``bracket`` and ``share``, nulls included."""
    pairs = ", ".join(
        f"'{bracket}', {name}" for bracket, name in AGE_SHARE_COLUMNS.items()
    )
    return marginals.selectExpr(
        *ids, f"stack({len(AGE_SHARE_COLUMNS)}, {pairs}) AS (bracket, share)"
    )


def segment_sort_keys(ordering: str) -> list[Column]:
    """Sort keys for the ordering ``name`` or ``matched``; the other one settles ties."""
    by_name = F.asc_nulls_last("segment")
    by_size = F.desc_nulls_last("matched")
    return {"name": [by_name, by_size], "matched": [by_size, by_name]}[ordering]


def sort_segments(stats: DataFrame, ordering: str = "name") -> DataFrame:
    """Sort each file's segments by name, or by matched users with the largest first."""
    return stats.orderBy(*FILE_KEYS, *segment_sort_keys(ordering))

"""Accuracy and true-positive rate of age labels once both sources are blended.

A validation run has twelve cells, one per bracket and source, so all window partitions are small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    AGE_RANGES,
    AGE_SHARE_COLUMNS,
    AGE_BRACKETS,
    SOURCES,
    TOTAL_LABEL,
)
from panelwise.functions.labels import is_one_of, lookup_expr
from panelwise.functions.numeric import ratio
from panelwise.operators.quality import parse_age_segments, join_counts
from panelwise.operators.segments import unpivot_age_shares
from panelwise.operators.totals import expand_grid, share_of_total, sum_over_grid

CELLS_PER_RUN = len(AGE_BRACKETS) * len(SOURCES)

# Weight column that a cell's bracket share is multiplied by to get its mass. ``true_class`` uses
# the same source's cell for that bracket; ``segment`` uses the cell's own weight, as is standard.
WEIGHTINGS = {"true_class": "bracket_weight", "segment": "weight"}

_CELL_KEYS = ["run_id", "label", "source"]


def source_mix(counts: DataFrame) -> DataFrame:
    """Compute each cell's share of run and label coverage, and each label's share of the run."""
    cells = sum_over_grid(
        counts.filter(is_one_of("label", AGE_BRACKETS) & is_one_of("source", SOURCES)),
        {"label": AGE_BRACKETS, "source": SOURCES},
        {"coverage": "coverage"},
        per=["run_id"],
    )
    label_total = "sum(coverage) OVER (PARTITION BY run_id, label)"
    return cells.withColumns(
        {
            "share_of_total": share_of_total("coverage", ["run_id"]),
            "share_of_label": share_of_total("coverage", ["run_id", "label"]),
            "label_share": ratio(
                label_total, "sum(coverage) OVER (PARTITION BY run_id)"
            ),
        }
    )


def build_weighted_cells(stats: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the cells of complete runs, with age shares, ``accuracy`` and coverage ``weight``.

    A run is complete if all twelve cells have non-null shares and coverage.
    """
    segments = parse_age_segments(stats, "validation")
    adult_segments = segments.filter(
        is_one_of("concat(label, '-', last_age)", AGE_RANGES)
    )
    cells = join_counts(adult_segments, counts, _CELL_KEYS)
    return (
        cells.selectExpr(
            *_CELL_KEYS, *AGE_SHARE_COLUMNS.values(), "accuracy", "coverage"
        )
        .dropna()
        .withColumn("weight", share_of_total("coverage", ["run_id"]))
        .withColumn("cells", F.expr("count(*) OVER (PARTITION BY run_id)"))
        .filter(f"cells = {CELLS_PER_RUN}")
        .drop("cells", "coverage")
    )


def weighted_confusion(
    cells: DataFrame, weightings: Sequence[str] = tuple(WEIGHTINGS)
) -> DataFrame:
    """Compute the ``mass`` each cell contributes to each observed ``bracket``, per weighting."""
    return (
        _build_confusion_matrix(cells, weightings)
        .select("run_id", "weighting", "label", "source", "bracket", "mass")
        .withColumn(
            "bracket_share", share_of_total("mass", ["run_id", "weighting", "bracket"])
        )
    )


def tpr_by_bracket(confusion: DataFrame) -> DataFrame:
    """Compute each bracket's total ``mass`` and true-positive rate (``tpr``)."""
    return confusion.groupBy("run_id", "weighting", "bracket").agg(
        F.expr("sum(mass) AS mass"), true_positive_rate().alias("tpr")
    )


def true_positive_rate() -> Column:
    """Return an aggregate expression for the correctly labelled share of a bracket's mass."""
    return ratio(_diagonal_sum_sql("mass"), "sum(mass)")


def blended_accuracy() -> Column:
    """Return an aggregate expression for a bracket's coverage-weighted accuracy across sources."""
    return ratio(_diagonal_sum_sql("weight * share"), _diagonal_sum_sql("weight"))


def average_tpr() -> Column:
    """Return an aggregate expression for the mass-weighted mean TPR across all brackets.

    This is the mass on the diagonal of the confusion matrix. It is the same under either
    weighting, and equals the overall accuracy.
    """
    return F.expr(_diagonal_sum_sql("mass"))


def build_source_validation(
    cells: DataFrame, weighting: str = "true_class"
) -> DataFrame:
    """Compute per-source accuracy, blended accuracy and TPR by run and label, with run totals."""
    is_total = F.grouping_id() > 0
    source_accuracies = (
        F.when(
            ~is_total,
            F.expr(_diagonal_sum_sql(f"IF(source = '{source}', share, NULL)")),
        )
        for source in SOURCES
    )
    metrics = (
        F.when(is_total, average_tpr()).otherwise(metric)
        for metric in (blended_accuracy(), true_positive_rate())
    )
    keys = ["run_id", "bracket"]
    grouped = _build_confusion_matrix(cells, [weighting]).groupingSets(
        [keys, keys[:1]], *keys
    )
    columns = [
        "run_id",
        "label",
        *(f"acc_{source}" for source in SOURCES),
        "accuracy",
        "tpr",
    ]
    return (
        grouped.agg(*source_accuracies, *metrics)
        .toDF(*columns)
        .fillna(TOTAL_LABEL, "label")
    )


def find_incomplete_runs(
    stats: DataFrame, counts: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return the runs that have stats or counts but are missing from ``cells``."""
    run_ids = stats.select("run_id").union(counts.select("run_id")).distinct()
    return run_ids.join(cells, "run_id", "left_anti")


def _build_confusion_matrix(cells: DataFrame, weightings: Sequence[str]) -> DataFrame:
    """Return ``weight``, ``share`` and ``mass`` per weighting, cell and observed bracket."""
    if unknown := set(weightings) - WEIGHTINGS.keys():
        raise ValueError(
            f"Unknown weightings {sorted(unknown)}; choose from {list(WEIGHTINGS)}"
        )
    source_bracket_window = "PARTITION BY run_id, source, bracket"
    matrix = unpivot_age_shares(cells, [*_CELL_KEYS, "weight"]).withColumn(
        "bracket_weight",
        F.expr(
            f"max(IF(label = bracket, weight, NULL)) OVER ({source_bracket_window})"
        ),
    )
    mass = F.col("share") * lookup_expr(WEIGHTINGS, "weighting")
    return expand_grid(matrix, {"weighting": weightings}).withColumn("mass", mass)


def _diagonal_sum_sql(value_sql: str) -> str:
    return f"sum({value_sql}) FILTER (WHERE label = bracket)"

"""Coverage and accuracy of published profiles, and their month-over-month changes.

Users are first aggregated into a few cells per month. Windows and subtotals run on those cells.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.domain import (
    ALL_LABELS,
    AGE_BRACKETS,
    LABELS_BY_ATTRIBUTE,
    NO_LABEL,
    SOURCES,
    TOTAL_LABEL,
)
from panelwise.functions.labels import (
    label_to_attribute,
    has_valid_label,
    is_one_of,
    lookup_expr,
)
from panelwise.functions.numeric import ratio
from panelwise.operators.measure import (
    PANEL_COUNT_EXPRS,
    count_against_panel,
    get_panel_ages,
    get_panel_ground_truth,
    with_accuracy,
    with_ground_truth,
)
from panelwise.operators.profiles import list_periods, align_sources
from panelwise.operators.totals import (
    compare_runs,
    expand_grid,
    share_of_total,
    sum_over_grid,
    append_weighted_totals,
)
from panelwise.sources.inline import inline_table
from panelwise.sources.scratch import checkpoint

UNKNOWN_COUNTRY = "unknown"
OVERLAP_CATEGORIES = ("cs_only", "pred_only", "agree", "disagree")

_MONTH_KEYS = ["period", "attribute"]
_CELL_KEYS = [*_MONTH_KEYS, "label", "source"]


def get_published_labels(history: DataFrame, country: str | None = None) -> DataFrame:
    """Return profile rows with a valid label and a known source, optionally for one ``country``."""
    valid = history.filter(has_valid_label() & is_one_of("source", SOURCES))
    return valid if country is None else valid.filter(F.col("country") == country)


def build_scorecard(labels: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute monthly coverage and accuracy by label and source, with totals per attribute."""
    cells = with_accuracy(
        count_against_panel(with_ground_truth(labels, panel), _CELL_KEYS)
    )
    return append_weighted_totals(
        cells, _MONTH_KEYS, ["label", "source"], ["coverage", "matched"]
    )


def compute_monthly_changes(labels: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute coverage, accuracy and their month-over-month changes per label and source."""
    cells = checkpoint(
        count_against_panel(with_ground_truth(labels, panel), _CELL_KEYS)
    )
    grid = {"label": ALL_LABELS, "source": SOURCES}
    counts = sum_over_grid(
        cells, grid, {name: name for name in PANEL_COUNT_EXPRS}, per=["period"]
    )
    metrics = with_accuracy(counts).withColumn("attribute", label_to_attribute())
    return compare_runs(
        metrics.select(*_CELL_KEYS, "coverage", "accuracy"), "period", list(grid)
    )


def compute_confusion_matrix(history: DataFrame, panel: DataFrame) -> DataFrame:
    """Count users per month, label and actual value, with row- and column-normalized shares."""
    matched = with_ground_truth(history.filter(has_valid_label()), panel).filter(
        "actual IS NOT NULL"
    )
    cells = matched.groupBy(*_MONTH_KEYS, "label", "actual").agg(
        F.expr("count(*) AS users")
    )
    return cells.withColumns(
        {
            "share_of_label": share_of_total("users", [*_MONTH_KEYS, "label"]),
            "share_of_actual": share_of_total("users", [*_MONTH_KEYS, "actual"]),
        }
    )


def binary_age_accuracy(labels: DataFrame, panel: DataFrame) -> DataFrame:
    """Compute binary (younger/older) accuracy at each bracket boundary, per month and source."""
    matched = labels.filter("attribute = 'age'").join(get_panel_ages(panel), "uid")
    cells = matched.groupBy("period", "source", "label", "actual").agg(
        F.expr("count(*) AS users")
    )
    binarized = expand_grid(
        cells, {"split_age": [int(bracket) for bracket in AGE_BRACKETS[1:]]}
    ).selectExpr(
        "*",
        "int(label) >= split_age AS called_older",
        "int(actual) >= split_age AS is_older",
    )
    return binarized.groupBy("period", "source", "split_age").agg(
        F.expr("sum(users) AS matched"),
        F.expr("sum(IF(called_older, users, 0)) AS labelled_older"),
        F.expr("sum(IF(is_older, users, 0)) AS actual_older"),
        F.expr("sum(IF(called_older = is_older, users, 0)) / sum(users) AS accuracy"),
    )


def roll_up_coverage(labels: DataFrame) -> DataFrame:
    """Cube monthly coverage by country, label and source, adding its share of the country total."""
    dimensions = ["country", "label", "source"]
    # Treat a country equal to TOTAL_LABEL as unknown so it cannot collide with subtotal rows.
    country = F.expr(f"coalesce(nullif(country, '{TOTAL_LABEL}'), '{UNKNOWN_COUNTRY}')")
    cells = (
        labels.withColumn("country", country).groupBy(*_MONTH_KEYS, *dimensions).count()
    )
    grouping_sets = [
        [*_MONTH_KEYS, *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    country_total = (
        f"sum(IF(label = '{TOTAL_LABEL}' AND source = '{TOTAL_LABEL}', coverage, 0)) "
        "OVER (PARTITION BY period, attribute, country)"
    )
    return (
        cells.groupingSets(grouping_sets, *_MONTH_KEYS, *dimensions)
        .agg(F.expr("sum(count) AS coverage"))
        .fillna(TOTAL_LABEL, dimensions)
        .withColumn("share", ratio("coverage", country_total))
    )


def gender_balance(labels: DataFrame) -> DataFrame:
    """Compute gender counts and ratios by month, country and source, with totals across sources."""
    genders = labels.filter("attribute = 'gender'").fillna({"country": UNKNOWN_COUNTRY})
    keys = ["period", "country", "source"]
    return (
        genders.groupBy(*keys, "label")
        .count()
        .groupingSets([keys, ["period", "country"]], *keys)
        .agg(
            F.expr("sum(IF(label = 'f', count, 0)) AS female"),
            F.expr("sum(IF(label = 'm', count, 0)) AS male"),
        )
        .fillna({"source": TOTAL_LABEL})
        .withColumn("female_share", ratio("female", "female + male"))
        .withColumn("female_per_male", ratio("female", "male"))
    )


def label_transitions(labels: DataFrame) -> DataFrame:
    """Count users per month by their previous and current label and source.

    Each row yields a transition into its month, plus an exit if the user is missing from the next
    one. A user has one row per month and attribute, so window partitions are small.
    """
    periods = list_periods(labels)
    calendar = inline_table(
        labels.sparkSession,
        zip(periods, [None, *periods], [*periods[1:], None]),
        "period DATE, earlier DATE, later DATE",
    )
    user_window = "OVER (PARTITION BY uid, attribute ORDER BY period)"
    in_previous_period = f"lag(period) {user_window} = earlier"
    transitions = labels.join(F.broadcast(calendar), "period").selectExpr(
        *_CELL_KEYS,
        "earlier IS NOT NULL AS compared",
        f"IF({in_previous_period}, lag(label) {user_window}, '{NO_LABEL}') AS old_label",
        f"IF({in_previous_period}, lag(source) {user_window}, '{NO_LABEL}') AS old_source",
        f"IF(lead(period) {user_window} = later, NULL, later) AS left_in",
    )
    counts = transitions.groupBy(transitions.columns).count()
    transition_cols = ["old_label", "old_source", "new_label", "new_source"]
    entry_sql = "IF(compared, period, NULL), old_label, old_source, label, source"
    exit_sql = f"left_in, label, source, '{NO_LABEL}', '{NO_LABEL}'"
    return (
        counts.selectExpr(
            "attribute",
            "count",
            f"stack(2, {entry_sql}, {exit_sql}) AS (period, {', '.join(transition_cols)})",
        )
        .filter("period IS NOT NULL")
        .groupBy(*_MONTH_KEYS, *transition_cols)
        .agg(F.expr("sum(count) AS users"))
    )


def source_overlap(
    supplied: DataFrame, predicted: DataFrame, panel: DataFrame
) -> DataFrame:
    """Count users labelled by one or both sources, with each source's accuracy per category."""
    aligned = align_sources(
        {"cs": supplied, "pred": predicted}, get_panel_ground_truth(panel)
    )
    actual = lookup_expr(
        {attribute: f"actual_{attribute}" for attribute in LABELS_BY_ATTRIBUTE},
        "attribute",
    )
    overlap = F.expr(
        "CASE WHEN pred IS NULL THEN 'cs_only' WHEN cs IS NULL THEN 'pred_only' "
        "WHEN cs = pred THEN 'agree' ELSE 'disagree' END"
    )
    measures = {
        "users": "1",
        "matched": PANEL_COUNT_EXPRS["matched"],
        "right_cs": "int(cs = actual)",
        "right_pred": "int(pred = actual)",
    }
    counts = sum_over_grid(
        aligned.withColumns({"actual": actual, "overlap": overlap}),
        {"attribute": list(LABELS_BY_ATTRIBUTE), "overlap": OVERLAP_CATEGORIES},
        measures,
    )
    return counts.selectExpr(
        "attribute",
        "overlap",
        "users",
        "matched",
        "IF(overlap = 'pred_only', NULL, try_divide(right_cs, matched)) AS acc_cs",
        "IF(overlap = 'cs_only', NULL, try_divide(right_pred, matched)) AS acc_pred",
    )

"""Safe arithmetic on invalid numeric values, and comparisons at nine decimal places.

In floating point, ``0.8 + 0.2 * (0.1 + 0.05)`` is greater than ``0.83``. Thresholds are therefore
applied to values rounded to nine decimal places, and ratings are summed in fixed point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.evaluation import once

# The two integer-valued parts of a nine-decimal fixed-point number; see :func:`split_fixed_point`.
FIXED_POINT_PARTS = ("coarse", "fine")
_FINE_PER_COARSE = 1_000_000


def finite_or_null(value: str) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.expr(f"IF(abs({value}) < double('inf'), {value}, NULL)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return F.expr(f"try_divide({numerator}, {denominator})")


def round_to_nine_decimals(value: str) -> Column:
    """Round ``value`` half up to nine decimal places."""
    return F.expr(f"round({value}, 9)")


def exceeds(value: str, threshold: str | float) -> Column:
    """Check whether ``value`` is strictly above ``threshold`` at nine decimal places."""
    return F.expr(f"{_to_billionths(value)} > {_to_billionths(threshold)}")


def highest_percent_exceeded(value: str) -> Column:
    """Return the largest integer percentage strictly below ``value``: 74 for 0.75, 75 for 0.751."""
    return F.expr(f"ceil({_to_billionths(value)} / 1e7) - 1")


def split_fixed_point(column: str) -> dict[str, Column]:
    """Round a column to nine decimals and split it into ``<column>_coarse`` and ``<column>_fine``.

    The parts hold whole thousandths and the remaining billionths. Their sums are exact, regardless
    of row order, up to about nine trillion. A single bigint of billionths would overflow a thousand
    times sooner, and a wide decimal aggregates at half the speed. The coarse part is a double, so
    an extremely large value loses precision instead of failing the job.
    """
    billionths = f"round({column} * 1e9)"
    fine = f"nvl(try_cast(pmod({billionths}, {_FINE_PER_COARSE}) AS BIGINT), 0)"
    return {
        f"{column}_coarse": F.expr(
            f"rint(({billionths} - {fine}) / {_FINE_PER_COARSE})"
        ),
        f"{column}_fine": F.expr(fine),
    }


def with_highest_total(df: DataFrame, totals: Sequence[tuple[str, str]]) -> DataFrame:
    """Add the index (``place``) and value (``score``) of the largest :func:`split_fixed_point` sum.

    Null sums are ignored, and ties go to the lowest index. Coarse parts are compared first, then
    fine parts with the index encoded in the least significant digit, so all comparisons are exact.
    """
    count = len(totals)
    coarse_sums = [
        f"{coarse} + {fine} DIV {_FINE_PER_COARSE}" for coarse, fine in totals
    ]
    rank_exprs = [
        f"IF({coarse_sums[index]} = _top, {fine} % {_FINE_PER_COARSE} * {count} - {index}, NULL)"
        for index, (_, fine) in enumerate(totals)
    ]
    index = F.expr(f"int(pmod(-_rank, {count}))")
    score = F.expr(
        f"(_top * {_FINE_PER_COARSE} + (_rank + {count - 1}) DIV {count}) / 1e9"
    )
    return (
        df.withColumn("_top", once(F.greatest(*map(F.expr, coarse_sums))))
        .withColumn("_rank", once(F.greatest(*map(F.expr, rank_exprs))))
        .withColumns({"place": index, "score": score})
        .drop("_top", "_rank")
    )


def _to_billionths(value: str | float) -> str:
    return f"floor(double({value}) * 1e9 + 0.5D)"

"""Parse the keys encoded in segment names."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS
from panelwise.functions.labels import is_one_of
from panelwise.functions.literals import to_sql_literal

# Regex template for each segment kind. Unanchored templates allow extra characters in the name.
NAME_TEMPLATES = {
    "label_sample": r"^age_{bracket}_samp",
    "population": r"^age_demo_{stamp}_{country}\z",
    "age_sweep": r"^age_{bracket}_{stamp}_{threshold}",
    "gender_sweep": r"gender_{stamp}_{gender}_{country}_{threshold}",
    "vote_sweep": r"^vote_{threshold}_{bracket}\z",
    "monthly": r"^(?:age_{bracket}|gender_{gender})_{source}\z",
    "validation": r"^age_{bracket}-{last_age}_{source}\z",
}

# Regex for each template field. A stamp is a date in yymmdd format.
FIELD_PATTERNS = {
    "bracket": "[0-9]{2}",
    "last_age": "[0-9]{2}",
    "gender": "[fm]",
    "source": "cs|pred",
    "threshold": "[0-9]{2}",
    "stamp": "[0-9]{6}",
    "country": "[a-z]{2}",
}

# Segment kinds in each of a run's report files, in matching order.
KINDS_BY_REPORT = {
    "benchmark": ("label_sample", "population", "age_sweep", "gender_sweep"),
    "vote": ("vote_sweep",),
    "monthly": ("monthly",),
    "validation": ("validation",),
}

# Bundle segment names consist of a six-character prefix, the bundle ID, "_" and the bracket.
_BUNDLE_PREFIX_LENGTH = 6
_BUNDLE_SUFFIX_LENGTH = 3


class SegmentNameParser:
    """Build expressions that match one kind of name in ``segment`` and extract its keys.

    ``pattern_overrides`` replaces the regex of individual fields, e.g. ``country="us"``.
    """

    def __init__(self, kind: str, **pattern_overrides: str):
        template = NAME_TEMPLATES[kind]
        self._fields = [
            field for _, field, _, _ in Formatter().parse(template) if field
        ]
        patterns = {**FIELD_PATTERNS, **pattern_overrides}
        self.pattern = template.format_map(
            {name: f"({patterns[name]})" for name in self._fields}
        )

    def matches(self) -> Column:
        """Check whether the segment name matches this parser's pattern."""
        return F.expr(f"segment RLIKE {to_sql_literal(self.pattern)}")

    def keys(self) -> dict[str, Column]:
        """Extract the keys from a matching name. A bracket or gender is returned as ``label``."""
        exprs = {
            field: f"regexp_extract(segment, {to_sql_literal(self.pattern)}, {group})"
            for group, field in enumerate(self._fields, start=1)
        }
        if label_exprs := [
            exprs.pop(field) for field in ("bracket", "gender") if field in exprs
        ]:
            exprs["label"] = f"concat({', '.join(label_exprs)})"
        if "threshold" in exprs:
            exprs["threshold_pct"] = f"try_cast({exprs.pop('threshold')} AS INT)"
        return {key: F.expr(value) for key, value in exprs.items()}


def stamp_to_date(stamp: str = "stamp") -> Column:
    """Parse a yymmdd stamp as a date in 2000-2099, or return null if the date is invalid."""
    return F.expr(
        f"try_cast(regexp_replace({stamp}, '(..)(..)(..)', '20$1-$2-$3') AS DATE)"
    )


def extract_bundle_id(segment: str = "segment") -> Column:
    """Extract the bundle ID from a bundle segment name; empty if the name is too short."""
    affix_len = _BUNDLE_PREFIX_LENGTH + _BUNDLE_SUFFIX_LENGTH
    return F.expr(
        f"substring({segment}, {_BUNDLE_PREFIX_LENGTH + 1}, length({segment}) - {affix_len})"
    )


def extract_bundle_label(segment: str = "segment") -> Column:
    """Extract the adult bracket suffix from a bundle segment name; null for any other suffix."""
    suffix = f"substring({segment}, -{_BUNDLE_SUFFIX_LENGTH})"
    is_adult = is_one_of(suffix, [f"_{bracket}" for bracket in AGE_BRACKETS])
    return F.when(is_adult, F.expr(f"substring({suffix}, 2)"))

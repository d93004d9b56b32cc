"""Column expressions for age brackets, genders and label selection."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, LABELS_BY_ATTRIBUTE
from panelwise.functions.literals import Constant, to_sql_literal, to_sql_literal_list
from panelwise.functions.numeric import exceeds


def age_to_bracket(age: str = "age") -> Column:
    """Map an age to its adult bracket, or to null for minors and null ages."""
    cases = " ".join(
        f"WHEN {age} >= {lower} THEN '{lower}'" for lower in reversed(AGE_BRACKETS)
    )
    return F.expr(f"CASE {cases} END")


def get_adjacent_brackets(bracket: str) -> list[str]:
    """Return the brackets adjacent to ``bracket``: one for the youngest and oldest, else two."""
    position = AGE_BRACKETS.index(bracket)
    return [
        other for index, other in enumerate(AGE_BRACKETS) if abs(index - position) == 1
    ]


def is_one_of(value: str, allowed: Iterable[Constant]) -> Column:
    """Check whether ``value`` is one of the ``allowed`` constants."""
    return F.expr(f"{value} IN ({to_sql_literal_list(allowed)})")


def null_unless_in(value: str, allowed: Iterable[Constant]) -> Column:
    """Return ``value`` if it is one of the ``allowed`` constants, otherwise null."""
    return F.expr(f"IF({value} IN ({to_sql_literal_list(allowed)}), {value}, NULL)")


def has_valid_label() -> Column:
    """Check whether a row's ``label`` is valid for its ``attribute``."""
    return F.expr(
        " OR ".join(
            f"(attribute = '{attribute}' AND label IN ({to_sql_literal_list(labels)}))"
            for attribute, labels in LABELS_BY_ATTRIBUTE.items()
        )
    )


def lookup_expr(mapping: Mapping[Constant, str], key: str = "label") -> Column:
    """Evaluate the SQL expression mapped to a row's ``key``, or return null if there is none."""
    cases = " ".join(
        f"WHEN {to_sql_literal(name)} THEN {expr}" for name, expr in mapping.items()
    )
    return F.expr(f"CASE {key} {cases} END")


def lookup_constant(mapping: Mapping[Constant, Constant], key: str = "label") -> Column:
    """Return the constant mapped to a row's ``key``, or null if there is none."""
    return lookup_expr(
        {name: to_sql_literal(value) for name, value in mapping.items()}, key
    )


def score_exceeds_threshold(thresholds: float | Mapping[str, float]) -> Column:
    """Check whether a row's ``score`` is strictly above a global or per-label threshold."""
    if not isinstance(thresholds, Mapping):
        return exceeds("score", thresholds)
    cases = " ".join(
        f"WHEN '{label}' THEN {to_sql_literal(threshold)}"
        for label, threshold in thresholds.items()
    )
    return exceeds("score", f"CASE label {cases} END")


def label_to_attribute(label: str = "label") -> Column:
    """Map a valid label to its attribute (age or gender)."""
    attr_by_label = {
        name: attr for attr, names in LABELS_BY_ATTRIBUTE.items() for name in names
    }
    return lookup_constant(attr_by_label, label)


def leader(scores: Mapping[str, str]) -> Column:
    """Return the argmax of ``scores`` as a struct with its ``label`` and ``score``.

    Ties go to the label listed first. Null scores are ignored; if all are null, so is the struct.
    """
    candidates = ", ".join(
        f"IF({score} IS NULL, NULL, "
        f"struct({score} AS score, {-index} AS precedence, {to_sql_literal(label)} AS label))"
        for index, (label, score) in enumerate(scores.items())
    )
    return F.expr(f"greatest({candidates})")

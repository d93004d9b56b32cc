"""Shared DuckDB SQL fragments for the reference queries in the ``*_sql`` modules.

The queries favour clarity over scalability: they sort whole groups and compare all pairs. They
share no code or constants with the Spark jobs, so the two implementations can be cross-checked.
"""

BRACKETS = ("18", "25", "35", "45", "55", "65")
SHARES = ("f", "m", *(gender + bracket for gender in "fm" for bracket in BRACKETS))

ADULT_BRACKETS = "('18', '25', '35', '45', '55', '65')"
ADULT_LABELS = "(SELECT unnest(['18', '25', '35', '45', '55', '65']) AS label)"
ALL_LABELS = f"""(
    SELECT 'age' AS attribute, label FROM {ADULT_LABELS}
    UNION ALL SELECT 'gender', unnest(['f', 'm']))"""
SOURCES = "(SELECT unnest(['cs', 'pred']) AS source)"
POPULATION_SHARES = """(
    VALUES ('18', 0.28712), ('25', 0.326785), ('35', 0.174475),
           ('45', 0.108395), ('55', 0.06184), ('65', 0.04088)) population(label, part)"""
VALID_LABEL = f"""(
    attribute = 'age' AND label IN {ADULT_BRACKETS} OR attribute = 'gender' AND label IN ('f', 'm'))"""

AGE_BRACKET = """
    CASE WHEN age BETWEEN 18 AND 24 THEN '18' WHEN age BETWEEN 25 AND 34 THEN '25'
         WHEN age BETWEEN 35 AND 44 THEN '35' WHEN age BETWEEN 45 AND 54 THEN '45'
         WHEN age BETWEEN 55 AND 64 THEN '55' WHEN age >= 65 THEN '65' END"""

WEIGHTED_ACCURACY = (
    "sum(accuracy * coverage) / nullif(sum(coverage) FILTER (accuracy IS NOT NULL), 0)"
)


def finite_or_null(expr: str) -> str:
    """Wrap ``expr`` so that NaN and infinite values become null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def per_bracket(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each age bracket, replacing ``#``, and join the results."""
    return separator.join(template.replace("#", bracket) for bracket in BRACKETS)


def own(template: str, label_col: str = "label") -> str:
    """Build a CASE expression that evaluates ``template`` for the bracket in ``label_col``."""
    cases = per_bracket(f"WHEN '#' THEN {template}", " ")
    return f"CASE {label_col} {cases} END"


def bracket_index(label_expr: str) -> str:
    """Build an expression for the 1-based index of an age bracket, youngest first."""
    return f"list_position(['18', '25', '35', '45', '55', '65'], {label_expr})"


def rating(weight: str) -> str:
    """Build the rating expression: the label's share plus ``weight`` times the adjacent shares."""
    return f"""CASE label WHEN '18' THEN p18 + {weight} * p25
        WHEN '25' THEN p25 + {weight} * (p18 + p35) WHEN '35' THEN p35 + {weight} * (p25 + p45)
        WHEN '45' THEN p45 + {weight} * (p35 + p55) WHEN '55' THEN p55 + {weight} * (p45 + p65)
        WHEN '65' THEN p65 + {weight} * p55 END"""


def percent_range(start: int, end: int, step: int, alias: str = "threshold_pct") -> str:
    """Build a subquery of evenly spaced integers from ``start`` to ``end`` inclusive."""
    return f"(SELECT unnest(generate_series({start}, {end}, {step}))::INT AS {alias})"


def utc_date(timestamp_col: str) -> str:
    """Build an expression for a timestamp's UTC date, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_col}))::DATE"


def label_mix(coverage_query: str) -> str:
    """Build a query comparing each bracket's coverage share per threshold with the population's."""
    return f"""
    SELECT threshold_pct, label,
           coverage / nullif(sum(coverage) OVER (PARTITION BY threshold_pct), 0) AS share,
           part::DOUBLE AS "prior", share / part::DOUBLE AS lift
    FROM ({coverage_query}) JOIN {POPULATION_SHARES} USING (label)
    """


FINITE_SHARES = (
    "* REPLACE ("
    + ", ".join(f"{finite_or_null(name)} AS {name}" for name in SHARES)
    + ")"
)
MATCHED_DESC_ORDER = "matched DESC NULLS LAST, " + ", ".join(
    f"{name} NULLS LAST" for name in ("app_id", "segment", *SHARES)
)
AGE_SHARES = per_bracket(finite_or_null("f * f# + m * m#") + " AS p#")


def deduplicated_stats(report: str) -> str:
    """Build a subquery that deduplicates the stats for ``report`` and adds age shares.

    The row with the most matched users is kept for each run and segment.
    """
    return f"""(
        SELECT *, {AGE_SHARES}
        FROM (SELECT {FINITE_SHARES} FROM audience_stats WHERE report = '{report}')
        QUALIFY row_number() OVER (PARTITION BY run_id, segment ORDER BY {MATCHED_DESC_ORDER}) = 1)"""


MEASUREMENTS = f"""(
    SELECT *, {own("p#")} AS accuracy
    FROM (SELECT *, {AGE_SHARES}, right(segment, 2) AS label,
                 substr(segment, 7, greatest(length(segment) - 9, 0)) AS bundle
          FROM bundle_stats WHERE regexp_matches(segment, '_(18|25|35|45|55|65)$')))"""

REFRESHED_RATINGS = f"""(
    SELECT bundle, label, coalesce(fresh.rating, old.rating) AS rating,
           CASE WHEN old.label IS NULL THEN 'inserted'
                WHEN fresh.label IS NULL THEN 'kept' ELSE 'updated' END AS action
    FROM (SELECT bundle, label, {rating("0.2::DOUBLE")} AS rating
          FROM {MEASUREMENTS} WHERE isfinite(rating)
          QUALIFY row_number() OVER (
              PARTITION BY bundle, label ORDER BY matched DESC NULLS LAST, rating) = 1) fresh
    FULL JOIN bundle_ratings old USING (bundle, label))"""

OBSERVATIONS = f"""(
    SELECT *, {AGE_BRACKET} AS label FROM supply_records
    WHERE uid IS NOT NULL AND bundle IS NOT NULL AND age >= 18)"""


def votes(ratings_table: str = "bundle_ratings") -> str:
    """Build a subquery that joins observations to their ratings, keeping only finite ratings."""
    return f"""(
        SELECT * FROM {OBSERVATIONS} JOIN {ratings_table} USING (bundle, label) WHERE isfinite(rating))"""


def leaders(votes_table: str, group_keys: str = "uid") -> str:
    """Build a subquery that selects the bracket with the highest summed rating per group."""
    rating_sum = "sum(round(rating * 1e9)::HUGEINT)"
    return f"""(
        SELECT {group_keys}, label, {rating_sum} / 1e9 AS score, count(*) AS votes,
               sum(count(*)) OVER (PARTITION BY {group_keys})::BIGINT AS all_votes
        FROM {votes_table} GROUP BY {group_keys}, label
        QUALIFY row_number() OVER (PARTITION BY {group_keys} ORDER BY {rating_sum} DESC, label) = 1)"""


VOTED_AGES = (
    f"(SELECT uid, label, score, votes FROM {leaders(votes())} WHERE score > 0.66)"
)

SUPPLIED_GENDERS = """(
    SELECT uid, lower(trim(gender, ' ')) AS label, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY uid)::BIGINT AS claims
    FROM supply_records WHERE uid IS NOT NULL AND label IN ('f', 'm')
    GROUP BY uid, label QUALIFY 2 * votes > claims)"""

VALID_SCORES = (
    f"(SELECT * FROM model_scores WHERE {VALID_LABEL} AND score BETWEEN 0 AND 1)"
)
TOP_PREDICTIONS = f"""(
    SELECT * FROM {VALID_SCORES}
    QUALIFY row_number() OVER (PARTITION BY uid, attribute ORDER BY score DESC, label) = 1)"""
PREDICTIONS = f"""(
    SELECT uid, attribute, label, score FROM {TOP_PREDICTIONS}
    WHERE round(score, 9) > CASE label WHEN 'm' THEN 0.80 WHEN 'f' THEN 0.82 ELSE 0.65 END)"""

PANEL_AGES = f"(SELECT uid, bracket AS actual FROM panel_users WHERE bracket IN {ADULT_BRACKETS})"
PANEL_VALUES = f"""(
    SELECT uid, 'age' AS attribute, actual FROM {PANEL_AGES}
    UNION ALL SELECT uid, 'gender', gender FROM panel_users WHERE gender IN ('f', 'm'))"""

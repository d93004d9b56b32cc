"""Operators for the age and gender claims that apps supply with their ad requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.domain import AGE_BRACKETS, GENDERS, NO_LABEL
from panelwise.functions.dates import utc_date
from panelwise.functions.labels import age_to_bracket, is_one_of
from panelwise.functions.numeric import finite_or_null
from panelwise.operators.bundles import CLAIM_KEYS
from panelwise.operators.skew import SkewAwareGroups, join_lookup
from panelwise.sources.scratch import checkpoint

ADULT_AGE = int(AGE_BRACKETS[0])
# SQL predicate for each claimed gender. Apps send values in either case and with extra spaces.
GENDER_CLAIM_CONDITIONS = {
    name: f"trim(gender) IN ('{name}', '{name.upper()}')" for name in GENDERS
}


def age_observations(records: DataFrame) -> DataFrame:
    """Return records in which a bundle claims an adult age, with the age bracket as ``label``."""
    valid_records = records.filter(
        f"uid IS NOT NULL AND bundle IS NOT NULL AND age >= {ADULT_AGE}"
    )
    return valid_records.withColumn("label", age_to_bracket())


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``load_date``, the validation ``outcome`` and, for accepted records, ``bracket``."""
    outcome = F.expr(f"""CASE WHEN uid IS NULL THEN 'no_uid'
                 WHEN bundle IS NULL OR bundle = '' THEN 'no_bundle'
                 WHEN age IS NULL THEN 'no_age'
                 WHEN age < {ADULT_AGE} THEN 'under_18'
                 ELSE 'accepted' END""")
    validated = records.withColumns(
        {"load_date": utc_date("received_at"), "outcome": outcome}
    )
    return validated.withColumn(
        "bracket", F.when(F.expr("outcome = 'accepted'"), age_to_bracket())
    )


def count_outcomes(validated: DataFrame) -> DataFrame:
    """Count records and distinct users per load date, validation outcome and bracket."""
    label = F.expr(f"coalesce(bracket, '{NO_LABEL}') AS label")
    return validated.groupBy("load_date", "outcome", label).agg(
        F.expr("count(*) AS records"), F.expr("count(DISTINCT uid) AS users")
    )


def gender_claim_counts(count_expr: str = "1") -> list[Column]:
    """Build aggregates ``f`` and ``m`` that sum ``count_expr`` over rows claiming each gender."""
    return [
        F.expr(
            f"sum(IF({GENDER_CLAIM_CONDITIONS[gender]}, {count_expr}, 0)) AS {gender}"
        )
        for gender in GENDERS
    ]


def majority_gender() -> Column:
    """Return the majority gender from :func:`gender_claim_counts`, or null for a tie."""
    return F.expr("CASE WHEN f > m THEN 'f' WHEN m > f THEN 'm' END")


def supplied_genders(records: DataFrame) -> DataFrame:
    """Label each user with the majority gender in their records, dropping users with a tie."""
    claims = records.filter("uid IS NOT NULL").filter(
        " OR ".join(GENDER_CLAIM_CONDITIONS.values())
    )
    labelled = (
        claims.groupBy("uid")
        .agg(*gender_claim_counts())
        .withColumn("label", majority_gender())
    )
    return labelled.filter("f != m").selectExpr(
        "uid", "label", "greatest(f, m) AS votes", "f + m AS claims"
    )


def pivot_claimed_brackets(observations: DataFrame) -> DataFrame:
    """Pivot claimed brackets into flags ``claims18`` to ``claims65`` per user and bundle."""
    return observations.groupBy("uid", "bundle").agg(
        *(
            F.expr(f"bool_or(label = '{bracket}') AS claims{bracket}")
            for bracket in AGE_BRACKETS
        )
    )


def age_conflicts(observations: DataFrame) -> DataFrame:
    """Return users with more than one claimed bracket and the spread between those brackets."""
    bracket_count_expr = " + ".join(f"int(claims{bracket})" for bracket in AGE_BRACKETS)
    label_exprs = ", ".join(
        f"IF(claims{bracket}, '{bracket}', NULL)" for bracket in AGE_BRACKETS
    )
    index_exprs = ", ".join(
        f"IF(claims{bracket}, {index}, NULL)"
        for index, bracket in enumerate(AGE_BRACKETS)
    )
    return (
        pivot_claimed_brackets(observations)
        .groupBy("uid")
        .agg(
            *(
                F.expr(f"bool_or(claims{bracket}) AS claims{bracket}")
                for bracket in AGE_BRACKETS
            ),
            F.expr("count(*) AS bundles"),
            F.expr(f"bool_or({bracket_count_expr} > 1) AS within_bundle"),
        )
        .filter(f"{bracket_count_expr} > 1")
        .selectExpr(
            "uid",
            f"concat_ws(',', {label_exprs}) AS labels",
            f"greatest({index_exprs}) - least({index_exprs}) AS spread",
            "bundles",
            "within_bundle",
        )
    )


def unreached_users(users: DataFrame, records: DataFrame) -> DataFrame:
    """Return users with no age supplied by any bundle, with a count of their other records."""
    user_stats = records.groupBy("uid").agg(
        F.expr("count(*) AS records"),
        F.expr("bool_or(bundle IS NOT NULL AND age IS NOT NULL) AS reached"),
    )
    return (
        users.select("uid", "country")
        .join(user_stats, "uid", "left")
        .filter("reached IS NOT TRUE")
        .selectExpr("uid", "country", "coalesce(records, 0) AS other_records")
    )


def find_unrated_claims(observations: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return claims without a finite rating, and count their users who have no votes at all."""
    is_valid_rating = finite_or_null("rating").isNotNull() & is_one_of(
        "label", AGE_BRACKETS
    )
    rated_brackets = ratings.groupBy("bundle").agg(
        F.concat_ws(",", F.collect_set(F.when(is_valid_rating, F.col("label")))).alias(
            "rated_brackets"
        )
    )
    # Null out rated claims so partial aggregation reduces them to one row per user pre-shuffle.
    unrated_claim = F.expr(
        "IF(find_in_set(label, rated_brackets) > 0, NULL, "
        "struct(bundle, label, rated_brackets IS NOT NULL AS known_bundle))"
    )
    claim_counts = checkpoint(
        join_lookup(
            observations.select("uid", *CLAIM_KEYS), rated_brackets, ["bundle"], "left"
        )
        .withColumn("claim", unrated_claim)
        .groupBy("uid", "claim.bundle", "claim.label", "claim.known_bundle")
        .agg(F.expr("count(*) AS records"))
    )
    user_groups = SkewAwareGroups(claim_counts, ["uid"], member=CLAIM_KEYS)
    return (
        user_groups.with_sums(
            claim_counts, {"votes": F.expr("IF(bundle IS NULL, records, 0)")}
        )
        .filter("bundle IS NOT NULL")
        .groupBy(CLAIM_KEYS)
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("count(*) AS users"),
            F.expr("count_if(votes = 0) AS lost_users"),
            F.expr("bool_or(known_bundle) AS known_bundle"),
        )
    )

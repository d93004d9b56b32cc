"""Tests that compare sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from panelwise.operators import audiences
from panelwise.operators import reach as reach_operators
from panelwise.operators.scores import score_cutoffs
from panelwise.plans import panel, reach, reach_sql, scores, shared_sql
from tests.support import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["given", "odd", "empty"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimates_df, exact_rows):
    estimated_counts = {row[:-1]: row[-1] for row in collect_sorted_rows(estimates_df)}
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    assert estimated_counts.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert abs(estimated_counts[key] - exact_count) <= 0.03 * exact_count, key


def assert_cutoffs_match_keep_pct(cutoffs, top_predictions):
    scores_by_label = defaultdict(list)
    for label, score in sorted(top_predictions):
        scores_by_label[label].append(score)
    assert Counter(row.label for row in cutoffs) == dict.fromkeys(scores_by_label, 9)
    for row in cutoffs:
        sorted_scores = scores_by_label[row.label]
        target_count = len(sorted_scores) * row.keep_pct / 100
        tolerance = 0.002 * len(sorted_scores) + 1
        assert row.winners == len(sorted_scores) and row.cutoff in sorted_scores
        assert (
            len(sorted_scores) - bisect_right(sorted_scores, row.cutoff)
            <= target_count + tolerance
        )
        assert (
            len(sorted_scores) - bisect_left(sorted_scores, row.cutoff)
            >= target_count - tolerance
        )


def test_estimated_reach_curve_is_within_tolerance(spark, tables):
    exact_rows = run_sql(tables, reach_sql.DISTINCT_REACH_CURVE).fetchall()
    assert_close_counts(reach.approx_reach_curve(spark, tables), exact_rows)


def test_estimated_rollup_is_within_tolerance_and_reads_only_stored_sketches(
    spark, tables, tmp_path
):
    rollup = reach.approx_coverage_rollup(spark, tables, str(tmp_path))
    assert_close_counts(
        rollup, run_sql(tables, reach_sql.EXACT_COVERAGE_ROLLUP).fetchall()
    )
    assert all("coverage_sketches" in path for path in rollup.inputFiles())


def test_sketches_have_bounded_size_and_deduplicate_users_across_months(spark):
    observations = spark.range(900_000).selectExpr(
        "id % 500000 AS uid",
        "'18' AS label",
        "timestamp_seconds(id DIV 450000 * 3e6) AS seen_at",
    )
    sketches = reach_operators.build_monthly_sketches(observations)
    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    exact_rows = [("1970-01", 450_000), ("1970-02", 450_000), ("all", 500_000)]
    totals = (
        reach_operators.roll_up_sketches(sketches).filter("label = 'all'").drop("label")
    )
    assert_close_counts(totals, exact_rows)


def test_cutoffs_retain_target_percentage(spark, tables):
    top_predictions = run_sql(
        tables, f"SELECT label, score FROM {shared_sql.TOP_PREDICTIONS}"
    ).fetchall()
    assert_cutoffs_match_keep_pct(
        scores.approx_score_cutoffs(spark, tables).collect(), top_predictions
    )


def test_cutoffs_stay_accurate_across_many_partitions(spark):
    top_predictions = spark.range(200_000, numPartitions=40).selectExpr(
        "'gender' AS attribute",
        "'f' AS label",
        "pow(pmod(hash(id), 1000000) / 1e6, 4) AS score",
    )
    cutoffs = score_cutoffs(top_predictions).collect()
    assert_cutoffs_match_keep_pct(
        cutoffs, map(tuple, top_predictions.drop("attribute").collect())
    )


def test_stratified_sample_draws_target_size_per_label(spark, tables):
    candidates = run_sql(
        tables,
        f"""SELECT uid, label FROM profile_history
            WHERE period = (SELECT max(period) FROM profile_history)
              AND attribute = 'age' AND source = 'cs' AND label IN {shared_sql.ADULT_BRACKETS}""",
    ).fetchall()
    label_counts = Counter(label for _, label in candidates)
    sample = panel.training_label_sample(spark, tables).collect()
    sampled_pairs = {(row.uid, row.label) for row in sample}

    assert len(sampled_pairs) == len(sample) and sampled_pairs <= set(candidates)
    assert Counter(row.label for row in sample) == {
        label: min(label_counts[label], 200) for label in label_counts
    }
    assert all(
        row[2:] == (f"age_{row.label}_samp", label_counts[row.label]) for row in sample
    )


def test_sampling_is_deterministic_per_seed_and_uniform(spark):
    labels = spark.range(10_000).selectExpr("id AS uid", "'25' AS label")
    sample = collect_sorted_rows(audiences.sample_age_labels(labels, 2000, seed=1))
    reordered = labels.orderBy(labels.uid.desc()).repartition(5)
    assert_rows(audiences.sample_age_labels(reordered, 2000, seed=1), sample)

    other_sample = collect_sorted_rows(
        audiences.sample_age_labels(labels, 2000, seed=2)
    )
    assert 320 < len(set(sample) & set(other_sample)) < 480
    for bucket_fn in (lambda uid: uid // 1000, lambda uid: uid % 10):
        assert all(
            150 < n < 250 for n in Counter(bucket_fn(row[0]) for row in sample).values()
        )

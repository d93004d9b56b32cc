"""Tests that jobs reusing intermediate data do not depend on executor-local state."""

import pytest

from panelwise.jobs import JOBS
from tests.support import assert_matches_sql, losing_executors, load_reference_queries


@pytest.mark.parametrize(
    "job",
    [
        "iterative_bundle_trust",
        "age_propagation",
        "greedy_bundle_selection",
        "score_ranking_auc",
        "monthly_profile_build",
        "scorecard_run_comparison",
    ],
)
def test_job_tolerates_executor_loss_after_every_step(spark, odd, job):
    with losing_executors(spark):
        result = JOBS[job](spark, odd)
    assert_matches_sql(result, odd, load_reference_queries()[job])

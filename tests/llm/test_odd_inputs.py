"""Tests that document operators handle nulls, duplicates, column name conflicts and empty input."""

import pytest
from pyspark.sql import functions as F

from panelwise.llm.decontamination import find_leaks
from panelwise.llm.licenses import scan_licenses
from panelwise.llm.mixing import add_token_count_and_topic, sample_mixture
from panelwise.llm.near_duplicates import near_duplicate_groups
from panelwise.llm.personal_data import find_personal_data
from panelwise.llm.quality_model import fit_quality, score_quality
from panelwise.llm.quality_rules import apply_quality_rules
from panelwise.llm.secret_scan import find_secrets, get_top_identifier_words
from panelwise.llm.tables import SCHEMAS
from panelwise.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import CONFLICTING_COLUMN_NAMES, edge_case_rows, generate_text
from tests.support import make_df


def make_labels(docs):
    return docs.selectExpr("doc_id", "doc_id % 2 AS quality", "doc_id % 2 AS toxic")


def make_benchmark_items(docs):
    items = make_df(
        docs.sparkSession, [(1, generate_text(1, 30))], SCHEMAS["benchmark"]
    )
    return items.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0)))


OPERATORS = {
    "licenses": scan_licenses,
    "personal_data": find_personal_data,
    "near_duplicates": near_duplicate_groups,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, make_labels(docs))
    ),
    "decontamination": lambda docs: find_leaks(docs, make_benchmark_items(docs)),
    "quality_rules": apply_quality_rules,
    "mixing": lambda docs: sample_mixture(
        add_token_count_and_topic(docs), {"source": 0.0}
    ),
    "secrets": lambda docs: find_secrets(docs, get_top_identifier_words(docs)),
    "quality": lambda docs: score_quality(
        docs, fit_quality(docs, make_labels(docs), epochs=1)
    ),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_handles_edge_case_rows_column_conflicts_and_empty_input(spark, operator):
    rows = edge_case_rows()
    docs = make_df(spark, rows, SCHEMAS["documents"]).coalesce(2)
    baseline_df = operator(docs)
    results = sorted(map(repr, baseline_df.collect()))
    assert len(results) == len(rows) and len(set(results)) == len(set(rows))
    assert not any("=nan" in result for result in results)

    conflict_df = operator(
        docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    )
    assert len(set(conflict_df.columns)) == len(conflict_df.columns)
    assert (
        sorted(map(repr, conflict_df.select(baseline_df.columns).collect())) == results
    )

    empty_df = operator(docs.limit(0))
    assert empty_df.dtypes == baseline_df.dtypes and empty_df.collect() == []

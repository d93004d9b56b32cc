"""Tests for raking token weights to target margins and sampling with those weights."""

import random

import pytest

from panelwise.llm.mixing import (
    compute_achieved_margins,
    calibrate_sampling_probabilities,
    add_token_count_and_topic,
    sample_mixture,
)
from panelwise.llm.queries import mixture_report
from tests.llm.support import documents, collect_by_doc_id
from tests.support import assert_rows, make_df, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, lang string, topic string, n_tokens bigint"
TARGETS = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 2, "de": 1, None: 1},
    "topic": {"art": 1, "law": 1},
}


def make_skewed_corpus(num_docs: int) -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(num_docs):
        [source] = rng.choices(["web", "books", "code", "spam"], [12, 3, 3, 2])
        [lang] = rng.choices(
            ["en", "de", None], [8, 2, 2] if source == "web" else [1, 1, 1]
        )
        [topic] = rng.choices(["art", "law"], [3, 1] if lang == "en" else [1, 1])
        rows.append((doc_id, source, lang, topic, rng.randint(1, 200)))
    return rows


def test_expected_and_sampled_margins_match_targets(spark):
    docs = make_df(spark, make_skewed_corpus(20_000), SCHEMA)
    rows = sample_mixture(docs, TARGETS, token_share=0.4).toPandas()
    token_budget = 0.4 * rows.n_tokens.sum()
    for dimension, weights in TARGETS.items():
        for value, weight in weights.items():
            stratum = rows[
                rows[dimension].isna() if value is None else rows[dimension] == value
            ]
            target_tokens = token_budget * weight / sum(weights.values())
            assert stratum.n_tokens @ stratum.probability == pytest.approx(
                target_tokens, rel=1e-4
            )
            assert stratum.n_tokens @ stratum.selected == pytest.approx(
                target_tokens, rel=0.05
            )
    assert (
        rows.probability.max() == 1 and not rows[rows.source == "spam"].selected.any()
    )

    repartitioned = sample_mixture(docs.repartition(5), TARGETS, token_share=0.4).where(
        "selected"
    )
    assert {row.doc_id for row in repartitioned.collect()} == set(
        rows[rows.selected].doc_id
    )


def test_distributed_raking_matches_single_task_raking(spark, cramped):
    single_task, distributed = (
        calibrate_sampling_probabilities(
            make_df(session, make_skewed_corpus(500), SCHEMA), TARGETS, max_sweeps=2
        )
        for session in (spark, cramped)
    )
    columns = ["cell.*", "tokens", "probability"]
    assert_rows(
        distributed.select(columns),
        collect_sorted_rows(single_task.select(columns)),
        1e-8,
    )


def test_fully_samples_small_source_and_skips_rows_without_tokens(spark):
    source_sizes = [("big", 900), (None, 100), ("big", 0), ("big", None), ("hollow", 0)]
    docs = make_df(
        spark,
        [
            (n, source, "en", "art", size)
            for n, (source, size) in enumerate(source_sizes)
        ],
        SCHEMA,
    )
    rows = collect_by_doc_id(sample_mixture(docs, {"source": 0.0}))
    assert [row.probability for row in rows] == pytest.approx([250 / 900, 1, 0, 0, 0])


@pytest.mark.parametrize(
    "targets", [{"colour": 1.0}, {"lang": {"en": -1}}, {"lang": {}}]
)
def test_rejects_invalid_targets(spark, targets):
    with pytest.raises(ValueError):
        calibrate_sampling_probabilities(
            make_df(spark, make_skewed_corpus(5), SCHEMA), targets
        )


def test_assigns_topic_from_dominant_words(spark):
    texts = ["Planets, planets and PLANETS orbit", "of planets", "a an the", "", None]
    rows = collect_by_doc_id(add_token_count_and_topic(documents(spark, texts)))
    assert [row.n_tokens for row in rows] == [5, 2, 3, 0, 0]
    assert rows[0].topic is not None
    assert [row.topic for row in rows] == [rows[0].topic] * 2 + [None] * 3


def test_report_assigns_equal_share_to_each_source(spark, given):
    report = mixture_report(spark, given)
    sources = compute_achieved_margins(report).where("dimension = 'source'").toPandas()
    assert report.count() == 1000
    assert list(sources.expected) == pytest.approx(
        [sources.available.sum() / 40] * 20, rel=0.01
    )
    assert sources.drawn.sum() == sum(
        row.n_tokens for row in report.where("selected").collect()
    )

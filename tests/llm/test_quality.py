"""Tests for the adaptive-threshold quality rules and the quality classifier."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelwise.llm import quality_model, quantile_sketch
from panelwise.llm.labelled import sample_labelled_docs
from panelwise.llm.quality_model import (
    fit_quality,
    load_quality_model,
    save_quality_model,
)
from panelwise.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    fit_outlier_bounds,
    compute_text_metrics,
    build_metric_sketches,
)
from panelwise.llm.queries import (
    quality_rule_report,
    quality_score_report,
    toxicity_report,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    read_fixture_texts,
    collect_by_doc_id,
    generate_text,
    write_corpus,
)
from tests.support import make_df, fixture_tables_path, collect_sorted_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_metrics(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def test_metrics_match_reference_implementation(spark, given, tmp_path):
    phrase = generate_text(1, 15)
    texts = [
        phrase,
        phrase,
        "a\n\n \na\na \r\n \n",
        "a " * 8,
        "a " * 9,
        *EDGE_CASE_TEXTS,
        *read_fixture_texts(given),
    ]
    texts += [
        f"{phrase} {generate_text(2, n_filler)} {phrase}" for n_filler in (69, 70)
    ]
    report = quality_rule_report(
        spark, write_corpus(tmp_path, documents=document_rows(texts))
    )
    rows = collect_by_doc_id(report)
    assert [row[1:7] for row in rows] == [reference_metrics(text) for text in texts]
    assert [row.base_failed for row in rows[-2:]] == [True, False]
    assert not any(row.kept and row.base_failed for row in rows)


def test_rules_keep_high_quality_and_drop_low_quality_documents(spark, given):
    rows = quality_rule_report(spark, given).where("NOT base_failed").toPandas()
    rows = rows.merge(pq.read_table(f"{given}/labels.parquet").to_pandas())
    assert rows[rows.quality == 1].kept.mean() > 0.99
    assert rows[rows.quality == 0].kept.mean() < 0.05


def test_outlier_bounds_are_per_group_with_fallback_for_small_groups(cramped):
    def generate_markup(seed: int) -> str:
        return generate_text(seed, 40).replace(" ", " *", 20)

    rows = [(n, generate_text(n, 40), "en", "news") for n in range(100, 250)]
    rows += [(n, generate_markup(n), "md", None) for n in range(300, 325)]
    groups = [
        ("en", "news"),
        ("md", None),
        ("md", "small"),
        ("en", "small"),
        (None, None),
    ]
    rows += [(n, generate_markup(0), *group) for n, group in enumerate(groups)]
    docs = make_df(
        cramped, rows, "doc_id bigint, text string, lang string, source string"
    )
    results = collect_by_doc_id(apply_quality_rules(docs, min_docs=20))
    expected_violations = [["symbols"], [], [], ["symbols"], ["symbols"]]
    assert [row.broken_rules for row in results] == expected_violations + [[]] * 175


def test_sketches_from_previous_crawls_filter_new_crawl(spark):
    crawls = (
        documents(spark, [generate_text(n + offset, 40) for n in range(10)])
        for offset in (0, 10)
    )
    first_sketch, second_sketch = (
        build_metric_sketches(compute_text_metrics(crawl)) for crawl in crawls
    )
    text = generate_text(99, 40)
    docs = documents(spark, [text, text.upper(), "too short", None]).selectExpr(
        "*", "7 AS kept"
    )
    filtered_docs = drop_low_quality(
        docs, fit_outlier_bounds(first_sketch.union(second_sketch))
    )
    assert filtered_docs.collect() == [(0, text, "en", "web", len(text), 7)]


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 1800), np.zeros(200))
    df = make_df(
        spark, [(n % 7, x) for n, x in enumerate(values)], "part int, value double"
    )
    merged = quantile_sketch.merge(quantile_sketch.sketch(df, ["part"]), [])
    assert collect_sorted_rows(merged) == collect_sorted_rows(
        quantile_sketch.sketch(df, [])
    )
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99}
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    estimated = quantile_sketch.estimate_quantiles(merged, [], probabilities).first()
    assert estimated == pytest.approx(
        (2000, *exact), rel=quantile_sketch.RELATIVE_ERROR
    )


def test_classifier_is_accurate_on_held_out_documents(spark, given):
    rows = quality_score_report(spark, given).toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 4 == 2 for n in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.7)).all()
    )
    holdout = rows[rows.held_out].merge(
        pq.read_table(f"{given}/labels.parquet").to_pandas()
    )
    assert holdout[holdout.quality == 1].predicted.mean() > 0.97
    assert holdout[holdout.quality == 0].predicted.mean() < 0.1


@pytest.mark.parametrize("report", [quality_score_report, toxicity_report])
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, tmp_path, report
):
    data_dir = fixture_tables_path("sf0.001")
    baseline = collect_by_doc_id(report(spark, data_dir))
    labels = [
        (doc_id, quality ^ baseline[doc_id].held_out, toxic ^ baseline[doc_id].held_out)
        for doc_id, quality, toxic in spark.read.parquet(
            f"{data_dir}/labels.parquet"
        ).collect()
    ]
    rows = document_rows(read_fixture_texts(data_dir))[::-1]
    modified_dir = write_corpus(tmp_path, documents=rows, labels=labels)
    assert collect_by_doc_id(report(spark, modified_dir)) == baseline


def test_sharded_training_learns_subwords_regardless_of_partitioning(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(quality_model, "_SHARD_BYTES", 5000)
    docs = documents(
        spark,
        [generate_text(n, 30).replace(" ", " " if n % 2 else "xq ") for n in range(80)],
    )
    labels = make_df(spark, [(n, n % 2) for n in range(80)], LABELS_SCHEMA)
    repartitioned_dfs = docs.repartition(1), docs.repartition(5)
    model, other_model = (
        fit_quality(df, labels, buckets=4096, epochs=2) for df in repartitioned_dfs
    )
    assert np.allclose(model.weights, other_model.weights, atol=1e-5)

    save_quality_model(spark, model, str(tmp_path))
    assert np.array_equal(
        load_quality_model(spark, str(tmp_path)).weights, model.weights
    )

    unseen = [generate_text(500, 30), "novelxq wordsxq", ""]
    good_score, bad_score, empty_score = model.score(pa.array(unseen)).to_pylist()
    assert good_score > 0.9 and bad_score < 0.1 and empty_score == 0.5
    assert [model.score(pa.array([text]))[0].as_py() for text in unseen] == [
        good_score,
        bad_score,
        empty_score,
    ]


def test_sample_respects_limit_and_excludes_invalid_or_conflicting_labels(spark):
    docs = documents(spark, [None, *"abcde"])
    labels = [
        (0, 1),
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (99, 1),
        (None, 0),
    ]
    labels = make_df(spark, labels, LABELS_SCHEMA)
    sample = sample_labelled_docs(docs.union(docs), labels, "quality", 10)
    assert collect_sorted_rows(sample.select("text", "label")) == [
        ("", 1),
        ("a", 0),
        ("e", 1),
    ]
    assert sample_labelled_docs(docs, labels, "quality", 2).count() == 2

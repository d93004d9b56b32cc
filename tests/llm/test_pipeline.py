"""End-to-end corpus pipeline tests. The toxic text and email address are synthetic."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from panelwise.llm.__main__ import main
from panelwise.llm.tables import read_corpus_table
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    document_rows,
    collect_by_doc_id,
    edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import losing_executors


def test_each_stage_processes_previous_output_despite_executor_loss(spark, tmp_path):
    benchmark_text = generate_text(1, 30)
    long_text = generate_text(2, 3000)
    texts = [
        f"{long_text} you stupid idiot",
        long_text,
        f"{long_text.upper()} end",
        f"{generate_text(3, 50)} {benchmark_text}",
        "write to someone@example.org today",
        *(generate_text(seed, 40) for seed in range(10, 70)),
    ]
    data_dir = write_corpus(
        tmp_path / "in", documents=document_rows(texts), benchmark=[(1, benchmark_text)]
    )
    with losing_executors(spark):
        result = run(spark, data_dir, str(tmp_path))

    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in STAGES[:-1]
    ]
    input_dtypes = read_corpus_table(spark, data_dir, "documents").dtypes
    assert all(docs.dtypes == input_dtypes for docs in stage_outputs)
    stage_rows = [collect_by_doc_id(docs) for docs in stage_outputs]
    dropped_ids = [
        set(range(len(texts))) - {row.doc_id for row in rows} for rows in stage_rows
    ]
    assert dropped_ids == [{0}, {0, 2}, {0, 2, 3}, {0, 2, 3}]
    assert [row for row in stage_rows[3] if row not in stage_rows[2]] == [
        (4, "write to <EMAIL> today", "en", "web", 22)
    ]
    sampled_rows = result.select(stage_outputs[0].columns).collect()
    assert 10 < len(sampled_rows) < len(stage_rows[3]) and set(sampled_rows) < set(
        stage_rows[3]
    )

    resumed = run(spark, write_corpus(tmp_path / "empty"), str(tmp_path), resume=True)
    assert collect_by_doc_id(resumed) == collect_by_doc_id(result)


@pytest.mark.parametrize(
    "name, dropped", [*zip(dict(STAGES), [0, 3, 2, 0, None], strict=True)]
)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tmp_path, name, dropped
):
    labels = [(3, 1, 0), (3, 1, 0), (4, None, None), (None, 1, 1)]
    benchmark_rows = [(1, generate_text(1, 30))]
    data_dir = write_corpus(
        tmp_path, documents=edge_case_rows(), labels=labels, benchmark=benchmark_rows
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
    stage = dict(STAGES)[name]
    result = stage(spark, docs, data_dir)
    rows = result.collect()
    if dropped is None:
        assert rows and all(row.n_tokens > 0 and row.cell == "mine" for row in rows)
    else:
        assert (
            result.dtypes == docs.dtypes
            and len(rows) == len(edge_case_rows()) - dropped
        )
        assert all(
            row[column] == "mine" for row in rows for column in CONFLICTING_COLUMN_NAMES
        )
    assert stage(spark, docs.limit(0), write_corpus(tmp_path / "empty")).collect() == []


def test_cli_writes_report(spark, tmp_path):
    data_dir = write_corpus(tmp_path / "in", documents=document_rows(["MIT License"]))
    main(["license_report", "--data", data_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "license_report")).first().labels == "mit"

"""Tests for the command-line interface."""

from datetime import date

import pytest

from panelwise.cli import build_parser, main, run
from panelwise.jobs import JOBS
from panelwise.session import build_session
from tests.support import assert_rows, supply_record, write_tables


def run_command(spark, *args):
    return run(spark, build_parser().parse_args(map(str, args)))


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for job_name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_options_are_parsed_to_expected_types():
    command = "monthly_profile_build --output o --period 2024-02-29 --score-thresholds f=0.9 18=0.5"
    args = build_parser().parse_args(command.split())
    assert args.period == date(2024, 2, 29) and args.vote_threshold == 0.66
    assert args.score_thresholds == {"f": 0.9, "18": 0.5}


def test_rejects_malformed_threshold_pair(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "predicted_labels --output o --thresholds f=high".split()
        )
    assert "LABEL=NUMBER" in capsys.readouterr().err


def test_age_vote_accepts_threshold_and_table_path_overrides(spark, tmp_path):
    records_dir = write_tables(
        tmp_path / "a", supply_records=[supply_record(1, "app", 20)]
    )
    ratings_dir = write_tables(tmp_path / "b", bundle_ratings=[("app", "18", 0.5)])
    command = ["infer_age_by_vote", "--data", records_dir, "--output", tmp_path]
    command += ["--table", f"bundle_ratings={ratings_dir}"]
    output_path = str(tmp_path / "voted_age_labels")

    run_command(spark, *command, "--threshold", 0.4)
    assert_rows(spark.read.parquet(output_path), [(1, "18", 0.5, 1)])
    run_command(spark, *command)
    assert_rows(spark.read.parquet(output_path), [])


def test_predicted_labels_uses_per_label_thresholds(spark, tmp_path):
    rows = [(1, "gender", "f", 0.7), (2, "gender", "m", 0.7), (3, "gender", "m", 0.81)]
    command = ["predicted_labels", "--data", write_tables(tmp_path, model_scores=rows)]
    labels = run_command(spark, *command, "--output", tmp_path, "--thresholds", "f=0.6")
    assert_rows(labels, [rows[0], rows[2]])
    with pytest.raises(ValueError, match="Unknown labels"):
        run_command(spark, *command, "--output", tmp_path, "--thresholds", "F=0.6")


def test_main_applies_spark_conf_and_logs_writes(spark, odd, tmp_path, caplog):
    main(
        f"source_mix --data {odd} --output {tmp_path} --conf spark.example.key=a=b".split()
    )
    assert build_session().conf.get("spark.example.key") == "a=b"
    assert f"Wrote {tmp_path}/source_mix" in caplog.text


def test_analysis_result_is_written_under_job_name_and_printed(
    spark, odd, tmp_path, capsys
):
    main(
        f"matched_by_label --data {odd} --output {tmp_path} --format csv --show 6".split()
    )
    assert "|label|segments|matched|" in capsys.readouterr().out
    output_df = spark.read.csv(str(tmp_path / "matched_by_label"), header=True)
    assert (
        output_df.columns == ["label", "segments", "matched"] and output_df.count() == 6
    )

"""Tests for reading, ingesting and writing text files.

All file contents are synthetic, including the deliberately malformed lines.
"""

import os
from pathlib import Path

import pytest

from panelwise.domain import SCORE_THRESHOLDS, SHARE_COLUMNS
from panelwise.jobs import JOBS
from panelwise.operators.stats_checks import POSITIONAL_LAYOUTS
from panelwise.plans import benchmark, bundles, deliveries, panel, supply
from panelwise.sources import panel_files
from panelwise.sources.tables import Locations, read_table
from panelwise.sources.text_lines import Dialect
from panelwise.sources.versioned import VersionedTable
from tests.support import (
    assert_rows,
    make_df,
    fixture_tables_path,
    collect_sorted_rows,
    session_with,
    stats_row,
    stopped_at,
    write_tables,
)

FOURTEEN_TSV_FIELDS = "\t".join(["0.5"] * 14)
QUOTED_DIALECT = Dialect(quoted=True)


def write_input_files(base_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def read_segment_uids(export_dir: Path) -> dict[str, list[int]]:
    return {
        segment_dir.name: sorted(
            int(line)
            for part_file in segment_dir.glob("part-*")
            for line in part_file.read_text().splitlines()
        )
        for segment_dir in export_dir.iterdir()
        if segment_dir.is_dir()
    }


@pytest.fixture(scope="module")
def as_text(spark, tmp_path_factory) -> Locations:
    """Export the smallest fixture dataset's stats, counts and coverage as delimited text files."""
    base_dir = tmp_path_factory.mktemp("text")
    files = {}
    for table_name in (
        "audience_stats",
        "run_counts",
        "bundle_stats",
        "bundle_coverage",
    ):
        df = read_table(spark, fixture_tables_path("sf0.001"), table_name)
        files[table_name] = str(base_dir / table_name)
        df.write.partitionBy(
            *(key for key in ("run_id", "report") if key in df.columns)
        ).csv(
            files[table_name],
            sep="\t" if table_name.endswith("stats") else ",",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    return Locations(files=files, dialect=QUOTED_DIALECT)


@pytest.mark.parametrize(
    "job",
    [
        "training_label_quality",
        "gender_sweep_report",
        "age_sweep_report",
        "bundle_quality_report",
        "vote_sweep_report",
        "monthly_age_scorecard",
        "monthly_gender_scorecard",
        "source_validation_report",
    ],
)
def test_text_input_matches_table_input_and_rerun_overwrites_output(
    spark, as_text, tmp_path, job
):
    expected = collect_sorted_rows(
        JOBS[job](spark, fixture_tables_path("sf0.001"), str(tmp_path))
    )
    JOBS[job](spark, as_text, str(tmp_path))
    assert expected
    assert_rows(spark.read.parquet(str(tmp_path / job)), expected)


@pytest.mark.parametrize(
    ("job", "report"),
    [
        ("monthly_age_scorecard", "monthly"),
        ("monthly_gender_scorecard", "monthly"),
        ("vote_sweep_report", "vote"),
        ("source_validation_report", "validation"),
    ],
)
def test_unrecognized_segment_names_can_be_resolved_by_position(
    spark, odd, tmp_path, job, report
):
    def run_job(segment_names, **options):
        rows = [
            (
                0,
                report,
                *stats_row(name, 9, *[position / 100] * 6, female=position / 100),
            )
            for position, name in reversed(segment_names.items())
        ]
        stats_dir = write_tables(tmp_path, audience_stats=rows)
        return JOBS[job](
            spark, Locations(odd, tables={"audience_stats": stats_dir}), **options
        )

    layout = POSITIONAL_LAYOUTS[report]
    expected = collect_sorted_rows(run_job(layout))
    unknown_names = {
        position: f"upload {position:02}-00" for position in range(max(layout) + 1)
    }
    assert expected
    assert_rows(run_job(unknown_names, by_position=True), expected)


def test_gender_sweep_reads_standalone_files(spark, tmp_path):
    zero_age_shares = "\t".join(["0"] * 12)
    input_dir = write_input_files(
        tmp_path,
        {
            "stats.tsv": f"a\tgender_240131_f_us_70\t9\t0.8\t0.2\t{zero_age_shares}\r\n",
            "typed.csv": "m,,90,5,0.83\n",
            "f.txt": "60\n50\n40\n30\n20\n10\n",
            "m.txt": "6\n5\n4\n3\n2\n1",
        },
    )
    files = {
        "audience_stats": f"{input_dir}/stats.tsv",
        "run_counts": f"{input_dir}/typed.csv",
    }
    sweep = benchmark.gender_sweep_report(
        spark,
        Locations(files=files),
        female_counts=f"{input_dir}/f.txt",
        male_counts=f"{input_dir}/m.txt",
    )
    assert_rows(sweep, [(0, "f", 70, "panel", 50, 0.8), (0, "m", 90, "typed", 1, 0.83)])

    panel_only_sweep = benchmark.gender_sweep_report(
        spark,
        Locations(files={"audience_stats": f"{input_dir}/stats.tsv"}),
        female_counts=f"{input_dir}/f.txt",
        male_counts=f"{input_dir}/m.txt",
        thresholds=[50, 60, 70, 80, 90, 95],
    )
    assert_rows(panel_only_sweep, [(0, "f", 70, "panel", 40, 0.8)])


@pytest.mark.parametrize(
    ("line", "fault"),
    [
        (f"a\tb\t5\t{FOURTEEN_TSV_FIELDS}\t0.5", "too many fields"),
        (f"a\tb\t12k\t{FOURTEEN_TSV_FIELDS}", "a bad number"),
    ],
)
def test_stats_reader_reports_file_name_for_malformed_line(
    spark, tmp_path, line, fault
):
    stats = panel_files.read_audience_stats(
        spark, write_input_files(tmp_path, {"stats.tsv": line})
    )
    with pytest.raises(Exception, match=f"{fault} in .*stats.tsv"):
        stats.select("matched").collect()


def test_stats_reader_pads_truncated_line_with_nulls(spark, tmp_path):
    input_dir = write_input_files(tmp_path, {"stats.tsv": 'a\tsay "hi"\t5\t0.5\tNaN'})
    stats = panel_files.read_audience_stats(spark, input_dir)
    assert_rows(stats, [("a", 'say "hi"', 5, 0.5, *[None] * 13)])


def test_segment_stats_round_trip_through_tsv(spark, odd, tmp_path):
    stats = panel.measure_segments(spark, odd, str(tmp_path))
    exported_df = panel_files.read_audience_stats(
        spark, str(tmp_path / "segment_stats_tsv"), QUOTED_DIALECT
    )
    assert_rows(
        exported_df,
        stats.selectExpr("NULL", "segment", "matched", *SHARE_COLUMNS).collect(),
        0,
    )


def test_bundle_coverage_round_trips_through_csv(spark, odd, tmp_path):
    coverage = supply.count_bundle_coverage(spark, odd, str(tmp_path))
    exported_df = panel_files.read_bundle_coverage(
        spark, str(tmp_path / "bundle_coverage_csv"), QUOTED_DIALECT
    )
    assert_rows(exported_df, coverage.drop("records").collect())
    loaded_df = deliveries.load_coverage_files(
        spark, f"{tmp_path}/bundle_coverage_csv", quoted=True
    )
    assert_rows(loaded_df.select(exported_df.columns), exported_df.collect())


def test_bundle_names_with_special_characters_round_trip(spark, tmp_path):
    names = [
        "two\nlines",
        "cr\r\nlf",
        '"quoted"',
        '"',
        "back\\",
        "#hash",
        " pad ",
        "",
        None,
        "\0",
    ]
    rows = [(name, "18", None) for name in names]
    panel_files.write_bundle_coverage(
        make_df(spark, rows, "bundle_coverage"), str(tmp_path)
    )
    assert_rows(
        panel_files.read_bundle_coverage(spark, str(tmp_path), Dialect(True, True)),
        rows,
    )
    loaded_df = deliveries.load_coverage_files(
        spark, str(tmp_path), quoted=True, multi_line=True
    )
    assert_rows(loaded_df.select("bundle", "label", "coverage"), rows)


def test_stats_lines_are_parsed_or_quarantined(spark, tmp_path):
    edge_case_numbers = "\t".join(["NaN", "", "1e-1", "+.5", "-2.", *["0"] * 9])
    invalid_lines = {
        "bad_field_count": ["a\tcut", " ", f"a\tb\t1\t{FOURTEEN_TSV_FIELDS}\t"],
        "bad_number": [
            f"a\tb\t{count}\t{FOURTEEN_TSV_FIELDS}"
            for count in ("-1", "1 ", "9" * 19, "NaN")
        ]
        + [
            f"a\tb\t1\t{share}{FOURTEEN_TSV_FIELDS[3:]}"
            for share in ("inf", "nan", "0x1", "1d", ".")
        ],
    }
    valid_line = f'\t"x"\t007\t{edge_case_numbers}'
    content = "\r\n".join(
        [
            valid_line,
            "",
            *invalid_lines["bad_field_count"],
            *invalid_lines["bad_number"],
        ]
    )
    deliveries.load_stats_files(
        spark, write_input_files(tmp_path / "in", {"7.tsv": content}), str(tmp_path)
    )

    parsed_df = spark.read.parquet(str(tmp_path / "stats")).drop("batch")
    assert_rows(
        parsed_df,
        [("7.tsv", 7, "ok", None, '"x"', 7, None, None, 0.1, 0.5, -2.0, *[0.0] * 9)],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "stats_quarantine")).drop("batch")
    assert_rows(
        quarantine_df,
        [
            ("7.tsv", 7, reason, line)
            for reason in invalid_lines
            for line in invalid_lines[reason]
        ],
    )


def test_files_are_loaded_exactly_once_after_interruption(spark, tmp_path):
    input_dir = write_input_files(tmp_path / "in", {"1.csv": "007,18,5\n007,18,5\nbad"})
    output_dir = str(tmp_path)
    # The parsed table is written first, so this fails between that write and the quarantine write.
    with stopped_at(VersionedTable, "write", call=2):
        deliveries.load_coverage_files(spark, input_dir, output_dir)
    first_batch = [(1, "ok", "007", "18", 5, None)] * 2
    first_batch += [(1, "bad_field_count", None, None, None, "bad")]
    assert_rows(
        deliveries.load_coverage_files(spark, input_dir, output_dir), first_batch
    )

    write_input_files(tmp_path / "in", {"2.csv": ",any,\n", "3.csv": ""})
    # A newly copied file must be loaded even if it retains an old modification time.
    os.utime(tmp_path / "in/2.csv", (1e9, 1e9))
    second_batch = [(2, "ok", None, "any", None, None)]
    assert_rows(
        deliveries.load_coverage_files(spark, input_dir, output_dir),
        first_batch + second_batch,
    )
    assert_rows(
        deliveries.load_coverage_files(spark, input_dir, output_dir),
        first_batch + second_batch,
    )


@pytest.mark.parametrize(
    ("split_bytes", "tasks"), [("128m", range(1, 6)), ("50", range(20, 99))]
)
def test_parsed_rows_are_independent_of_input_split_size(
    spark, tmp_path, split_bytes, tasks
):
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})
    names = ["\ufefffirst", '"open', '"x"', *(f"app{i}\rx" for i in range(80)), "first"]
    content = "\r\n\n".join(f"{name},18,7" for name in names)
    files = {"1.csv": f"{content}\r\nb,25,7\r\nb,25,7\r", "2.csv": "\ufeffc,25,1\r\n"}
    files["3.csv"] = "d,25,\r"
    coverage_dir = write_input_files(tmp_path / "coverage", files)
    assert Dialect().scan(session.read, coverage_dir).rdd.getNumPartitions() in tasks
    assert_rows(
        deliveries.load_coverage_files(session, coverage_dir).select(
            "bundle", "coverage", "raw_line"
        ),
        [
            *((name, 7, None) for name in [*names, "b"]),
            *[(None, None, "b,25,7\r"), ("\ufeffc", 1, None), (None, None, "d,25,\r")],
        ],
    )

    lines = "\n".join(
        f'"acct\tcheck_{name}_18\t5\t{FOURTEEN_TSV_FIELDS}' for name in names
    )
    stats_dir = write_input_files(
        tmp_path / "stats",
        {"stats.tsv": f"{lines}\n\tcheck_b_25\t5\t{FOURTEEN_TSV_FIELDS}"},
    )
    inputs = Locations(
        files={"bundle_stats": stats_dir, "bundle_coverage": f"{coverage_dir}/1.csv"}
    )
    report = bundles.bundle_quality_report(session, inputs).select(
        "bundle", "matched", "coverage"
    )
    assert_rows(report, [(name, 5, 7) for name in [*names, "b", "b"]])


def test_loads_threshold_counts_for_single_gender(spark, tmp_path):
    counts = deliveries.load_threshold_count_files(
        spark, write_input_files(tmp_path, {"counts_m/3.txt": ""})
    )
    assert_rows(
        counts, [(3, threshold, "m", None, False) for threshold in SCORE_THRESHOLDS]
    )


def test_count_lines_map_to_thresholds_by_position(spark, tmp_path):
    files = {
        "counts_f/1.txt": "6\r\n5\n\n4\n3\n2\n1",
        "counts_f/2 copy.txt": "6\nmany\n 4",
        "counts_m/3.txt": "",
        "counts_m/4.txt": "6\n5\n4\n3\n2\n1\n0\n",
    }
    input_dir = write_input_files(tmp_path / "in box", files)
    counts = deliveries.load_threshold_count_files(spark, input_dir, str(tmp_path))
    descending_counts = [6, 5, 4, 3, 2, 1]
    expected = {(1, "f"): descending_counts, (2, "f"): [6] + [None] * 5}
    expected |= {(3, "m"): [None] * 6, (4, "m"): descending_counts}
    assert_rows(
        counts,
        [
            (file_id, threshold, label, coverage, file_id == 1)
            for (file_id, label), values in expected.items()
            for threshold, coverage in zip(SCORE_THRESHOLDS, values)
        ],
    )
    incomplete_files = spark.read.parquet(str(tmp_path / "incomplete_count_files"))
    assert_rows(incomplete_files.select("file_id"), [(2,), (3,), (4,)])


def test_sweep_export_matches_reported_sizes_and_overwrites_previous_export(
    spark, odd, tmp_path
):
    panel.sweep_segment_export(spark, odd, str(tmp_path), country="ca")
    sizes = panel.sweep_segment_export(spark, odd, str(tmp_path)).collect()

    uids_by_segment = read_segment_uids(tmp_path / "sweep_segments")
    assert {name: len(set(uids)) for name, uids in uids_by_segment.items()} == {
        row.segment: row.coverage for row in sizes if row.coverage
    }
    assert sum(map(len, uids_by_segment.values())) == sum(row.coverage for row in sizes)
    assert set(uids_by_segment["gender_240131_f_us_90"]) < set(
        uids_by_segment["gender_240131_f_us_65"]
    )
    for label in "fm":
        counts = sorted(
            (row.threshold_pct, row.coverage) for row in sizes if row.label == label
        )
        content = (tmp_path / "sweep_counts" / f"counts_{label}.txt").read_text()
        assert content == "".join(f"{coverage}\n" for _, coverage in counts)


def test_uid_list_segment_name_comes_from_parent_directory(spark, tmp_path):
    files = {
        "café + 100%/a.txt": "1\r\n\n-2",
        "café + 100%/b.txt": "1\n",
        "plain/list": "3\n",
    }
    members = panel_files.read_uid_lists(spark, write_input_files(tmp_path, files))
    assert_rows(members, [*(("café + 100%", uid) for uid in (1, -2, 1)), ("plain", 3)])


def test_vote_export_matches_reported_sizes(spark, odd, tmp_path):
    sizes = panel.vote_segment_export(spark, odd, str(tmp_path)).filter("coverage > 0")
    uids_by_segment = read_segment_uids(tmp_path / "vote_segments")
    assert_rows(
        sizes.select("segment", "coverage"),
        [(name, len(uids_by_segment[name])) for name in uids_by_segment],
    )


def test_samples_are_written_under_their_segment_names(spark, odd, tmp_path):
    sample = panel.training_label_sample(spark, odd, str(tmp_path), size=3)
    uids_by_segment = read_segment_uids(tmp_path / "label_samples")
    exported_rows = [
        (segment, uid) for segment, uids in uids_by_segment.items() for uid in uids
    ]
    assert exported_rows
    assert_rows(sample.select("segment", "uid"), exported_rows)

"""Streams must reach the same table however their rows are cut into files and runs."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelwise.operators.profiles import PROFILE_KEY
from panelwise.sources import schemas
from panelwise.sources.tables import Locations
from panelwise.sources.versioned import KeyedTable
from panelwise.streaming import supply, supply_sql, updates, updates_sql
from panelwise.streaming.batches import STATE_SETTINGS
from tests.support import (
    arrow_table,
    assert_matches_sql,
    assert_rows,
    supply_record,
    session_with,
    stopped_at,
    write_tables,
)

STREAM_CASES = [
    (supply.stream_age_votes, "supply_records", supply_sql.STREAM_AGE_VOTES),
    (supply.stream_daily_coverage, "supply_records", supply_sql.STREAM_DAILY_COVERAGE),
    (
        supply.stream_bundle_accuracy,
        "supply_records",
        supply_sql.STREAM_BUNDLE_ACCURACY,
    ),
    (
        updates.stream_best_measurements,
        "audience_stats",
        updates_sql.STREAM_BEST_MEASUREMENTS,
    ),
    (
        updates.stream_profile_updates,
        "model_scores",
        updates_sql.STREAM_PROFILE_UPDATES,
    ),
]


@pytest.fixture
def session(spark):
    return session_with(spark, {"spark.sql.shuffle.partitions": "2"})


def append_table_file(folder: Path, table: str, rows: list[tuple]) -> str:
    """Add a file of ``rows`` to a table that is a folder, and return the folder of tables."""
    files = folder / f"{table}.parquet"
    files.mkdir(parents=True, exist_ok=True)
    name = f"{len(list(files.iterdir()))}.parquet"
    pq.write_table(arrow_table(rows, schemas.TABLES[table]), files / name)
    return str(folder)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)
def test_stops_lose_no_row_and_count_none_twice(
    session, odd, tmp_path, job, table, sql
):
    rows = pq.read_table(f"{odd}/{table}.parquet")
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()

    def add_files(*parts):
        for part in parts:
            pq.write_table(
                rows.take(list(range(part, len(rows), 4))), arrivals / f"{part}.parquet"
            )

    def run():
        inputs = Locations(odd, tables={table: str(arrivals)})
        return job(session, inputs, str(tmp_path / "out"), files_per_batch=1)

    add_files(0, 1, 2)
    with stopped_at(KeyedTable, "upsert", call=2):
        run()
    # This time the batch reaches the table, but the stream does not get to record that.
    with stopped_at(KeyedTable, "upsert", afterwards=True):
        run()
    add_files(3)
    assert_matches_sql(run(), odd, sql)
    assert_matches_sql(run(), odd, sql)


def test_an_earlier_copy_in_a_later_file_ends_a_records_lateness(session, tmp_path):
    seen = datetime(2024, 1, 1, tzinfo=UTC)

    def run(*rows):
        data = append_table_file(tmp_path, "supply_records", rows)
        return supply.stream_daily_coverage(session, data, str(tmp_path / "out"))

    late = supply_record(1, "a", 20, seen_at=seen, received_at=seen + timedelta(days=9))
    on_time = supply_record(
        1, "a", 20, seen_at=seen, received_at=seen + timedelta(hours=24)
    )
    assert_rows(run(late, late), [(seen.date(), "18", 1, 1, 1)])
    assert_rows(
        run(on_time, supply_record(1, "b", 21, seen_at=seen)),
        [(seen.date(), "18", 2, 1, 0)],
    )
    assert_rows(run(on_time, late), [(seen.date(), "18", 2, 1, 0)])


def test_a_higher_score_under_a_stricter_threshold_withdraws_a_prediction(
    session, tmp_path
):
    month = date(2023, 12, 31)
    published = [
        (1, month, "gender", "f", "pred", None),
        (2, month, "gender", "f", "cs", None),
    ]
    write_tables(tmp_path, profile_history=published)

    def run(label, score):
        scores = [(uid, "gender", label, score) for uid in (1, 2, 3)]
        data = append_table_file(tmp_path, "model_scores", scores)
        return updates.stream_profile_updates(session, data, f"{data}/out").drop(
            "attribute"
        )

    supplied = (2, "f", "cs", "kept")
    predicted = [(1, "m", "pred", "updated"), (3, "m", "pred", "inserted")]
    assert_rows(run("m", 0.81), [supplied, *predicted])
    assert_rows(run("f", 0.815), [supplied, (1, "f", "pred", "kept")])
    assert_rows(run("f", 0.816), [supplied, (1, "f", "pred", "kept")])

    table = KeyedTable(
        session,
        f"{tmp_path}/out/live_profile",
        updates.LIVE_PROFILE_SCHEMA,
        PROFILE_KEY,
    )
    assert_rows(table.read().drop("attribute"), [supplied, (1, "f", "pred", "kept")])
    changes = session.read.parquet(f"{table.path}/changes").select(
        "version", "uid", "deleted"
    )
    assert_rows(changes, [(1, 1, False), (1, 3, False), (2, 1, False), (2, 3, True)])


def test_a_batch_reads_only_its_own_days_of_the_ledger_and_keeps_no_state(
    session, tmp_path
):
    def run(*days):
        rows = [
            supply_record(1, "a", 20, seen_at=datetime(2024, 1, day, tzinfo=UTC))
            for day in days
        ]
        data = append_table_file(tmp_path, "supply_records", rows)
        return supply.stream_daily_coverage(session, data, str(tmp_path / "out"))

    run(1, 2)
    # The first day's ledger is damaged on purpose, so that any read of it would fail.
    [first_day] = tmp_path.glob("out/daily_coverage/records/day=19723/*/*.parquet")
    first_day.write_text("not Parquet")
    assert_rows(run(2, 3), [(date(2024, 1, day), "18", 1, 1, 0) for day in (1, 2, 3)])
    assert not (tmp_path / "out/daily_coverage/checkpoint/state").exists()


def test_a_stream_without_files_is_empty_and_leaves_the_session_as_it_was(
    session, tmp_path
):
    (tmp_path / "supply_records.parquet").mkdir()
    assert supply.stream_daily_coverage(session, str(tmp_path)).isEmpty()
    assert all(session.conf.get(key, None) is None for key in STATE_SETTINGS)

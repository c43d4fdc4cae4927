"""Tests that incremental and streaming jobs produce the same tables after any interruption."""

import random
from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from taxiway import incremental, plans, streaming
from taxiway.crosscheck import get_job_sql
from taxiway.incremental.progress import OutOfOrderError
from taxiway.sources import folders
from taxiway.sources.dataset import read_table, stream_table
from taxiway.sources.lake import LakeTable, ReconciliationError
from taxiway.sources.stored_table import StoredTable
from taxiway.streaming.flights import hourly_delays_job
from taxiway.streaming.incidents import IncidentFlattening
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    add_file,
    utc_timestamp,
    checkin,
    day,
    incident,
    resource,
    snapshot_row,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows_equal

STREAMED_TABLES = {
    streaming.stream_baggage_file_load: ["archivo_linea"],
    streaming.stream_counter_sessions: ["checkin"],
    streaming.stream_fee_accrual: ["checkin"],
    streaming.stream_flight_status: ["vuelo_lake"],
    streaming.stream_hourly_delays: ["vuelo"],
    streaming.stream_incident_flatten: ["incidencias"],
    streaming.stream_resource_severity: ["incidencias"],
    streaming.stream_ticket_checkin_match: ["ticket", "checkin"],
    incremental.upsert_ticket_deliveries: ["archivo_linea"],
    incremental.upsert_incident_documents: ["archivo_linea"],
    incremental.incremental_fee_revenue: ["archivo_linea"],
}


class SimulatedProcessKill(Exception):
    """Raised to simulate the process being killed."""


@pytest.fixture
def with_stops(monkeypatch) -> Callable[[Callable[[], DataFrame]], DataFrame]:
    """Return a runner that restarts a job until it completes.

    A crash is injected right after the job's first new commit to each stored table.
    """
    original_commit = StoredTable._commit
    crashed_tables = set()

    def commit_and_crash(table, kind, label, df):
        is_new_commit = label not in table.labels()
        original_commit(table, kind, label, df)
        if is_new_commit and table.folder not in crashed_tables:
            crashed_tables.add(table.folder)
            raise SimulatedProcessKill("stopped by the test")

    def run_with_restarts(job):
        crashed_tables.clear()
        while True:
            try:
                result_df = job()
            except (SimulatedProcessKill, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)
            else:
                assert crashed_tables
                return result_df

    monkeypatch.setattr(StoredTable, "_commit", commit_and_crash)
    return run_with_restarts


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_result_is_independent_of_arrival_order_and_batching(
    spark, tmp_path, with_stops, job
):
    tables = generate_edge_case_tables(seed=11)
    streamed_rows = {name: tables.pop(name) for name in STREAMED_TABLES[job]}
    data_dir = write_tables(tmp_path / "data", **tables)
    for rows in streamed_rows.values():
        random.Random(5).shuffle(rows)
    for batch in range(3):
        for name, rows in streamed_rows.items():
            add_file(data_dir, name, rows[batch::3])
        result_df = with_stops(lambda: job(spark, data_dir, str(tmp_path / "work")))
        assert_matches_sql(result_df, data_dir, get_job_sql(job))
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "work")), data_dir, get_job_sql(job)
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "later_from"),
    [
        (incremental.merge_flight_snapshots, "vuelo_lake", "fecha_snapshot", "04-20"),
        (incremental.flight_state_history, "vuelo_lake", "fecha_snapshot", "04-20"),
        (plans.daily_lake_refresh, "vuelo_lake", "fecha_snapshot", "04-20"),
        (
            incremental.incremental_fee_revenue,
            "archivo_linea",
            "fecha_entrega",
            "04-26",
        ),
    ],
)
def test_each_date_is_processed_exactly_once(
    spark, tmp_path, with_stops, job, table, column, later_from
):
    tables = generate_edge_case_tables(seed=12)
    rows = tables.pop(table)
    data_dir = write_tables(tmp_path / "data", **tables)
    for is_later in (False, True):
        add_file(
            data_dir,
            table,
            [row for row in rows if (row[column] >= day(later_from)) == is_later],
        )
        result_df = with_stops(lambda: job(spark, data_dir, str(tmp_path / "work")))
        assert_matches_sql(result_df, data_dir, get_job_sql(job))
    files_before = set((tmp_path / "work").rglob("*"))
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path / "work")), data_dir, get_job_sql(job)
    )
    assert set((tmp_path / "work").rglob("*")) == files_before


def test_running_stream_processes_new_files(spark, tmp_path):
    flights = generate_edge_case_tables(seed=13)["vuelo"]
    data_dir = write_tables(tmp_path / "data", vuelo=flights[::3])
    job = hourly_delays_job(
        stream_table(spark, data_dir, "vuelo", batch_bytes=1), str(tmp_path)
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(data_dir, "vuelo", flights[1::3])
        add_file(data_dir, "vuelo", flights[2::3])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result(), data_dir, get_job_sql(streaming.stream_hourly_delays)
    )


def test_late_snapshot_is_accepted_by_merge_but_rejected_by_history(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", vuelo_lake=[snapshot_row(1, "04-10")])
    merge_job = incremental.merge_flight_snapshots
    history_job = incremental.flight_state_history
    merge_job(spark, data_dir, str(tmp_path))
    history_job(spark, data_dir, str(tmp_path))
    add_file(
        data_dir,
        "vuelo_lake",
        [snapshot_row(n, "04-01", estado="Programado") for n in (1, 2)],
    )
    assert_matches_sql(
        merge_job(spark, data_dir, str(tmp_path)), data_dir, get_job_sql(merge_job)
    )
    with pytest.raises(OutOfOrderError):
        history_job(spark, data_dir, str(tmp_path))


def test_catalog_points_to_last_complete_snapshot_after_crash(
    spark, tmp_path, monkeypatch
):
    rows = [snapshot_row(1, "04-01"), snapshot_row(2, "04-02")]
    data_dir = write_tables(tmp_path / "data", vuelo_lake=rows)
    original_write = LakeTable.write

    def crash_on_second_date(table, flights_df, run_date, **options):
        if run_date == day("04-02"):
            raise SimulatedProcessKill
        return original_write(table, flights_df, run_date, **options)

    with monkeypatch.context() as patch, pytest.raises(SimulatedProcessKill):
        patch.setattr(LakeTable, "write", crash_on_second_date)
        plans.daily_lake_refresh(spark, data_dir, str(tmp_path), database="stopped")
    assert_rows_equal(spark.table("stopped.vuelo").select("id"), [(1,)])
    plans.daily_lake_refresh(spark, data_dir, str(tmp_path), database="stopped")
    assert_rows_equal(spark.table("stopped.vuelo").select("id"), [(2,)])


def test_catalog_is_not_updated_on_row_count_mismatch(spark, tmp_path, lose_rows):
    data_dir = write_tables(tmp_path / "data", vuelo_lake=[snapshot_row(1, "04-01")])
    plans.daily_lake_refresh(spark, data_dir, str(tmp_path), database="short")
    add_file(
        data_dir,
        "vuelo_lake",
        [snapshot_row(flight_id, "04-02") for flight_id in (2, 3)],
    )
    lose_rows()
    with pytest.raises(ReconciliationError, match="2 rows read but 1 written"):
        plans.daily_lake_refresh(spark, data_dir, str(tmp_path), database="short")
    assert_rows_equal(spark.table("short.vuelo").select("id"), [(1,)])


def test_backlog_is_fully_processed_in_bounded_micro_batches(spark, tmp_path):
    tables = generate_edge_case_tables(seed=14)
    checkins = tables.pop("checkin")
    data_dir = write_tables(tmp_path / "data", **tables)
    job = streaming.stream_fee_accrual
    for batch in range(3):
        add_file(data_dir, "checkin", checkins[batch::3])
    assert_matches_sql(
        job(spark, data_dir, str(tmp_path), batch_bytes=1), data_dir, get_job_sql(job)
    )
    assert len(list((tmp_path / "checkpoint/commits").glob("[0-9]*"))) == 4


def test_single_checkin_does_not_write_unrelated_tickets(spark, tmp_path, monkeypatch):
    def count_and_write(df, *args):
        row_counts.append(df.count())
        return original_write(df, *args)

    tables = generate_edge_case_tables(seed=14)
    tables["checkin"] = tables["checkin"][:1]
    row_counts, original_write = [], folders._write
    monkeypatch.setattr(folders, "_write", count_and_write)
    streaming.stream_fee_accrual(
        spark, write_tables(tmp_path / "data", **tables), str(tmp_path)
    )
    assert len(tables["ticket"]) > 100 and max(row_counts) == 1


def test_micro_batch_is_read_once_for_multiple_output_tables(
    spark, awkward_dir, tmp_path
):
    job = IncidentFlattening(
        stream_table(spark, awkward_dir, "incidencias"), str(tmp_path)
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == read_table(spark, awkward_dir, "incidencias").count()


def test_late_checkin_merges_two_sessions(spark, tmp_path):
    initial_checkins = [
        checkin(1, utc_timestamp("03-01 10:00")),
        checkin(2, utc_timestamp("03-01 11:00")),
    ]
    data_dir = write_tables(tmp_path / "data", checkin=initial_checkins)
    assert (
        streaming.stream_counter_sessions(spark, data_dir, str(tmp_path)).count() == 2
    )
    add_file(data_dir, "checkin", [checkin(3, utc_timestamp("03-01 10:30"), bags=True)])
    assert_rows_equal(
        streaming.stream_counter_sessions(spark, data_dir, str(tmp_path)),
        [("C1", utc_timestamp("03-01 10:00"), utc_timestamp("03-01 11:00"), 3, 1)],
    )


def test_backfill_overwrites_dates_even_when_result_is_empty(spark, tmp_path):
    def run_backfill(dataset_name, documents, start_date, end_date):
        data_dir = write_tables(
            tmp_path / dataset_name, incidencias=documents, recursos=[resource(1)]
        )
        return incremental.backfill_resource_ranking(
            spark,
            data_dir,
            str(tmp_path / "work"),
            first_day=day(start_date),
            last_day=day(end_date),
        ).select("fecha", "severidad_ponderada")

    run_backfill("before", [incident(1, "03-09", resources=[1])], "03-10", "03-13")
    corrected_incidents = [incident(1, "03-12", resources=[1], gravedad="Alta")]
    assert_rows_equal(
        run_backfill("after", corrected_incidents, "03-11", "03-12"),
        [(day("03-10"), 1), (day("03-12"), 3), (day("03-13"), 1)],
    )

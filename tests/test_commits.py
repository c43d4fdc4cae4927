"""Test snapshot commits on storage with non-atomic, copy-based renames, and ingest consistency."""

import itertools
import json
import shutil
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, from_json, udf

from taxiway.plans import ingest
from taxiway.plans.ingest import IngestRun
from taxiway.schemas import INCIDENTS, TABLES, get_system_tables
from taxiway.sources import folders
from taxiway.sources.commits import Commit, ConcurrentCommitError, list_committed_files
from taxiway.sources.folders import ForeignFilesError
from taxiway.sources.lake import LakeTable, ReconciliationError
from taxiway.transforms import documents
from tests.builders import (
    utc_timestamp,
    checkin,
    day,
    flight,
    make_df,
    incident,
    resource,
)
from tests.compare import assert_rows_equal, collect_rows


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def dying_at(monkeypatch, is_fatal):
    """Simulate a crash midway through the first storage operation that matches ``is_fatal``.

    That operation is left incomplete, and no later operation runs.
    """
    crashed = []

    def partial_copy(source, target):
        Path(target).parent.mkdir(parents=True, exist_ok=True)
        if Path(source).is_dir():
            shutil.copytree(source, target)
        else:
            partial_write(target, Path(source).read_text())

    def partial_write(path, text):
        if text:
            Path(path).parent.mkdir(parents=True, exist_ok=True)
            Path(path).write_text(text[: len(text) // 2])

    def inject_fault(name, partial_op):
        original_op = getattr(folders, name)

        def faulty_op(spark, *args):
            if not crashed and is_fatal(*args):
                crashed.append(partial_op(*args))
            if crashed:
                raise SimulatedCrash
            original_op(spark, *args)

        patch.setattr(folders, name, faulty_op)

    with monkeypatch.context() as patch, suppress(SimulatedCrash):
        inject_fault("move", partial_copy)
        inject_fault("write_text", partial_write)
        inject_fault("remove_own", lambda path: None)
        yield crashed


class TestCommit:
    def publish(self, spark, root, versions):
        with Commit(spark, str(root)) as commit:
            for name, version in versions.items():
                if version is None:
                    commit.withdraw(f"{root}/{name}", f"{root}/_reruns")
                    continue
                staging_dir = Path(commit.new_draft())
                staging_dir.mkdir(parents=True)
                for part in "01":
                    (staging_dir / f"part-{part}-{staging_dir.name}").write_text(
                        version
                    )
                commit.replace(f"{root}/{name}", str(staging_dir), f"{root}/_reruns")

    def seen(self, spark, root, name):
        files = list_committed_files(spark, str(root), f"{root}/{name}")
        if files is None:
            return None
        first, second = ((root / name / file).read_text() for file in files)
        assert first == second
        return first

    def test_commit_is_atomic_after_crash_at_any_step(
        self, spark, tmp_path, monkeypatch
    ):
        old_versions = {"replaced": "old", "added": None, "withdrawn": "old"}
        new_versions = {"replaced": "new", "added": "new", "withdrawn": None}
        retry_versions = dict.fromkeys(old_versions, "again")
        outcomes = []
        for crash_step in itertools.count():
            root, steps, retry_steps = (
                tmp_path / str(crash_step),
                itertools.count(),
                itertools.count(),
            )
            self.publish(spark, root, old_versions)
            with dying_at(monkeypatch, lambda *_: next(steps) == crash_step) as crashed:
                self.publish(spark, root, new_versions)
            outcomes.append(
                {name: self.seen(spark, root, name) for name in old_versions}
            )

            with dying_at(monkeypatch, lambda *_: next(retry_steps) == 1):
                self.publish(spark, root, retry_versions)
            assert {
                name: self.seen(spark, root, name) for name in old_versions
            } == outcomes[-1]

            self.publish(spark, root, retry_versions)
            for name in old_versions:
                contents = sorted(
                    path.read_text() for path in (root / name).glob("[!.]*")
                )
                assert contents == ["", "again", "again"]
            archived = [
                path.read_text() for path in root.glob("_reruns/*/replaced/part-*")
            ]
            assert archived.count("old") == 4
            if not crashed:
                break
        commit_point = outcomes.index(new_versions)
        assert commit_point > 5 and outcomes == [old_versions] * commit_point + [
            new_versions
        ] * (len(outcomes) - commit_point)

    def test_conflicting_commit_fails_and_preserves_concurrent_commit(
        self, spark, tmp_path, monkeypatch
    ):
        def begin_with_concurrent_commit(commit, swap):
            original_begin(commit, swap)
            monkeypatch.undo()
            self.publish(spark, tmp_path, {"table": "second"})

        original_begin = Commit._begin
        monkeypatch.setattr(Commit, "_begin", begin_with_concurrent_commit)
        with pytest.raises(ConcurrentCommitError):
            self.publish(spark, tmp_path, {"table": "first"})
        assert self.seen(spark, tmp_path, "table") == "second"

    def test_foreign_files_are_not_overwritten(self, spark, tmp_path):
        (tmp_path / "table").mkdir()
        (tmp_path / "table/notes.txt").write_text("keep me")
        with pytest.raises(ForeignFilesError):
            self.publish(spark, tmp_path, {"table": "new"})
        assert [path.name for path in (tmp_path / "table").iterdir()] == ["notes.txt"]


@pytest.mark.parametrize(
    ("stop_at", "expected"), [("04-02/part-", "2"), ("/replaced/", "3")]
)
def test_snapshot_stays_consistent_after_interrupted_copy(
    spark, tmp_path, monkeypatch, stop_at, expected
):
    def write_snapshot(flight_id, date):
        table.write(
            make_df(spark, "vuelo", [flight(flight_id)] * 6).repartition(3), day(date)
        )

    def read_latest_ids():
        return table.read(table.date_as_of(day("04-30"))).select("id")

    table = LakeTable(spark, str(tmp_path), "ms2", "vuelo")
    write_snapshot(1, "04-01")
    write_snapshot(2, "04-02")
    with dying_at(monkeypatch, lambda _, target="": stop_at in target) as crashed:
        write_snapshot(3, "04-02")
    assert crashed
    assert_rows_equal(read_latest_ids(), [(expected,)] * 6)
    write_snapshot(4, "04-02")
    assert_rows_equal(read_latest_ids(), [("4",)] * 6)
    assert_rows_equal(
        spark.read.csv(table.folder(day("04-02")), header=True).select("id"),
        [("4",)] * 6,
    )


class TestConsistentIngest:
    def sizes(self, spark, root):
        tables = [
            LakeTable(spark, str(root), "ms3", table.name)
            for table in get_system_tables("ms3")
        ]
        return [table.read(day("04-25")).count() for table in tables]

    def collections(self, spark, count):
        incidents = [
            incident(n, resources=[1, None, 2], flights=[n]) for n in range(count)
        ]
        assignments = [{"vuelo_id": 1, "recurso_id": 1}] * count
        return {
            "recursos": make_df(spark, "recursos", list(map(resource, range(count)))),
            "incidencias": make_df(spark, "incidencias", incidents),
            "asignaciones": make_df(spark, "asignaciones", assignments),
        }

    def live(self, spark, log_path, rows, schema):
        """Return a source that logs each read and yields one more copy of its rows every time."""

        def read_source(_):
            with open(log_path, "a") as file:
                file.write("x")
                return [json.dumps(row, default=str) for row in rows] * file.tell()

        json_col = explode(udf(read_source, "array<string>").asNondeterministic()("id"))
        parsed_col = from_json("col", schema).alias("row")
        return (
            spark.range(0, 1, 1, 1).select(json_col).select(parsed_col).select("row.*")
        )

    def test_each_table_and_collection_is_read_once(self, spark, tmp_path):
        run = IngestRun(day("04-25"), str(tmp_path))
        rows = [
            incident(1, resources=[1, 2], flights=[3]),
            incident(2, gravedad=None, flights=[4]),
        ]
        incidents_df = self.live(spark, f"{tmp_path}/a.log", rows, INCIDENTS.schema)
        assert_rows_equal(
            ingest.ingest_infrastructure(
                spark, {"incidencias": incidents_df}, run
            ).drop("ruta"),
            [
                ("incidencia", 2, 1, 1),
                ("incidencia_afecta_recurso", 2, 1, 2),
                ("incidencia_retrasa_vuelo", 2, 1, 1),
            ],
        )
        rows = [checkin(1, utc_timestamp("04-25"))]
        schema = TABLES["checkin"].schema
        checkins_df = self.live(spark, f"{tmp_path}/b.log", rows, schema)
        manifest_df = ingest.ingest_passengers(spark, {"checkin": checkins_df}, run)
        assert collect_rows(manifest_df.select("filas_escritas")) == [(1,)]
        assert [path.read_text() for path in tmp_path.glob("*.log")] == ["x", "x"]

    def test_missing_link_row_aborts_commit_for_all_tables(
        self, spark, tmp_path, monkeypatch
    ):
        def build_lossy_links(incidents, distinct):
            return documents.flight_links(incidents).filter("id_vuelo > 0")

        run = IngestRun(day("04-25"), str(tmp_path))
        ingest.ingest_infrastructure(spark, self.collections(spark, 1), run)
        monkeypatch.setitem(
            documents.LINK_TABLES, documents.FLIGHT_LINKS, build_lossy_links
        )
        with pytest.raises(
            ReconciliationError, match="retrasa_vuelo: 3 rows read but 2 written"
        ):
            ingest.ingest_infrastructure(spark, self.collections(spark, 3), run)
        assert self.sizes(spark, tmp_path) == [1, 1, 2, 1, 1]
        assert not list(tmp_path.glob("_reruns/_drafts/*"))

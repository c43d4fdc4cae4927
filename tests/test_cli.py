"""End-to-end CLI tests, from generated files to reports via both pipeline paths."""

import pyarrow.parquet as pq
import pytest

from taxiway import cli
from tests.compare import collect_rows


@pytest.fixture
def run(spark):
    def run_command(command_line: str) -> list[tuple]:
        args = cli.build_parser().parse_args(command_line.split())
        return collect_rows(args.command(spark, args))

    return run_command


def test_main_prints_or_saves_result(spark, monkeypatch, capsys, awkward_dir, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    monkeypatch.setattr(cli, "clear_scratch", lambda session: None)
    job_args = [
        "run",
        "peak_hour_delays",
        "--data",
        awkward_dir,
        "--zone",
        "America/Lima",
    ]
    cli.main(job_args)
    assert "NO PUNTA" in capsys.readouterr().out
    cli.main(["--save", str(tmp_path / "result"), *job_args])
    assert pq.read_table(tmp_path / "result").num_rows > 0

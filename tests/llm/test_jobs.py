"""Tests for the LLM jobs: reference SQL, empty inputs, task serialization and the CLI."""

import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer

from taxiway.crosscheck import has_sql, get_job_sql
from taxiway.llm import __main__ as command_line
from taxiway.llm.jobs import JOBS
from taxiway.session import map_concurrently
from tests.compare import assert_matches_sql
from tests.llm.corpora import document_rows, write_corpus


@pytest.mark.parametrize("job", list(filter(has_sql, JOBS.values())))
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, get_job_sql(job))


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    results = map_concurrently(
        spark, lambda job: job(spark, data_dir).collect(), JOBS.values()
    )
    assert results == [[]] * 13


def test_task_code_unpickles_without_library_installed(spark, monkeypatch, tmp_path):
    def spy_dumps(serializer, obj):
        payloads.append(data := dumps(serializer, obj))
        return data

    payloads = []
    dumps = CloudPickleSerializer.dumps
    data_dir = write_corpus(tmp_path)
    monkeypatch.setattr(CloudPickleSerializer, "dumps", spy_dumps)
    map_concurrently(spark, lambda job: job(spark, data_dir), JOBS.values())
    # Unpickle in a subprocess that cannot import the library. Broadcast variables are stubbed
    # with their IDs.
    unpickle_script = (
        "import pickle, sys; sys.modules['taxiway'] = None\n"
        "from pyspark.core import broadcast; broadcast._from_id = int\n"
        f"for _ in range({len(payloads)}): pickle.load(sys.stdin.buffer)"
    )
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=b"".join(payloads), check=True
    )
    assert len(payloads) > len(JOBS)


def test_cli_saves_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    monkeypatch.setattr(command_line, "clear_scratch", lambda session: None)
    data_dir = write_corpus(
        tmp_path, documents=document_rows({1: "All rights reserved."})
    )
    command_line.main(
        ["license_scan", "--data", data_dir, "--save", f"{tmp_path}/result"]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").first().license_family == "proprietary"
    )

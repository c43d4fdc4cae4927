"""Test that every job with a reference SQL query returns exactly what DuckDB computes."""

import inspect

import pytest

from taxiway import analytics, transforms
from taxiway.crosscheck import has_sql, get_job_sql
from taxiway.jobs import JOBS
from taxiway.session import map_concurrently
from tests.compare import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


def run(spark, job, data_dir, label):
    """Run a job, using a separate database per dataset if the job uses the catalog."""
    uses_catalog = "database" in inspect.signature(job).parameters
    return job(
        spark,
        data_dir,
        **({"database": f"{job.__name__}_{label}"} if uses_catalog else {}),
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, name, sample_dir, awkward_dir, empty_dir):
    datasets = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_dataset(label):
        result_df = run(spark, JOBS[name], datasets[label], label)
        assert_matches_sql(result_df, datasets[label], get_job_sql(JOBS[name]))

    map_concurrently(spark, check_dataset, datasets)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_has_same_schema_on_edge_case_and_empty_data(
    spark, name, awkward_dir, empty_dir
):
    def get_output_dtypes(dataset):
        label, data_dir = dataset
        result_df = run(spark, JOBS[name], data_dir, label)
        result_df.toArrow()
        return result_df.dtypes

    edge_case_dtypes, empty_dtypes = map_concurrently(
        spark, get_output_dtypes, [("awkward", awkward_dir), ("empty", empty_dir)]
    )
    assert edge_case_dtypes == empty_dtypes


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        transforms.number_flights_per_airline,
        analytics.aircraft_delay_chains,
        analytics.crew_duty_periods,
        analytics.passenger_connections,
        analytics.incident_knock_on_reach,
        analytics.resource_availability,
        analytics.flights_exposed_to_incidents,
    ],
)
def test_job_matches_reference_sql_when_hot_keys_span_multiple_blocks(
    spark, job, awkward_dir
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, get_job_sql(job))

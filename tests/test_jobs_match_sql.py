"""Test every standard job against its reference SQL query."""

import pytest

from dockwatch import plans
from dockwatch.analytics.neighbours import find_nearest_stocked
from dockwatch.operators import proximity, register
from dockwatch.plans import sql
from dockwatch.sources.dataset import read_tables
from tests.sql_support import assert_matches_sql

JOBS = plans.catalogue()


@pytest.mark.parametrize("job", sql.list_sql_jobs())
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(JOBS[job](spark, data_dir), data_dir, sql.get_job_sql(job))


@pytest.mark.parametrize("job", ["capacity_mismatch_audit", "neighbour_co_runouts"])
def test_job_matches_sql_without_broadcast_joins(
    spark, awkward_data, no_broadcasts, job
):
    assert_matches_sql(
        JOBS[job](spark, awkward_data), awkward_data, sql.get_job_sql(job)
    )


def test_nearest_station_matches_sql_with_expanding_search_radius(
    spark, data_dir, no_broadcasts
):
    readings, register_df = read_tables(spark, data_dir, "readings", "station_register")
    positions_df = proximity.with_first_radius(
        register.get_latest_positions(register_df), 500, crowd=1
    )
    assert positions_df.select("first_radius").distinct().count() > 1
    actual = find_nearest_stocked(readings, register_df, crowd=1)
    assert_matches_sql(actual, data_dir, sql.get_job_sql("nearest_stocked_station"))


@pytest.mark.parametrize("job", JOBS)
def test_job_runs_on_empty_tables(spark, empty_data, job):
    expected_row_counts = {"count_runout_stations": 1, "network_slot_rates": 168}
    assert len(JOBS[job](spark, empty_data).collect()) == expected_row_counts.get(
        job, 0
    )

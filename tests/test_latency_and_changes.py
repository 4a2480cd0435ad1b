"""Waits for good payloads on small rows built here, and changes between two listings."""

import datetime as dt
import json

import pytest

from agrolake.plans import catalog_jobs, load_sql, weather_jobs

GOOD = json.dumps({"hourly": {"time": [], "temperature_2m": [], "relative_humidity_2m": [], "soil_temperature_0cm": [],
                              "soil_moisture_0_to_1cm": []}})


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_changes_match_sql(spark, same_rows, request, which):
    tables_dir = request.getfixturevalue(which)
    same_rows(catalog_jobs.catalog_tree_diff(spark, tables_dir), load_sql("catalog_tree_diff"), tables_dir)


def test_waits_and_failed_attempts(spark):
    at = dt.datetime(2030, 1, 1, 23, 59)
    later = [at + dt.timedelta(seconds=s) for s in (0, 90.5, 600)]
    schema = "response_id long, first_response_id long, sensor_id string, fetched_at timestamp_ntz, status_code int, body string"
    log = spark.createDataFrame([(1, None, "S", at, 500, None), (1, None, "S", at, 500, None), (2, None, "S", at, 200, GOOD),
                                 (3, None, "S", at, None, None)], schema)
    retries = spark.createDataFrame([(10, 1, "S", later[1], 200, GOOD), (10, 1, "S", later[1], 200, GOOD), (11, 1, "S", later[2], 500, None),
                                     (12, 3, "S", later[1], 200, "{}"), (13, 99, "S", later[1], 200, GOOD),
                                     (14, None, "S", later[1], 200, GOOD), (15, None, "S", later[2], 500, None)], schema)
    got = [tuple(r) for r in weather_jobs.response_latency(log, retries).collect()]
    assert got == [("S", dt.date(2030, 1, 1), 3, 1, 1, 3, 45.25)]

"""A fetch run from the sites to the handoff, against what a made-up API answers."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from agrolake.plans import fetch_jobs, weather_jobs
from agrolake.sources.handoff import handoff_csv_read, sensor_csv_write

SITES = "sensor_id string, site_name string, latitude double, longitude double, elevation_m double, registered_at timestamp_ntz"
MEASURES = ("temperature_2m", "relative_humidity_2m", "soil_temperature_0cm", "soil_moisture_0_to_1cm")


@pytest.fixture()
def api():
    def answer(url):
        """Made-up answers: two hours whose values tell the site apart, an error page, or a broken connection."""
        if "latitude=3" in url:
            return 500, "<h1>made-up failure</h1>"
        if "latitude=4" in url:
            raise ConnectionError("made-up reset")
        base = 10.0 if "latitude=1" in url else 20.0
        hourly = {m: [base + i, None if i else base] for i, m in enumerate(MEASURES)}
        return 200, json.dumps({"hourly": {"time": ["2030-01-01T00:00", "2030-01-01T01:00"], **hourly}})
    return answer


def test_run_hands_off_what_the_api_answered(spark, scratch_dir, api):
    sites = spark.createDataFrame([(f"S{i}", "made-up", float(i), 5.0, 0.0, dt.datetime(2029, 1, 1)) for i in (1, 2, 3, 4)], SITES)
    found = fetch_jobs.sensor_fetch_run(spark, sites, api, scratch_dir + "/run")
    columns = ["sensor_id", "timestamp", "air_temperature", "air_humidity", "soil_temperature", "soil_moisture"]
    expected = [row for s, b in (("S1", 10.0), ("S2", 20.0)) for row in [
        (s, "2030-01-01T00:00", b, b + 1, b + 2, b + 3), (s, "2030-01-01T01:00", b, None, None, None)]]
    assert sorted(map(tuple, found.select(columns).collect())) == sorted(expected)
    assert all(6 <= r.soil_ph <= 7 for r in found.collect())
    handed = handoff_csv_read(spark, scratch_dir + "/run/ingest/sensor_data.csv", "sensor")
    written = found.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz")).select(handed.columns)
    assert sorted(map(str, handed.collect())) == sorted(map(str, written.collect()))
    failed = spark.read.parquet(scratch_dir + "/run/ingest/failed").orderBy("sensor_id").collect()
    assert [(r.sensor_id, r.status_code, r.reason, r.error) for r in failed] == [
        ("S3", 500, "status", None), ("S4", None, "transport", "ConnectionError: made-up reset")]


def test_a_run_without_readings_keeps_the_earlier_handoff(spark, scratch_dir, api):
    log = spark.createDataFrame([(1, "S1", dt.datetime(2030, 1, 1), *api("latitude=1"), None),
                                 (2, "S3", dt.datetime(2030, 1, 2), *api("latitude=3"), None)],
                                "response_id long, sensor_id string, fetched_at timestamp_ntz, status_code int, body string, error string")
    assert weather_jobs.run_sensor_ingest(spark, log, scratch_dir + "/out").n_readings == 2
    before = sorted(glob.glob(scratch_dir + "/out/sensor_data.csv/*.csv"))
    run = weather_jobs.run_sensor_ingest(spark, log.filter("response_id = 2"), scratch_dir + "/out")
    assert (run.n_readings, run.n_failed, run.csv_path) == (0, 1, None)
    assert sorted(glob.glob(scratch_dir + "/out/sensor_data.csv/*.csv")) == before != []
    for _ in range(2):  # archiving the same log again adds nothing
        weather_jobs.archive_responses(spark, log, scratch_dir + "/log")
        assert spark.read.parquet(scratch_dir + "/log").count() == 2


def test_a_handoff_with_columns_in_another_order_is_rejected(spark, scratch_dir, sf_dir):
    rows = spark.read.parquet(sf_dir + "/sensor_readings.parquet").limit(5)
    sensor_csv_write(rows, scratch_dir + "/right")
    assert len(handoff_csv_read(spark, scratch_dir + "/right", "sensor").collect()) == 5
    rows.select("sensor_id", "timestamp", "air_temperature", "air_humidity", "soil_temperature", "soil_moisture", "soil_ph") \
        .write.option("header", True).csv(scratch_dir + "/wrong")
    with pytest.raises(Exception, match="header"):
        handoff_csv_read(spark, scratch_dir + "/wrong", "sensor").collect()

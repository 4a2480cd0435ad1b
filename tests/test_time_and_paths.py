"""Hours don't depend on the session's time zone, nor folders on odd characters in their names."""

import pytest
from pyspark.sql import functions as F

from agrolake.functions.paths import folder_path
from agrolake.plans import readings_jobs

ZONES = ["UTC", "Europe/Paris"]


@pytest.fixture()
def clock_change(spark, scratch_dir):
    """Readings of a whole day on which clocks in Paris skip an hour."""
    rows = [(f"2030-03-31T{h:02d}:00", "S1", 1.0, 50.0, 2.0, 0.1, 6.5, "f1") for h in range(24)]
    (spark.createDataFrame(rows, "timestamp string, sensor_id string, air_temperature double, air_humidity double, "
                                 "soil_temperature double, soil_moisture double, soil_ph double, source_file string")
     .withColumn("exported_at", F.lit("2030-04-01 00:00:00").cast("timestamp_ntz")).write.parquet(scratch_dir + "/sensor_readings.parquet"))
    yield scratch_dir
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_whole_day_has_no_gap_and_one_ph(spark, clock_change):
    seen = []
    for zone in ZONES:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert readings_jobs.hour_gaps(spark, clock_change).count() == 0
        seen.append(sorted(r["soil_ph"] for r in readings_jobs.soil_ph_placeholder(spark, clock_change).collect()))
    assert seen[0] == seen[1]


def test_folder_path_keeps_line_ends(spark):
    paths = ["a\u2028b/c/d.jpg", "a\u0085/d.jpg", "a\nb/d.jpg", "d.jpg", "a/b/"]
    got = [r[0] for r in spark.createDataFrame([(p,) for p in paths], "p string").select(folder_path(F.col("p"))).collect()]
    assert got == ["a\u2028b/c", "a\u0085", "a\nb", "", "a/b"]

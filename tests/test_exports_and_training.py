"""Reports, exports and the image store against SQL, and a disease model on made-up leaves."""

import datetime as dt
import glob
import random

import pytest

from agrolake.plans import image_training, readings_exports, weather_jobs

SENSOR_SCHEMA = ("timestamp string, sensor_id string, air_temperature double, air_humidity double, soil_temperature double, "
                 "soil_moisture double, soil_ph double")


def test_monthly_files_have_headers_and_a_folder_per_sensor(spark, scratch_dir):
    spark.createDataFrame([(f"2030-0{m}-01T00:00", s, 1.0, 61.0, None, 0.1, 6.5, "f", dt.datetime(2030, 3, 1)) for m in (1, 2) for s in ("s1", "S1")],
                          "timestamp string, sensor_id string, air_temperature double, air_humidity double, soil_temperature double, "
                          "soil_moisture double, soil_ph double, source_file string, exported_at timestamp_ntz") \
        .write.parquet(scratch_dir + "/sensor_readings.parquet")
    readings_exports.sensor_monthly_export(spark, scratch_dir, scratch_dir + "/out")
    files = glob.glob(scratch_dir + "/out/sensor=*/month=*/*.csv")
    assert len(files) == 4 and len({f.split("sensor=")[1].split("/")[0] for f in files}) == 2
    with open(glob.glob(scratch_dir + "/out/sensor=S1/month=2030-01/*.csv")[0]) as file:
        assert file.read().splitlines() == [
            "timestamp,sensor_id,air_temperature,air_humidity,soil_temperature,soil_moisture,soil_ph", "2030-01-01T00:00,S1,1.0,61,,0.1,6.5"]


def test_names_of_folders_play_no_part_in_reading_monthly_files(spark, scratch_dir):
    rows = spark.createDataFrame([("2030-01-01T00:00", "s1", 1.0, 61.0, None, 0.1, 6.5)], SENSOR_SCHEMA)
    readings_exports.monthly_csv_write(rows, scratch_dir + "/months/sensors")
    readings_exports.monthly_csv_write(rows, scratch_dir + "/months/year=2030/sensors")
    assert [tuple(r) for r in readings_exports.monthly_csv_read(spark, scratch_dir + "/months").collect()] == [tuple(rows.first())] * 2


def test_forecasts_meet_the_latest_report(spark):
    day = dt.datetime(2030, 1, 2, 12)
    calls = [(1, day, day + dt.timedelta(hours=13), 10.0), (2, day, day + dt.timedelta(hours=13), 14.0),  # forecasts for the next day
             (3, day + dt.timedelta(days=2), day + dt.timedelta(hours=13), 11.0), (4, day + dt.timedelta(days=2), day + dt.timedelta(hours=13), 12.0),
             (5, day, day + dt.timedelta(days=9), 1.0)]  # never reported
    rows = spark.createDataFrame([("S", *c) for c in calls],
                                 "sensor_id string, response_id long, fetched_at timestamp_ntz, hour timestamp_ntz, air_temperature double")
    assert [tuple(r) for r in weather_jobs.forecast_errors(rows).collect()] == [("S", 1, 2, 12.0, 12.0, 2.0)]


def test_disease_model_tells_marks_apart(spark, scratch_dir):
    # Made-up leaves: green pixels under uneven light, with marks of one colour per disease.
    draw, files, thumbs = random.Random(5), [], []
    marks = {"Rust": (180, 80, 30), "Mildew": (200, 200, 200), "healthy": (40, 120, 40)}
    for i in range(300):
        disease = list(marks)[i % 3]
        path = f"/data/plant_images/Olive___{disease}/{i}.jpg"
        light = draw.uniform(0.5, 1.2)
        pixels = [int(light * c) for _ in range(64) for c in (marks[disease] if draw.random() < 0.3 else (40, 120, 40))]
        files.append((path, 1, dt.datetime(2030, 1, 1)))
        thumbs.append((path, 8, 8, 3, pixels) if i else (path, None, None, None, None))
    spark.createDataFrame(files, "file_path string, size_bytes long, modified_at timestamp_ntz").write.parquet(scratch_dir + "/image_files.parquet")
    spark.createDataFrame(thumbs, "file_path string, width int, height int, channels int, pixels array<int>") \
        .write.parquet(scratch_dir + "/image_thumbnails.parquet")
    report = image_training.disease_model_training(spark, scratch_dir, scratch_dir + "/model").collect()
    assert {r.dataset_split for r in report} == {"validation", "test"} and all(r.split_accuracy > 0.9 for r in report)
    assert spark.read.parquet(scratch_dir + "/model/store/missing").count() == 1

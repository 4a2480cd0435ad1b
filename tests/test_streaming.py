"""Per-batch upsert of the current-readings table, on small rows built here."""

import datetime as dt
import os

from agrolake.streaming.readings import daily_summary_stream, read_current, upsert_latest

SCHEMA = ("timestamp string, sensor_id string, air_temperature double, air_humidity double, "
          "soil_temperature double, soil_moisture double, soil_ph double, source_file string, "
          "exported_at timestamp_ntz")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_keeps_newest_export(spark, scratch_dir):
    table = scratch_dir + "/current"
    t0, t1, t2 = (dt.datetime(2030, 1, d) for d in (5, 6, 7))
    upsert_latest(_rows(spark, [("2030-01-01T00:00", "S1", 1.0, 50.0, None, 0.1, 6.5, "f1", t1),
                                ("2030-01-01T01:00", "S1", 2.0, 51.0, None, 0.1, 6.6, "f1", t1)]), table, f"{table}-merged/0")
    # A late file older than the current winner changes nothing; its sensor id
    # carries spaces and its hour the other text form.
    upsert_latest(_rows(spark, [("2030-01-01 00:00:00", " S1 ", 9.0, 9.0, 9.0, 0.9, 6.9, "f0", t0)]), table, f"{table}-merged/1")
    # A newer file replaces the hour it covers, nulls included.
    upsert_latest(_rows(spark, [("2030-01-01T01:00", "S1", None, 60.0, 3.0, 0.2, 6.1, "f2", t2)]), table, f"{table}-merged/2")
    # Replaying the same batch leaves the table as it was.
    upsert_latest(_rows(spark, [("2030-01-01T01:00", "S1", None, 60.0, 3.0, 0.2, 6.1, "f2", t2)]), table, f"{table}-merged/3")
    got = sorted((r["hour"], r["air_temperature"], r["source_file"]) for r in read_current(spark, table).collect())
    assert got == [(dt.datetime(2030, 1, 1, 0), 1.0, "f1"), (dt.datetime(2030, 1, 1, 1), None, "f2")]


def test_replay_restores_a_day_lost_while_it_was_replaced(spark, scratch_dir):
    table, merged = scratch_dir + "/current", scratch_dir + "/merged"
    stamp = dt.datetime(2030, 1, 5)
    upsert_latest(_rows(spark, [("2030-01-01T00:00", "S1", 1.0, 50.0, None, 0.1, 6.5, "f1", stamp)]), table, merged + "/0")
    late = _rows(spark, [("2030-01-01T01:00", "S1", 2.0, 51.0, None, 0.1, 6.6, "f2", stamp)])
    upsert_latest(late, table, merged + "/1")
    # The job stops after the old day was deleted and before the new one is in place.
    os.rename(table + "/day=2030-01-01", scratch_dir + "/gone")
    upsert_latest(late, table, merged + "/1")
    assert sorted(r["hour"].hour for r in read_current(spark, table).collect()) == [0, 1]


def test_streams_resume_with_all_rows(spark, scratch_dir):
    stamp = dt.datetime(2030, 1, 5)
    source, table = scratch_dir + "/in", scratch_dir + "/current"
    for hour in range(3):
        _rows(spark, [(f"2030-01-01T0{hour}:00", "S1", 1.0 * hour, 50.0, None, 0.1, 6.5, "f1", stamp)]).write.mode("append").parquet(source)
        rows = spark.readStream.schema(SCHEMA).parquet(source)
        daily_summary_stream(rows, table, scratch_dir + "/summary", scratch_dir + "/checkpoint").awaitTermination()
    assert read_current(spark, table).count() == 3
    assert [tuple(r) for r in spark.read.parquet(scratch_dir + "/summary").select("n_hours", "max_air_temperature").collect()] == [(3, 2.0)]

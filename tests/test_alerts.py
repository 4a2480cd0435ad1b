"""Alerts for silent sensors, from small streams built here."""

import datetime as dt

from agrolake.streaming.alerts import read_silences, silent_sensor_stream

SCHEMA = "sensor_id string, exported_at timestamp_ntz"


def day(n):
    return dt.datetime(2030, 1, 1) + dt.timedelta(days=n)


def test_late_reports_split_shorten_and_end_silences(spark, scratch_dir):
    source, table = scratch_dir + "/in", scratch_dir + "/alerts"
    found = []
    for batch in ([("A", 0), ("B", 0), ("B", 7)],              # exactly a week is no silence
                  [("B", 14), (" A ", 0)],                     # A is silent
                  [("A", 30), ("B", 21), ("B", 28)],           # A resumes
                  [("A", 15), ("A", 15)],                      # late: splits the silence
                  [("A", 5), ("A", 10), ("A", 22), ("C", 2)]):  # late: removes one half and shortens the other
        spark.createDataFrame([(s, day(n)) for s, n in batch], SCHEMA).write.mode("append").parquet(source)
        silent_sensor_stream(spark.readStream.schema(SCHEMA).parquet(source), table, scratch_dir + "/checkpoint").awaitTermination()
        rows = read_silences(spark, table).collect()
        assert all(r.alert_at == r.last_report + dt.timedelta(days=7) for r in rows)
        found.append({(r.sensor_id, (r.last_report - day(0)).days, r.resumed_at and (r.resumed_at - day(0)).days) for r in rows})
    assert found == [set(), {("A", 0, None)}, {("A", 0, 30)}, {("A", 0, 15), ("A", 15, 30)}, {("A", 22, 30), ("C", 2, None)}]
    raised = spark.read.parquet(table + "/raised").orderBy("batch", "sensor_id").collect()
    assert [(r.batch, r.sensor_id, r.last_report, r.resumed_at) for r in raised] == [
        (1, "A", day(0), None), (3, "A", day(15), day(30)), (4, "A", day(22), day(30)), (4, "C", day(2), None)]

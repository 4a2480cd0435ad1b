"""Handoff-readings jobs against the SQL statement of their results, and the
approximate jobs against exact answers within their stated error."""

import math
import pathlib

import pytest
from pyspark.sql import functions as F

from agrolake.plans import load_sql, readings_jobs
from agrolake.sources import day_tables

from sql_rows import duck_rows

JOBS = ["export_latest_readings", "sensor_daily_summary", "sensor_coverage", "hour_gaps",
        "duplicate_export_loads", "soil_ph_placeholder", "handoff_vs_api_diff"]


def test_history_takes_responses_that_come_later(spark, sf_dir, scratch_dir):
    exports, log = readings_jobs.readings(spark, sf_dir), readings_jobs.responses(spark, sf_dir)
    at_once = readings_jobs.merge_history(exports, log, scratch_dir + "/at_once")
    path, early = scratch_dir + "/history", log.filter("response_id % 3 > 0")
    readings_jobs.merge_history(exports, early, path)
    late = log.filter("response_id % 3 = 0")
    grown = readings_jobs.merge_history(exports.limit(0), late, path)
    assert grown.exceptAll(at_once).count() == at_once.exceptAll(grown).count() == 0
    # No hour at all: the table stays as it is.
    same = readings_jobs.merge_history(exports.limit(0), log.limit(0), path)
    assert same.exceptAll(at_once).count() == at_once.exceptAll(same).count() == 0


def test_history_survives_a_stopped_merge(spark, sf_dir, scratch_dir, monkeypatch):
    exports, log = readings_jobs.readings(spark, sf_dir), readings_jobs.responses(spark, sf_dir)
    path = scratch_dir + "/history"
    readings_jobs.merge_history(exports, log.filter("response_id % 3 > 0"), path)
    replace = day_tables.replace_days

    def stopped(rows, table_path):
        """Leaves the table as a job does that is stopped once it has emptied the days it replaces."""
        replace(rows.withColumn("sensor_id", F.lit("lost")).dropDuplicates(["day"]), table_path)
        raise KeyboardInterrupt
    monkeypatch.setattr(day_tables, "replace_days", stopped)
    with pytest.raises(KeyboardInterrupt):
        readings_jobs.merge_history(exports.limit(0), log.filter("response_id % 3 = 0"), path)
    monkeypatch.setattr(day_tables, "replace_days", replace)
    after = readings_jobs.merge_history(exports.limit(0), log.filter("response_id % 30 = 0"), path)
    at_once = readings_jobs.merge_history(exports, log, scratch_dir + "/at_once")
    assert after.exceptAll(at_once).count() == at_once.exceptAll(after).count() == 0


def test_history_leaves_other_days_alone(spark, sf_dir, scratch_dir):
    exports, log = readings_jobs.readings(spark, sf_dir), readings_jobs.responses(spark, sf_dir)
    path = scratch_dir + "/history"
    readings_jobs.merge_history(exports, log.limit(0), path)

    def files():
        return {p.parent.name: {f.name for f in p.parent.iterdir()} for p in pathlib.Path(path).glob("day=*/*.parquet")}
    before = files()
    readings_jobs.merge_history(exports.filter("timestamp like '2030-03-01%'"), log.limit(0), path)
    after = files()
    assert {day for day in before if before[day] != after[day]} == {"day=2030-03-01"}


def test_approx_daily_active_sensors_within_five_percent(spark, sf_dir):
    got = {r["day"]: r["approx_sensors"]
           for r in readings_jobs.approx_daily_active_sensors(spark, sf_dir).collect()}
    exact, _ = duck_rows(sf_dir, r"""
        SELECT CAST(CAST(timestamp AS TIMESTAMP) AS DATE) AS day,
               count(DISTINCT regexp_replace(sensor_id, '^\s+|\s+$', '', 'g')) AS n
        FROM sensor_readings GROUP BY 1""")
    assert len(got) == len(exact)
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


def test_approx_temperature_quantiles_rank_error(spark, sf_dir):
    got = readings_jobs.approx_temperature_quantiles(spark, sf_dir).collect()
    sql = load_sql("export_latest_readings")
    rows, cols = duck_rows(sf_dir, sql)
    temps = {}
    for r in rows:
        rec = dict(zip(cols, r))
        if rec["air_temperature"] is not None:
            temps.setdefault(rec["sensor_id"], []).append(rec["air_temperature"])
    assert {r["sensor_id"] for r in got} == set(temps)
    for r in got:
        sample = sorted(temps[r["sensor_id"]])
        n = len(sample)
        assert r["n"] == n
        for q, v in ((0.05, r["p05"]), (0.5, r["p50"]), (0.95, r["p95"])):
            positions = [i + 1 for i, x in enumerate(sample) if x == v]
            assert positions, (r, q)
            best = min(abs(p - q * n) for p in positions)
            assert best <= 0.01 * n + 1, (r["sensor_id"], q, v, best, n)


def test_history_deals_out_candidates_before_sorting_them(spark, sf_dir, scratch_dir, monkeypatch):
    given = []
    monkeypatch.setattr(readings_jobs, "upsert_days", lambda rows, path, *how: given.append(day_tables.latest(rows, *how)) or rows.limit(0).write.parquet(path))
    readings_jobs.merge_history(readings_jobs.readings(spark, sf_dir), readings_jobs.responses(spark, sf_dir), scratch_dir + "/history")
    plan = given[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]

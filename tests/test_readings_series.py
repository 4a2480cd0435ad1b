"""Series of readings against SQL on the stored tables, and on small rows built here."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from agrolake.operators.places import places_nearby
from agrolake.plans import load_sql, readings_series

SCHEMA = ("timestamp string, sensor_id string, air_temperature double, air_humidity double, soil_temperature double, "
          "soil_moisture double, soil_ph double, source_file string, exported_at timestamp_ntz")
JOBS = ["infection_periods", "growing_degree_days", "sensor_history_versions", "neighbour_gap_fill"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, same_rows, request, name, which):
    tables = request.getfixturevalue(which)
    same_rows(getattr(readings_series, name)(spark, tables), load_sql(name), tables)


def test_spells_run_across_midnight_and_end_at_gaps(spark):
    first = dt.datetime(2030, 1, 1, 20)
    humidity = [80, 103, 70, 75, 90, 71, 69.9, 80, 80, 80, None, 80, 80, 80]
    hours = [("S", first + dt.timedelta(hours=i), h, None if i else 4.0) for i, h in enumerate(humidity)]
    hours += [("T", first + dt.timedelta(hours=i), 99.0, 1.0) for i in (0, 1, 2, 4, 5, 6)]  # an hour is absent
    rows = spark.createDataFrame([(s, h, None if p is None else float(p), t) for s, h, p, t in hours],
                                 "sensor_id string, hour timestamp_ntz, air_humidity double, air_temperature double")
    assert [tuple(r) for r in readings_series.humid_spells(rows).collect()] == [("S", first, first + dt.timedelta(hours=5), 6, 4.0)]
    assert readings_series.humid_spells(rows, min_hours=3).count() == 5


def test_heat_sums_start_anew_each_year(spark):
    days = [(dt.date(2029, 12, 31), 12.0), (dt.date(2030, 1, 1), 11.3), (dt.date(2030, 1, 2), 4.0), (dt.date(2030, 1, 3), None),
            (dt.date(2030, 1, 4), 20.2)]
    rows = spark.createDataFrame([("S", *d) for d in days], "sensor_id string, day date, air_temperature double")
    found = readings_series.heat_sums(rows).orderBy("day").collect()
    assert [tuple(r)[2:] for r in found] == [(2.0, 2.0, 1), (1.3, 1.3, 1), (0.0, 1.3, 2), (10.2, 11.5, 3)]


def test_versions_give_the_readings_of_any_moment(spark):
    days = [dt.datetime(2030, 1, d) for d in range(1, 7)]
    values = [(days[0], "a", 1.0), (days[1], "a", 1.0), (days[2], "a", 2.0), (days[2], "b", None), (days[3], "a", None), (days[4], "a", 1.0)]
    rows = spark.createDataFrame([("2030-01-01T00:00", " S ", t, None, None, None, 6.0 + i / 10, f, at) for i, (at, f, t) in enumerate(values)] * 2, SCHEMA)
    versions = readings_series.history_versions(rows)
    found = [(r.valid_from, r.valid_to, r.air_temperature) for r in versions.orderBy("valid_from").collect()]
    assert found == [(days[0], days[2], 1.0), (days[2], days[4], None), (days[4], None, 1.0)]
    then = [readings_series.readings_as_of(versions, F.lit(d)).collect() for d in (days[0] - dt.timedelta(1), days[1], days[2], days[5])]
    assert [[r.air_temperature for r in rows] for rows in then] == [[], [1.0], [None], [1.0]]


def test_places_nearby_wrap_and_meet_at_the_pole(spark):
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), (10.0, 10.0), (10.5, 10.0)]
    found = places_nearby(spark.createDataFrame(places, "latitude double, longitude double")).collect()
    pairs = {((r.latitude, r.longitude), (r.near_latitude, r.near_longitude)) for r in found}
    assert len(found) == len(pairs) == 10
    assert (places[0], places[1]) in pairs and (places[3], places[2]) in pairs and (places[4], places[5]) not in pairs


def test_gaps_take_the_nearest_value_among_many_sensors(spark):
    """Made-up sensors at few places, so that many are equally far; the expected rows come from trying all pairs."""
    draw, first = random.Random(4), dt.datetime(2030, 1, 1, 20)
    ids = [f"S{i:02}" for i in range(40)]
    sites = {s: (34 + draw.randrange(8) / 7, 9 + draw.randrange(3) / 7) if i else (None, 9.0) for i, s in enumerate(ids)}
    rows = {(s, first + dt.timedelta(hours=h)): [None if draw.random() < 0.6 else draw.random() for _ in range(4)]
            for s in ids for h in range(60) if h in (0, 59) or draw.random() < 0.1}
    found = readings_series.fill_from_neighbours(
        spark.createDataFrame([(*k, *v) for k, v in rows.items()], "sensor_id string, hour timestamp_ntz, air_temperature double, "
                              "air_humidity double, soil_temperature double, soil_moisture double"),
        spark.createDataFrame([(s, *at) for s, at in sites.items()], "sensor_id string, latitude double, longitude double"))

    def km(a, b):
        (p, q), (r, s) = [tuple(map(math.radians, sites[x])) for x in (a, b)]
        return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))
    near = {s: sorted((km(s, o), o) for o in ids[1:] if km(s, o) <= 50) if s != ids[0] else [] for s in ids}
    expected = {}
    for s in ids:
        for hour in (first + dt.timedelta(hours=h) for h in range(60)):
            own = rows.get((s, hour), [None] * 4)
            full = [v if v is not None else next((x[m] for _, o in near[s] if (x := rows.get((o, hour))) and x[m] is not None), None)
                    for m, v in enumerate(own)]
            expected[s, hour] = (*full, sum(a is None and b is not None for a, b in zip(own, full)))
    assert {(r.sensor_id, r.hour): tuple(r)[2:] for r in found.collect()} == expected
    # What is exchanged between tasks doesn't grow with the number of pairs of sensors nearby.
    assert "near_latitude" not in found._jdf.queryExecution().optimizedPlan().toString()

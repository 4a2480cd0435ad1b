"""Operators on small rows built here, including odd ones."""

import json

import pytest
from pyspark.sql import functions as F

from agrolake.functions import keyed_draw
from agrolake.operators import catalog as cat
from agrolake.operators import payload as pl
from agrolake.sources import weather_api
from agrolake.sources.handoff import catalog_csv_write, handoff_csv_read, sensor_csv_write

LABEL_CASES = [
    ("Potato___Early_blight/a.jpg", "Potato", "Early blight"),
    ("Potato___Early_blight/b.JPG", "Potato", "Early blight"),
    ("Pepper__bell___Bacterial_spot/c.jpeg", "Pepper  bell", "Bacterial spot"),
    ("Tomato_Leaf_Mold/d.png", "Tomato_Leaf_Mold", "Unknown"),
    ("Tomato__Target_Spot/e.png", "Tomato__Target_Spot", "Unknown"),
    ("A___B___C/f.jpg", "A", "B"),
    ("A____B/g.jpg", "A", " B"),
    ("A___/h.jpg", "A", ""),
    ("A___B/sub/i.jpg", "sub", "Unknown"),
    ("j.jpg", "data", "Unknown"),
    ("Corn,_sweet___rust/k 1.jpg", "Corn, sweet", "rust"),
    ("___B/l.jpg", "", "B"),
    ("A___B/.jpg", "A", "B"),
]
NOT_IMAGES = ["A___B/n.gif", "A___B/o.jpg.bak", "A___B/pjpg"]


def test_labels_and_filter(spark):
    rows = [(f"/data/{p}",) for p, _, _ in LABEL_CASES] + [(f"/data/{p}",) for p in NOT_IMAGES]
    got = cat.image_catalog(spark.createDataFrame(rows, "file_path string"), root="/data")
    found = {r["file_path"]: (r["plant_name"], r["disease_type"]) for r in got.collect()}
    assert found == {f"/data/{p}": (a, b) for p, a, b in LABEL_CASES}


def test_keyed_draws(spark):
    keys = ["split|42|Potato___Early_blight/a.jpg", "split|42|Potato___Early_blight/b.JPG",
            "ph|42|S1|2030-03-01T00:00", "ph|42|S1|2030-03-01T01:00"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    u = keyed_draw.unit_draw(F.col("k"))
    got = df.select("k", u.alias("u"), keyed_draw.split_label(u).alias("s"),
                    keyed_draw.uniform_2dp(u).alias("ph")).collect()
    by = {r["k"]: r for r in got}
    assert by[keys[0]]["u"] == pytest.approx(0.7327490458264947) and by[keys[0]]["s"] == "validation"
    assert by[keys[1]]["u"] == pytest.approx(0.32519566430710256) and by[keys[1]]["s"] == "train"
    assert by[keys[2]]["ph"] == 6.88 and by[keys[3]]["ph"] == 6.91
    edges = spark.createDataFrame([(0.7,), (0.85,), (0.6999,)], "u double")
    assert [r[0] for r in edges.select(keyed_draw.split_label(F.col("u"))).collect()] == \
        ["validation", "test", "train"]


def test_split_ignores_partitioning(spark):
    paths = [(f"/data/F___G/img_{i}.jpg",) for i in range(500)]
    a = cat.image_catalog(spark.createDataFrame(paths, "file_path string"), root="/data")
    b = cat.image_catalog(spark.createDataFrame(paths, "file_path string").repartition(7), root="/data")
    assert sorted(a.collect()) == sorted(b.collect())


# Made-up payloads exercising each payload rule.
GOOD = {"hourly": {"time": ["2030-03-01T00:00", "2030-03-01T01:00"], "temperature_2m": [8.5, -1.0],
                   "relative_humidity_2m": [61, None], "soil_temperature_0cm": [7.2, 6.9],
                   "soil_moisture_0_to_1cm": [0.21, 0.209]}}


def _with(**changes):
    body = json.loads(json.dumps(GOOD))
    body["hourly"].update(changes)
    return json.dumps(body)


PAYLOADS = [
    (1, 200, json.dumps(GOOD), None, 2),
    (2, 200, json.dumps({**GOOD, "extra": 1, "latitude": 3}), None, 2),
    (3, 200, _with(relative_humidity_2m=[61.0, None, 5, "x"]), None, 2),
    (4, 200, _with(time=[], temperature_2m=[], relative_humidity_2m=[], soil_temperature_0cm=[],
                   soil_moisture_0_to_1cm=[]), None, 0),
    (5, 200, _with(temperature_2m=[8.5]), "short_measure", None),
    (6, 200, json.dumps({"hourly": {k: v for k, v in GOOD["hourly"].items() if k != "soil_temperature_0cm"}}),
     "missing_measure", None),
    (7, 200, '{"hourly": {"time": ["2030', "invalid_json", None),
    (8, 200, json.dumps({"daily": {}}), "missing_hourly", None),
    (9, 200, json.dumps({"hourly": {"temperature_2m": [1]}}), "missing_time", None),
    (10, 200, _with(time=["2030-03-01T00:00", 5]), "bad_time", None),
    (11, 200, _with(time=["2030-03-01T00:00", None]), "bad_time", None),
    (12, 200, _with(temperature_2m=[8.5, "12.5"]), "bad_value", None),
    (13, 200, "[1, 2]", "invalid_json", None),
    (14, 200, None, "invalid_json", None),
    (15, 200, _with(soil_temperature_0cm="7.2"), "missing_measure", None),
    (16, 200, json.dumps(GOOD) + " x", "invalid_json", None),
    (17, 200, json.dumps(GOOD) * 2, "invalid_json", None),
    (18, 200, json.dumps(GOOD) + ", 1", "invalid_json", None),
    (19, 200, '{"extra": 1, "extra": 2, ' + json.dumps(GOOD)[1:], None, 2),
    (20, 200, "", "invalid_json", None),
]


def test_payload_rules(spark):
    df = spark.createDataFrame([(i, s, b) for i, s, b, _, _ in PAYLOADS],
                               "response_id long, status_code int, body string")
    got = {r["response_id"]: (r["problem"], r["n_hours"]) for r in pl.check_payloads(df).collect()}
    assert got == {i: (p, n) for i, _, _, p, n in PAYLOADS}


def test_explode_keeps_values_and_nulls(spark):
    df = spark.createDataFrame([(1, "S1", 200, json.dumps(GOOD)), (3, "S1", 200, PAYLOADS[2][2])],
                               "response_id long, sensor_id string, status_code int, body string")
    rows = pl.hourly_explode(pl.check_payloads(df)).orderBy("response_id", "pos").collect()
    assert [(r["timestamp"], r["air_humidity"]) for r in rows] == [
        ("2030-03-01T00:00", 61.0), ("2030-03-01T01:00", None),
        ("2030-03-01T00:00", 61.0), ("2030-03-01T01:00", None)]


def test_failure_reasons(spark):
    df = spark.createDataFrame([(1, None, None, "ConnectionError: made up"), (2, 204, None, None),
                                (3, 404, "{}", None), (4, 200, "{", None), (5, 200, json.dumps(GOOD), None)],
                               "response_id long, status_code int, body string, error string")
    got = {r["response_id"]: r["reason"] for r in pl.failed(pl.check_payloads(df)).collect()}
    assert got == {1: "transport", 2: "status", 3: "status", 4: "payload"}


def test_catalog_csv_round_trip(spark, scratch_dir):
    rows = [(n, p, d, f"/data/{n}", "train") for n, p, d in [
        ("a.jpg", " lead", "trail ", ), ("q\"uote.jpg", "", ""), ("c,omma.png", "Édith", "x")]]
    df = spark.createDataFrame(rows, "filename string, plant_name string, disease_type string, "
                                     "file_path string, dataset_split string")
    catalog_csv_write(df, scratch_dir + "/c")
    assert sorted(handoff_csv_read(spark, scratch_dir + "/c", "catalog", multi_line=True).collect()) == \
        sorted(df.collect())


def test_catalog_read_rejects_other_header(spark, scratch_dir):
    df = spark.createDataFrame([("a", "b", "c", "d", "e")],
                               "plant_name string, filename string, disease_type string, file_path string, "
                               "dataset_split string")
    df.write.option("header", "true").csv(scratch_dir + "/bad")
    with pytest.raises(Exception):
        handoff_csv_read(spark, scratch_dir + "/bad", "catalog").collect()


def test_sensor_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [("2030-01-01T00:00", " S1 ", 1.5, 61.0, None, 0.0001, 6.5),
         ("2030-01-01 01:00:00", "S1", None, 100.5, 2.0, 0.2, 7.0)],
        "timestamp string, sensor_id string, air_temperature double, air_humidity double, "
        "soil_temperature double, soil_moisture double, soil_ph double")
    sensor_csv_write(df, scratch_dir + "/s")
    got = sorted(tuple(r) for r in handoff_csv_read(spark, scratch_dir + "/s", "sensor").collect())
    import datetime as dt
    assert got == sorted([(dt.datetime(2030, 1, 1, 0, 0), " S1 ", 1.5, 61.0, None, 0.0001, 6.5),
                          (dt.datetime(2030, 1, 1, 1, 0), "S1", None, 100.5, 2.0, 0.2, 7.0)])


def test_request_urls(spark):
    sites = spark.createDataFrame([("A", 35.626461, 0.0005), ("B", None, 1.0), ("C", 134.2, 9.0),
                                   ("D", -34.0, 180.0)],
                                  "sensor_id string, latitude double, longitude double")
    got = {r["sensor_id"]: r["url"] for r in weather_api.weather_requests(sites).collect()}
    assert set(got) == {"A", "D"}
    assert "latitude=35.626461&longitude=0.0005&" in got["A"]
    assert "latitude=-34&longitude=180&" in got["D"]
    assert got["A"].endswith("&past_days=7&forecast_days=1")

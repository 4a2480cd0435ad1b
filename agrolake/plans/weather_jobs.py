"""Weather-response jobs over ``weather_responses`` (and ``field_sites``).

The response log may hold copies of a row (same response_id, same content).
Jobs whose result does not depend on multiplicity (latest values, per-key
min/max, distinct counts) skip de-duplication altogether; jobs that emit one
row per response de-duplicate a narrow projection after the body is parsed.
Only the archive, which keeps the JSON text, shuffles it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from agrolake.functions import keyed_draw
from agrolake.functions.hours import parse_hour
from agrolake.operators import payload as pl
from agrolake.operators.readings import SENSOR_TABLE_COLUMNS, latest, ph_fill, sensor_project, soil_ph
from agrolake.session import path_exists, report_counts, run_dir
from agrolake.sources.handoff import sensor_csv_write
from agrolake.sources.tables import read_table

INGEST_COLUMNS = ("response_id", *SENSOR_TABLE_COLUMNS)
FAILED_COLUMNS = ("response_id", "sensor_id", "status_code", "reason", "error")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    pl.allow_repeated_keys(spark)
    return read_table(spark, tables_dir, "weather_responses")


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "field_sites")


def checked_responses(log: DataFrame) -> DataFrame:
    """Every logged row with its payload check, without the body text."""
    return (pl.check_payloads(log.select("response_id", "sensor_id", "fetched_at", "status_code",
                                         "body", "error"))
            .drop("body"))


def _accepted_flag() -> F.Column:
    return F.col("status_code").eqNullSafe(200) & F.col("problem").isNull()


def payload_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First payload problem of every distinct status-200 response (null when valid)."""
    log = responses(spark, tables_dir).filter(F.col("status_code") == 200)
    return (checked_responses(log)
            .select("response_id", "sensor_id", "problem", F.col("n_hours").cast("int").alias("n_hours"))
            .distinct())


def failed_responses(checked: DataFrame) -> DataFrame:
    """Distinct responses that give no readings: status, reason, and the client
    error text when the call raised."""
    return (pl.failed(checked)
            .select("response_id", "sensor_id", "status_code", "reason",
                    F.when(F.col("reason") == "transport", F.col("error")).alias("error"))
            .dropDuplicates(["response_id"]))


def sensor_failed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sensor job's failure report: logged calls that yield no readings."""
    return failed_responses(checked_responses(responses(spark, tables_dir)))


def ingest_readings(checked: DataFrame, seed: int = keyed_draw.DEFAULT_SEED, dedupe: bool = True) -> DataFrame:
    """One reading per element of ``time`` of each distinct accepted response,
    with the soil pH placeholder; overlapping responses all keep their rows.
    ``dedupe=False`` skips removing copies for input already unique per response."""
    acc = pl.accepted(checked).select("response_id", "sensor_id", "hours")
    if dedupe:
        acc = acc.dropDuplicates(["response_id"])
    rows = acc.select("response_id", "sensor_id", F.inline("hours"))
    return sensor_project(ph_fill(rows, seed), extra=("response_id",))


@dataclass
class IngestRun:
    """Outputs of one sensor ingest run."""
    readings_path: str
    csv_path: str | None
    failed_path: str
    n_readings: int
    n_failed: int


def run_sensor_ingest(spark: SparkSession, log: DataFrame, out_dir: str,
                      csv_path: str | None = None, seed: int = keyed_draw.DEFAULT_SEED) -> IngestRun:
    """Parse a response log once, then hand off readings and failures.

    1. The checked log (no JSON text) is written once as a staging table; this
       cuts lineage, so the two outputs below never re-parse a body.
    2. Readings (with response_id) are written as parquet, counted in the same pass.
    3. The seven sensor columns are handed off as CSV, replacing earlier output,
       unless the run produced no reading, in which case earlier output is kept.
    4. Failed responses are written as a side table.
    """
    staged = f"{out_dir}/checked"
    checked_responses(log).write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)

    readings_path = f"{out_dir}/readings"
    obs = Observation("readings")
    ingest_readings(checked, seed).observe(obs, F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(readings_path)
    n_readings = int(obs.get["n"])

    csv_out = csv_path or f"{out_dir}/sensor_data.csv"
    if n_readings > 0:
        sensor_csv_write(spark.read.parquet(readings_path), csv_out)

    failed_path = f"{out_dir}/failed"
    fobs = Observation("failed")
    failed_responses(checked).observe(fobs, F.count(F.lit(1)).alias("n")) \
        .write.mode("overwrite").parquet(failed_path)
    return IngestRun(readings_path, csv_out if n_readings > 0 else None, failed_path,
                     n_readings, int(fobs.get["n"]))


def sensor_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  seed: int = keyed_draw.DEFAULT_SEED) -> DataFrame:
    """Logged responses -> hourly sensor table with soil pH placeholder, CSV
    handoff and failure side table.  Logs the number of readings and keeps it beside
    them.  Returns the written readings."""
    run = run_sensor_ingest(spark, responses(spark, tables_dir), out_dir or run_dir(spark, "sensor_ingest"),
                            seed=seed)
    report_counts(spark, run.readings_path, n_readings=run.n_readings, n_failed=run.n_failed)
    return spark.read.parquet(run.readings_path)


def api_candidates(log: DataFrame) -> DataFrame:
    """One candidate per element of ``time`` of each accepted response (copies
    included; callers that pick one value per key do not need them removed)."""
    return pl.hourly_explode(checked_responses(log), keep=("response_id", "sensor_id", "fetched_at"))


def sensor_latest_readings(spark: SparkSession, tables_dir: str, seed: int = keyed_draw.DEFAULT_SEED) -> DataFrame:
    """One current reading per (sensor, time text): from the accepted response with
    the latest fetched_at, then the larger response_id, then the first position."""
    cands = api_candidates(responses(spark, tables_dir)).withColumn("neg_pos", -F.col("pos"))
    best = latest(cands, ["sensor_id", "timestamp"], ["fetched_at", "response_id", "neg_pos"],
                  [*pl.READING_MEASURES, "response_id", "fetched_at"])
    return best.select("sensor_id", "timestamp", *pl.READING_MEASURES,
                       soil_ph(F.col("sensor_id"), F.col("timestamp"), seed).alias("soil_ph"),
                       "response_id", "fetched_at")


def site_latest_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         seed: int = keyed_draw.DEFAULT_SEED) -> DataFrame:
    """The handoff each run of a one-site job would leave: per sensor, the rows of
    its most recent accepted response only, written as a CSV folder."""
    checked = pl.accepted(checked_responses(responses(spark, tables_dir)))
    last = latest(checked, ["sensor_id"], ["fetched_at", "response_id"], ["hours"])
    base = run_dir(spark, "site_latest_snapshot")
    sensor_project(ph_fill(last.select("sensor_id", F.inline("hours")), seed)).write.parquet(f"{base}/rows")
    snapshot = spark.read.parquet(f"{base}/rows")
    sensor_csv_write(snapshot, out_dir or f"{base}/sensor_data.csv")
    return snapshot


def _response_facts(log: DataFrame) -> DataFrame:
    """Distinct (response_id, sensor_id, fetched_at, accepted) after payload checks."""
    return (checked_responses(log)
            .select("response_id", "sensor_id", "fetched_at", _accepted_flag().alias("accepted"))
            .distinct())


def _per_site(log: DataFrame) -> DataFrame:
    facts = _response_facts(log)
    return (facts.groupBy("sensor_id")
            .agg(F.count(F.lit(1)).alias("n_calls"),
                 F.count(F.when(F.col("accepted"), 1)).alias("n_accepted"),
                 F.max("fetched_at").alias("last_fetched_at"),
                 F.max(F.when(F.col("accepted"), F.col("fetched_at"))).alias("last_accepted_at")))


def site_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered site: calls made, calls accepted and failed, last call and last good call."""
    per = _per_site(responses(spark, tables_dir))
    out = sites(spark, tables_dir).select("sensor_id").join(per, "sensor_id", "left")
    return out.select(
        "sensor_id",
        F.coalesce("n_calls", F.lit(0)).alias("n_calls"),
        F.coalesce("n_accepted", F.lit(0)).alias("n_accepted"),
        (F.coalesce("n_calls", F.lit(0)) - F.coalesce("n_accepted", F.lit(0))).alias("n_failed"),
        "last_fetched_at", "last_accepted_at")


def sites_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered sites with no accepted response at all (an empty but valid payload counts as data)."""
    per = _per_site(responses(spark, tables_dir))
    out = sites(spark, tables_dir).select("sensor_id", "farm_name").join(per, "sensor_id", "left")
    return (out.filter(F.coalesce(F.col("n_accepted"), F.lit(0)) == 0)
            .select("sensor_id", "farm_name", F.coalesce("n_calls", F.lit(0)).alias("n_calls")))


def orphan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged calls for sensors missing from field_sites (exact text match)."""
    log = responses(spark, tables_dir).select("response_id", "sensor_id", "fetched_at").distinct()
    per = (log.groupBy("sensor_id")
           .agg(F.count(F.lit(1)).alias("n_calls"), F.min("fetched_at").alias("first_fetched_at"),
                F.max("fetched_at").alias("last_fetched_at")))
    return per.join(sites(spark, tables_dir).select("sensor_id"), "sensor_id", "left_anti")


def site_coordinate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites whose coordinates cannot give a valid request or look wrong; first problem wins."""
    s = sites(spark, tables_dir).select("sensor_id", "latitude", "longitude")
    spots = (s.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_at_spot")))
    lat, lon = F.col("latitude"), F.col("longitude")
    problem = (F.when(lat.isNull() | lon.isNull(), "missing")
               .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range")
               .when((lat == 0) & (lon == 0), "zero_point")
               .when(F.col("n_at_spot") > 1, "shared"))
    return (s.join(spots, ["latitude", "longitude"], "left")
            .select("sensor_id", "latitude", "longitude", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def reading_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor hours whose air temperature differs between overlapping accepted responses."""
    c = api_candidates(responses(spark, tables_dir)).select("sensor_id", "timestamp", "response_id",
                                                             "air_temperature")
    per = (c.groupBy("sensor_id", "timestamp")
           .agg(F.count_distinct("response_id").alias("n_responses"),
                F.min("air_temperature").alias("min_air_temperature"),
                F.max("air_temperature").alias("max_air_temperature")))
    return (per.filter(F.col("min_air_temperature") < F.col("max_air_temperature"))
            .withColumn("spread", F.col("max_air_temperature") - F.col("min_air_temperature")))


def forecast_errors(hours: DataFrame) -> DataFrame:
    """Per site and days ahead, how far forecast air temperatures were from the reported ones.

    ``hours`` holds one ``air_temperature`` per response and ``hour``.  It is a forecast if the
    hour lay ahead when the call was made; the latest later report of the hour is the
    actual value.  Equal forecasts are counted together before they meet it, so a site that
    is called often brings no more rows than its temperatures have values.
    """
    actual = latest(hours.filter("hour <= fetched_at"), ["sensor_id", "hour"], ["fetched_at", "response_id"], ["air_temperature"])
    ahead = (hours.filter("hour > fetched_at")
             .withColumn("lead_days", F.datediff(F.to_date("hour"), F.to_date("fetched_at")))
             .groupBy("sensor_id", "hour", "lead_days", F.col("air_temperature").alias("forecast")).agg(F.count("*").alias("n")))
    both = ahead.join(actual, ["sensor_id", "hour"])

    def mean(value: F.Column) -> F.Column:
        return F.sum(value * F.col("n")) / F.sum("n")

    return both.groupBy("sensor_id", "lead_days").agg(
        F.sum("n").alias("n_forecasts"), mean(F.col("forecast")).alias("mean_forecast"), mean(F.col("air_temperature")).alias("mean_actual"),
        mean(F.abs(F.col("forecast") - F.col("air_temperature"))).alias("mean_absolute_error"))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How good each site's temperature forecasts were, by days ahead.

    Temperatures are written once as a narrow table, so that no body is parsed again for
    the reports that forecasts are compared with.
    """
    firsts = (api_candidates(responses(spark, tables_dir)).withColumn("hour", parse_hour(F.col("timestamp")))
              .filter(F.col("hour").isNotNull())
              .groupBy("sensor_id", "fetched_at", "response_id", "hour").agg(F.min_by("air_temperature", "pos").alias("air_temperature"))
              .filter(F.col("air_temperature").isNotNull()))
    path = run_dir(spark, "forecast_hours")
    firsts.write.parquet(path)
    return forecast_errors(spark.read.parquet(path))


# Key paths the hourly parser relies on.
EXPECTED_KEYS = ("hourly", "hourly.time", "hourly.temperature_2m", "hourly.relative_humidity_2m",
                 "hourly.soil_temperature_0cm", "hourly.soil_moisture_0_to_1cm")


def payload_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by status-200 JSON-object bodies, top level and inside ``hourly``."""
    log = responses(spark, tables_dir).filter(F.col("status_code") == 200).select("response_id", "body")
    # The parsed body is a lambda's variable, so both levels of keys come from one parse.
    paths = f"""array_distinct(transform(array({pl.json_value_sql()}), v -> concat(
        map_keys(try_variant_get(v, '$', 'map<string, variant>')),
        transform(coalesce(map_keys(try_variant_get(v, '$.hourly', 'map<string, variant>')), array()),
                  k -> concat('hourly.', k))))[0])"""
    keyed = (log.select("response_id", F.explode_outer(F.expr(paths)).alias("key_path"))
             .filter(F.col("key_path").isNotNull()).distinct())
    return (keyed.groupBy("key_path").agg(F.count(F.lit(1)).alias("n_responses"))
            .withColumn("expected", F.col("key_path").isin(*EXPECTED_KEYS)))


def archive_responses(spark: SparkSession, log: DataFrame, archive_path: str) -> int:
    """Append each response of ``log`` to the archive exactly once.

    The archive is partitioned by ``fetch_day``.  Rows already archived (same
    response_id) are skipped, so appending the same input again adds nothing;
    only the fetch days present in ``log`` are read back for that check.  Spark sizes
    the files when it writes: small days get one, large ones are split.  Returns the
    number of rows appended.
    """
    new = (log.select("response_id", "sensor_id", "fetched_at", "status_code", "body", "error")
           .withColumn("fetch_day", F.to_date("fetched_at")))
    if path_exists(spark, archive_path):
        days = [r[0] for r in new.select("fetch_day").distinct().collect()]
        existing = spark.read.parquet(archive_path).filter(F.col("fetch_day").isin(days))
        new = new.join(existing.select("fetch_day", "response_id"), ["fetch_day", "response_id"], "left_anti")
    new = new.dropDuplicates(["response_id"]).hint("rebalance", F.col("fetch_day"))
    obs = Observation("archived")
    new.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy("fetch_day") \
        .parquet(archive_path)
    return int(obs.get["n"])


def response_archive(spark: SparkSession, tables_dir: str, archive_path: str | None = None) -> DataFrame:
    """Save the raw API log once, each response exactly once, partitioned by fetch day."""
    path = archive_path or run_dir(spark, "response_archive") + "/responses"
    archive_responses(spark, responses(spark, tables_dir), path)
    return spark.read.parquet(path).select("response_id", "sensor_id", "fetched_at", "status_code",
                                           "body", "error", "fetch_day")


def response_latency(log: DataFrame, retries: DataFrame) -> DataFrame:
    """Per site and day of its calls: calls repeated before a good payload came, calls never
    answered, failed attempts, and the mean wait for the first good payload.

    ``retries`` names the call that each attempt repeats in ``first_response_id``.  Copies count
    once, and retries without a call don't count.  Payloads are checked once: the attempts are
    written as narrow rows.  Counts and earliest times combine before they are shuffled, so a
    call may have any number of attempts.
    """
    def attempts(rows: DataFrame, call: str, is_call: bool) -> DataFrame:
        rows = rows.filter(F.col(call).isNotNull())
        return pl.check_payloads(rows.select(F.col(call).alias("call_id"), "response_id", "sensor_id", "fetched_at", "status_code", "body")) \
            .select("call_id", F.struct("fetched_at", "response_id").alias("at"), _accepted_flag().alias("good"),
                    *(F.when(F.lit(is_call), c).alias(n) for n, c in (("sensor_id", F.col("sensor_id")), ("day", F.to_date("fetched_at")))))

    path = run_dir(log.sparkSession, "attempts")
    attempts(log, "response_id", True).unionByName(attempts(retries, "first_response_id", False)).distinct().write.parquet(path)
    tried = log.sparkSession.read.parquet(path)
    calls = tried.filter("day is not null").select("call_id", "sensor_id", "day")
    own = tried.select("call_id", "at", "good").join(calls, "call_id")
    firsts = own.groupBy("call_id", "sensor_id", "day").agg(F.min("at").alias("first"), F.min(F.when(F.col("good"), F.col("at"))).alias("answer"))
    failed = (own.select("call_id", "at").join(firsts.select("call_id", "answer"), "call_id")
              .groupBy("call_id").agg(F.count_if(F.col("answer").isNull() | (F.col("at") < F.col("answer"))).alias("failed")))
    wait = F.expr("cast(cast(answer.fetched_at - first.fetched_at as interval second) as decimal(18, 6))").cast("double")
    return (firsts.join(failed, "call_id").groupBy("sensor_id", "day")
            .agg(F.count("*").alias("n_calls"), F.count_if(F.col("answer").isNotNull() & (F.col("failed") > 0)).alias("n_retried"),
                 F.count_if(F.col("answer").isNull()).alias("n_unanswered"), F.sum("failed").alias("n_failed_attempts"),
                 F.avg(wait).alias("mean_wait_seconds")))


def site_response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each site waited for good weather payloads, by day."""
    return response_latency(responses(spark, tables_dir), read_table(spark, tables_dir, "retry_responses"))

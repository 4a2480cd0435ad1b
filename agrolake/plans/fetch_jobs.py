"""Jobs that call the weather API: request building, fetch-and-log runs and
retry rounds.

A fetch is written once to a table before anything branches on it, so each
request is issued once per run (barring task retries); the response log is the
append-only archive of :func:`agrolake.plans.weather_jobs.archive_responses`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.plans.weather_jobs import (archive_responses, checked_responses, run_sensor_ingest,
                                         sites as read_sites)
from agrolake.sources import weather_api
from agrolake.sources.weather_api import Transport

LOG_COLUMNS = ("response_id", "sensor_id", "fetched_at", "status_code", "body", "error")


def weather_requests(spark: SparkSession, tables_dir: str,
                     base_url: str = weather_api.DEFAULT_BASE_URL) -> DataFrame:
    """One weather-API request per registered site with usable coordinates."""
    return weather_api.weather_requests(read_sites(spark, tables_dir), base_url)


def fetch_once(spark: SparkSession, requests: DataFrame, transport: Transport | None, path: str,
               concurrency: int | None = None) -> DataFrame:
    """Fetch every request once and write the responses to ``path``; returns them as read back."""
    weather_api.weather_fetch(requests, transport, concurrency).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sensor_fetch_run(spark: SparkSession, sites: DataFrame, transport: Transport | None, out_dir: str,
                     log_path: str | None = None, base_url: str = weather_api.DEFAULT_BASE_URL,
                     concurrency: int | None = None) -> DataFrame:
    """Call the API for every site, log each response once, then ingest what came back.

    Returns the readings of this run (with response_id); failures and the CSV
    handoff are written beside them under ``out_dir``.
    """
    fetched = fetch_once(spark, weather_api.weather_requests(sites, base_url), transport,
                         f"{out_dir}/fetched", concurrency)
    archive_responses(spark, fetched.select(*LOG_COLUMNS), log_path or f"{out_dir}/response_log")
    run = run_sensor_ingest(spark, fetched.select(*LOG_COLUMNS), f"{out_dir}/ingest")
    return spark.read.parquet(run.readings_path)


def _accepted_sites(log: DataFrame) -> DataFrame:
    chk = checked_responses(log)
    return (chk.filter(F.col("status_code").eqNullSafe(200) & F.col("problem").isNull())
            .select("sensor_id").distinct())


def fetch_retry_rounds(spark: SparkSession, sites: DataFrame, log_path: str, transport: Transport | None,
                       out_dir: str, max_rounds: int = 3, base_url: str = weather_api.DEFAULT_BASE_URL,
                       concurrency: int | None = None) -> DataFrame:
    """Re-request sites without an accepted response, round by round.

    Each round requests only the sites that still lack an accepted response,
    writes the answers once, and appends them to the log.  The log is parsed once;
    after that, only each round's answers are.  Rounds stop when every site is served or
    after ``max_rounds``.  Returns, per site with usable coordinates: the rounds in which it
    was requested, whether it now has an accepted response, and its last status.
    """
    requests = weather_api.weather_requests(sites, base_url)

    def note_served(responses: DataFrame, r: int) -> str:
        path = f"{out_dir}/served/{r}"
        _accepted_sites(responses).write.mode("overwrite").parquet(path)
        return path

    served, fetched = [note_served(spark.read.parquet(log_path), 0)], []
    for r in range(1, max_rounds + 1):
        pending = requests.join(spark.read.parquet(*served), "sensor_id", "left_anti")
        if pending.isEmpty():
            break
        fetched.append(f"{out_dir}/fetched/{r}")
        answers = fetch_once(spark, pending, transport, fetched[-1], concurrency).select(*LOG_COLUMNS)
        archive_responses(spark, answers, log_path)
        served.append(note_served(answers, r))
    attempts = (spark.read.parquet(*fetched) if fetched
                else spark.createDataFrame([], "sensor_id string, status_code int, fetched_at timestamp_ntz"))
    per_site = (attempts.groupBy("sensor_id")
                .agg(F.count(F.lit(1)).alias("n_retries"),
                     F.max(F.struct("fetched_at", "status_code")).alias("_last")))
    good = spark.read.parquet(*served).distinct().withColumn("accepted", F.lit(True))
    return (requests.select("sensor_id").join(per_site, "sensor_id", "left").join(good, "sensor_id", "left")
            .select("sensor_id", F.coalesce("n_retries", F.lit(0)).alias("n_retries"),
                    F.coalesce("accepted", F.lit(False)).alias("accepted"),
                    F.col("_last.status_code").alias("last_retry_status"),
                    F.col("_last.fetched_at").alias("last_retry_at")))


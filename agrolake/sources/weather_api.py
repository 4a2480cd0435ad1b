"""Weather-API requests and fetching from executors.

``weather_requests`` turns a site table into one URL per site.  ``weather_fetch``
issues each request once from the executors through an injectable *transport*
(``url -> (status_code, body)``; raising means the call failed).  The number of
partitions bounds how many requests run at once.  A fetch has side effects, so
callers write its result once (see ``agrolake.plans.fetch_jobs``) before
branching on it; a lazily re-evaluated fetch would call the API again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The four hourly variables requested, comma-separated as the API expects.
HOURLY_VARIABLES = "temperature_2m,relative_humidity_2m,soil_temperature_0cm,soil_moisture_0_to_1cm"
DEFAULT_BASE_URL = "https://weather.example/v1/forecast"
DEFAULT_PAST_DAYS = 7
DEFAULT_FORECAST_DAYS = 1

Transport = Callable[[str], "tuple[int, str | None]"]

FETCH_SCHEMA = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])


def plain_decimal(c: Column) -> Column:
    """Decimal text without exponent or trailing zeros (0.0005 stays '0.0005').

    Spark prints small doubles as '5.0E-4'; going through the shortest double
    text and a wide decimal keeps every digit and drops the exponent.
    """
    s = c.cast("string").cast("decimal(38,18)").cast("string")
    return F.regexp_replace(F.regexp_replace(s, r"0+$", ""), r"\.$", "")


def valid_coordinates(lat: Column, lon: Column) -> Column:
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180))


def weather_requests(sites: DataFrame, base_url: str = DEFAULT_BASE_URL,
                     past_days: int = DEFAULT_PAST_DAYS, forecast_days: int = DEFAULT_FORECAST_DAYS) -> DataFrame:
    """One request per site with usable coordinates; other sites give no row."""
    lat, lon = F.col("latitude"), F.col("longitude")
    url = F.concat(F.lit(base_url + "?latitude="), plain_decimal(lat),
                   F.lit("&longitude="), plain_decimal(lon),
                   F.lit("&hourly="), F.url_encode(F.lit(HOURLY_VARIABLES)),
                   F.lit(f"&past_days={past_days}&forecast_days={forecast_days}"))
    return (sites.filter(valid_coordinates(lat, lon))
            .select("sensor_id", "latitude", "longitude",
                    F.lit(HOURLY_VARIABLES).alias("hourly"),
                    F.lit(past_days).cast("int").alias("past_days"),
                    F.lit(forecast_days).cast("int").alias("forecast_days"),
                    url.alias("url")))


class HttpTransport:
    """HTTP GET with a timeout; non-2xx answers keep their status and body."""

    def __init__(self, timeout: float = 30.0):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int, str | None]:
        import urllib.error
        import urllib.request
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp is not None else None
            return err.code, body


def _fetch_batches(transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for sensor_id, url in zip(pdf["sensor_id"], pdf["url"]):
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(url)
                    out.append((sensor_id, url, now, int(status), body, None))
                except Exception as exc:  # the call raised: no status, keep the client error
                    out.append((sensor_id, url, now, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields]).astype(
                {"status_code": "Int32"})
    return fetch


def weather_fetch(requests: DataFrame, transport: Transport | None = None,
                  concurrency: int | None = None) -> DataFrame:
    """Issue each request once from the executors; keep status, body and client error.

    ``concurrency`` is the number of partitions, i.e. the most requests in flight; by default, as many as the cluster has cores.
    The result has a ``response_id`` derived from sensor, URL and call time.
    """
    transport = transport or HttpTransport()
    concurrency = concurrency or requests.sparkSession.sparkContext.defaultParallelism
    reqs = requests.select("sensor_id", "url").repartition(concurrency)
    fetched = reqs.mapInPandas(_fetch_batches(transport), FETCH_SCHEMA)
    return fetched.withColumn("response_id", F.xxhash64("sensor_id", "url", "fetched_at")) \
        .select("response_id", "sensor_id", "url", "fetched_at", "status_code", "body", "error")

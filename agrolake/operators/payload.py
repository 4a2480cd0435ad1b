"""Weather-API responses: status routing, payload checks and hourly explosion.

A response is *accepted* when its status is exactly 200 and its body is a JSON
object whose ``hourly`` object holds an array ``time`` of text and the four
measure arrays, none shorter than ``time``, holding numbers or nulls within that
length.  Other keys and surplus elements are ignored.  The checks run on Spark's
variant type, so JSON types are tested exactly (a quoted "12.5" is not a
number) without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Hourly payload arrays, in the order of the sensor table's measure columns.
MEASURES = ("temperature_2m", "relative_humidity_2m", "soil_temperature_0cm", "soil_moisture_0_to_1cm")
# Sensor-table column for each payload measure.
MEASURE_COLUMNS = {
    "temperature_2m": "air_temperature",
    "relative_humidity_2m": "air_humidity",
    "soil_temperature_0cm": "soil_temperature",
    "soil_moisture_0_to_1cm": "soil_moisture",
}
READING_MEASURES = tuple(MEASURE_COLUMNS[m] for m in MEASURES)

# Payload problems, in the order they are tested; the first that applies is reported.
PROBLEMS = ("invalid_json", "missing_hourly", "missing_time", "bad_time",
            "missing_measure", "short_measure", "bad_value")

_NUMBER_TYPES = "('VOID', 'TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE')"


def _is_number_or_null(x: str) -> str:
    t = f"coalesce(schema_of_variant({x}), 'VOID')"
    return f"({t} IN {_NUMBER_TYPES} OR {t} LIKE 'DECIMAL%')"


def _let(value: str, var: str, body: str) -> str:
    """SQL binding ``var`` to ``value`` once inside ``body``.

    Catalyst substitutes column aliases into filters it pushes down (including
    the one it infers for a generator), which would repeat the JSON parse at
    every use.  A lambda variable cannot be substituted, so binding each
    intermediate value through a one-element ``transform`` keeps every step
    evaluated once per row, however the plan is rewritten.
    """
    return f"get(transform(array({value}), {var} -> {body}), 0)"


# schema_of_variant of an array whose elements are all numbers or nulls.
_NUMERIC_ARRAY = r"^ARRAY<(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(\\d+,\\d+\\))>$"

HOUR_STRUCT = "struct<timestamp: string, " + ", ".join(f"{c}: double" for c in READING_MEASURES) + ">"


def _measure_sql(i: int, m: str) -> str:
    """struct<ok: boolean, d: array<double>> for one measure array, null when absent.

    One ``schema_of_variant`` pass over the array decides the common case (all
    numbers or nulls) and the whole array is cast at once; only a mixed array
    is checked element by element, and only within the length of ``time``.
    """
    raw = f"h.{m}"
    slow = _let(f"try_variant_get({raw}, '$', 'array<variant>')", f"av{i}",
                f"named_struct('ok', NOT exists(slice(av{i}, 1, n), x -> NOT {_is_number_or_null('x')}), "
                f"'d', transform(av{i}, x -> try_variant_get(x, '$', 'double')))")
    return (f"CASE WHEN schema_of_variant({raw}) RLIKE '{_NUMERIC_ARRAY}' "
            f"THEN named_struct('ok', true, 'd', try_variant_get({raw}, '$', 'array<double>')) "
            f"WHEN schema_of_variant({raw}) LIKE 'ARRAY<%' THEN {slow} END")


def allow_repeated_keys(spark: SparkSession) -> None:
    """A body that repeats a key is still JSON, and the last value counts; Spark refuses it by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_value_sql(body_col: str = "body") -> str:
    """SQL of the one JSON value that a body holds, as a variant; null for anything else.

    The parser stops after the first value.  Inside brackets, text that follows it is
    an error, or makes a second element.
    """
    elements = f"try_variant_get(try_parse_json(concat('[', {body_col}, ']')), '$', 'array<variant>')"
    return _let(elements, "parsed", "if(size(parsed) = 1, parsed[0], null)")


def check_payload_sql(body_col: str = "body", status_col: str = "status_code") -> str:
    """SQL of a struct<problem, n_hours, hours> for one response (null unless status 200)."""
    hourly_struct = "struct<time: variant, " + ", ".join(f"{m}: variant" for m in MEASURES) + ">"
    time_sql = ("CASE WHEN schema_of_variant(h.time) IN ('ARRAY<STRING>', 'ARRAY<VOID>') "
                "THEN named_struct('ok', true, 't', try_variant_get(h.time, '$', 'array<string>')) "
                "WHEN schema_of_variant(h.time) LIKE 'ARRAY<%' "
                "THEN named_struct('ok', false, 't', CAST(NULL AS array<string>)) END")
    n_sql = "CASE WHEN tt.t IS NULL THEN 0 ELSE size(tt.t) END"
    measures = "named_struct(" + ", ".join(f"'m{i}', {_measure_sql(i, m)}" for i, m in enumerate(MEASURES)) + ")"
    ms = [f"mm.m{i}" for i in range(len(MEASURES))]
    problem = f"""CASE WHEN top IS NULL THEN 'invalid_json'
             WHEN h IS NULL THEN 'missing_hourly'
             WHEN tt IS NULL THEN 'missing_time'
             WHEN NOT tt.ok OR size(array_compact(tt.t)) < n THEN 'bad_time'
             WHEN {" OR ".join(f"{m} IS NULL" for m in ms)} THEN 'missing_measure'
             WHEN {" OR ".join(f"size({m}.d) < n" for m in ms)} THEN 'short_measure'
             WHEN {" OR ".join(f"NOT {m}.ok" for m in ms)} THEN 'bad_value'
        END"""
    zipped = "arrays_zip(tt.t, " + ", ".join(f"slice({m}.d, 1, n)" for m in ms) + ")"
    result = (f"named_struct('problem', p, 'n_hours', CASE WHEN p IS NULL THEN n END, "
              f"'hours', CASE WHEN p IS NULL THEN CAST({zipped} AS array<{HOUR_STRUCT}>) END)")
    expr = _let(json_value_sql(body_col), "v",
                _let("try_variant_get(v, '$', 'struct<hourly: variant>')", "top",
                     _let(f"try_variant_get(top.hourly, '$', '{hourly_struct}')", "h",
                          _let(time_sql, "tt",
                               _let(n_sql, "n",
                                    _let(measures, "mm", _let(problem, "p", result)))))))
    return f"CASE WHEN {status_col} <=> 200 THEN {expr} END"


def check_payloads(responses: DataFrame, body_col: str = "body", status_col: str = "status_code") -> DataFrame:
    """Adds ``problem`` (first payload problem, null when the body is valid or the
    status is not 200), ``n_hours`` (length of ``time`` when valid) and ``hours``
    (array of structs timestamp and the four measures as double, when valid).
    """
    allow_repeated_keys(responses.sparkSession)
    chk = F.expr(check_payload_sql(body_col, status_col))
    return (responses.withColumn("_chk", chk)
            .withColumn("problem", F.col("_chk.problem"))
            .withColumn("hours", F.col("_chk.hours"))
            .withColumn("n_hours", F.col("_chk.n_hours"))
            .drop("_chk"))


def accepted(checked: DataFrame, status_col: str = "status_code") -> DataFrame:
    """Responses with status 200 and a valid payload."""
    return checked.filter(F.col(status_col).eqNullSafe(200) & F.col("problem").isNull())


def failure_reason(status_col: str = "status_code") -> F.Column:
    """'transport' when the call raised, 'status' when it was not 200, else 'payload'."""
    s = F.col(status_col)
    return (F.when(s.isNull(), "transport").when(s != 200, "status").otherwise("payload"))


def failed(checked: DataFrame, status_col: str = "status_code") -> DataFrame:
    """Responses that give no readings, with ``reason``."""
    return (checked.filter(~(F.col(status_col).eqNullSafe(200) & F.col("problem").isNull()))
            .withColumn("reason", failure_reason(status_col)))


def hourly_explode(checked: DataFrame, keep: tuple[str, ...] = ("response_id", "sensor_id")) -> DataFrame:
    """One row per element of ``time`` of each accepted response: ``keep`` columns,
    pos, timestamp (time text unchanged) and the four measures as double."""
    # ``hours`` is null unless the response is accepted, so no filter is needed
    # before the generator; an outer generator has no inferred filter either.
    # Both would otherwise be pushed below the check and evaluate it again.
    return (checked
            .select(*keep, F.posexplode_outer("hours"))
            .filter(F.col("pos").isNotNull())
            .select(*keep, "pos", "col.*"))

"""Weather report jobs: parse replies, route rejects, render report lines, validate requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acuity.functions import text as tx
from acuity.operators.asof import latest_before
from acuity.session import shared_path
from acuity.sources import reports as rp
from acuity.sources.tables import read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.parse_replies(read_table(spark, data_dir, "weather_reports"))


def flatten_reports(spark: SparkSession, data_dir: str, quarantine_path: str | None = None
                    ) -> DataFrame:
    """Usable replies as flat report rows; rejects are written to a quarantine table."""
    parsed = _parsed(spark, data_dir)
    target = quarantine_path or shared_path(spark, "tables", "weather_quarantine", unique=True)
    rp.rejects(parsed).write.mode("overwrite").parquet(target)
    return rp.flatten(parsed)


def reject_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies that are no usable report, with the first reason that applies."""
    return rp.rejects(_parsed(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text lines of each usable report (temperatures in Fahrenheit)."""
    return rp.report_lines(rp.flatten(_parsed(spark, data_dir)))


def validated_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, reason (first failing rule) and the location of valid requests."""
    c = {k: F.col(k) for k in ("kind", "city", "state", "zip", "again")}
    checks = tx.request_checks(c["kind"], c["city"], c["state"], c["zip"], c["again"])
    reason = tx.first_failure(checks)
    return requests.select(
        "request_id", reason.isNull().alias("valid"), reason.alias("reason"),
        F.when(reason.isNull(), tx.location(c["kind"], c["city"], c["state"], c["zip"]))
        .alias("location"))


def validate_inputs(spark: SparkSession, data_dir: str, rejects_path: str | None = None
                    ) -> DataFrame:
    """Verdict per location request; invalid ones are also written to a reject table."""
    v = validated_requests(read_table(spark, data_dir, "location_requests"))
    target = rejects_path or shared_path(spark, "tables", "request_rejects", unique=True)
    v.filter(~F.col("valid")).write.mode("overwrite").parquet(target)
    return v


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each location request's user would have seen: one row per request.

    A valid city request is answered by the latest usable reply for that city
    received by then. Replies name no zip code, so zip requests find none.
    """
    requests = read_table(spark, data_dir, "location_requests")
    kind = F.col("kind")
    checks = tx.request_checks(kind, F.col("city"), F.col("state"), F.col("zip"), F.lit("Y"))
    valid = tx.first_failure(checks).isNull()
    requests = requests.select("request_id", "submitted_at", valid.alias("valid"), F.when(
        valid & (kind == tx.MENU_CITY), tx.place_name(F.col("city"))).alias("place"))
    replies = rp.flatten(_parsed(spark, data_dir)).select(
        "report_id", "received_at", "city", "temp", "description",
        tx.place_name(F.col("city")).alias("place"))
    by_city = latest_before(requests.filter("place IS NOT NULL"), replies, "place",
                            "submitted_at", "received_at", ["report_id"], "reply")
    answered = by_city.unionByName(requests.filter("place IS NULL"), allowMissingColumns=True)
    reply = F.col("reply")
    status = (F.when(~F.col("valid"), "invalid").when(reply.isNull(), "no report")
              .otherwise("answered"))
    return answered.select(
        "request_id", status.alias("status"), reply["report_id"].alias("report_id"),
        reply["city"].alias("city"), rp.kelvin_to_fahrenheit(reply["temp"]).alias("temp_f"),
        reply["description"].alias("description"))


# ------------------------------------------------------------ reference SQL

_PARSED = r"""
p AS (SELECT report_id, received_at, body, try(json(body)) AS j FROM weather_reports),
q AS (SELECT *,
        CASE WHEN body IS NULL THEN 'null'
             WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
             WHEN json_extract(j, '$.message') IS NOT NULL
                  AND json_type(json_extract(j, '$.message')) <> 'NULL' THEN 'error'
             WHEN json_extract_string(j, '$.cod') IS NOT NULL
                  AND json_extract_string(j, '$.cod') <> '200' THEN 'error'
             WHEN json_type(json_extract(j, '$.main.temp')) NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  OR json_type(json_extract(j, '$.main.temp')) IS NULL
                  OR json_extract_string(j, '$.name') IS NULL THEN 'incomplete'
        END AS reason
      FROM p)"""

REJECT_ROWS_SQL = f"""
WITH {_PARSED}
SELECT report_id, reason, json_extract_string(j, '$.message') AS message FROM q
WHERE reason IS NOT NULL
"""

_FLAT = f"""{_PARSED},
g AS (SELECT report_id, received_at, json_extract_string(j, '$.name') AS city,
        CAST(json_extract(j, '$.main.temp') AS DOUBLE) AS temp,
        CAST(json_extract(j, '$.main.feels_like') AS DOUBLE) AS feels_like,
        CAST(json_extract(j, '$.main.temp_min') AS DOUBLE) AS temp_min,
        CAST(json_extract(j, '$.main.temp_max') AS DOUBLE) AS temp_max,
        CAST(json_extract(j, '$.main.humidity') AS DOUBLE) AS humidity,
        CAST(json_extract(j, '$.main.pressure') AS DOUBLE) AS pressure,
        json_extract_string(j, '$.weather[0].description') AS description
      FROM q WHERE reason IS NULL)"""

FLATTEN_REPORTS_SQL = f"WITH {_FLAT}\nSELECT * FROM g"

FORMAT_REPORT_SQL = f"""
WITH {_FLAT}
SELECT report_id, 'City: ' || city AS line_city,
       'Temperature: ' || printf('%.2f', round((temp - 273.15) * 9 / 5 + 32, 2)) || ' F'
         AS line_temp,
       'Humidity: ' || CAST(CAST(humidity AS BIGINT) AS VARCHAR) || '%' AS line_humidity,
       'Sky: ' || description AS line_sky
FROM g
"""

VALIDATE_INPUTS_SQL = r"""
WITH c AS (
  SELECT request_id, kind, city, state, zip,
    coalesce(kind IN ('1', '2'), false) AS k_ok,
    kind IS DISTINCT FROM '1'
      OR coalesce(regexp_matches(regexp_replace(city, '\s', '', 'g'), '^\p{L}+$'), false)
      AS city_ok,
    kind IS DISTINCT FROM '1' OR coalesce(regexp_matches(state, '^\p{L}{2}$'), false)
      AS state_ok,
    kind IS DISTINCT FROM '2' OR coalesce(regexp_matches(zip, '^[0-9]{5}$'), false) AS zip_ok,
    coalesce(upper(trim(again, ' ')) IN ('Y', 'N'), false) AS again_ok
  FROM location_requests),
r AS (SELECT *, CASE WHEN NOT k_ok THEN 'kind' WHEN NOT city_ok THEN 'city'
                     WHEN NOT state_ok THEN 'state' WHEN NOT zip_ok THEN 'zip'
                     WHEN NOT again_ok THEN 'again' END AS reason FROM c)
SELECT request_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NOT NULL THEN NULL
            WHEN kind = '1' THEN city || ',' || upper(state) || ',US'
            WHEN kind = '2' THEN zip || ',US' END AS location
FROM r
"""

ANSWER_REQUESTS_SQL = rf"""
WITH {_FLAT},
r AS (SELECT *, coalesce(CASE kind
        WHEN '1' THEN regexp_matches(regexp_replace(city, '\s', '', 'g'), '^\p{{L}}+$')
                      AND regexp_matches(state, '^\p{{L}}{{2}}$')
        WHEN '2' THEN regexp_matches(zip, '^[0-9]{{5}}$') END, false) AS valid
      FROM location_requests),
a AS (SELECT r.request_id, max((g.received_at, g.report_id)) AS latest
      FROM r JOIN g ON r.valid AND r.kind = '1' AND g.received_at <= r.submitted_at
           AND lower(trim(g.city)) = lower(trim(r.city)) GROUP BY 1)
SELECT r.request_id, CASE WHEN NOT valid THEN 'invalid' WHEN g.report_id IS NULL THEN 'no report'
                          ELSE 'answered' END AS status,
       g.report_id, g.city, (g.temp - 273.15) * 9 / 5 + 32 AS temp_f, g.description
FROM r LEFT JOIN a USING (request_id) LEFT JOIN g ON (g.received_at, g.report_id) = a.latest
"""

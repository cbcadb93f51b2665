"""Weather-service replies stored one JSON document per row.

Replies are parsed without a schema, so a field that a report does not use can
have any type. Each reply is either a usable report or a reject with the first
reason that applies: NULL body, malformed JSON, an error reply, or a reply
missing the fields a report needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAIN_FIELDS = ("temp", "feels_like", "temp_min", "temp_max", "humidity", "pressure")
NUMBER_TYPES = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL)"


def _field(reply: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(reply, path, kind)


def _type(reply: Column, path: str) -> Column:
    """The JSON type of a field as text; NULL where the field is absent."""
    return F.schema_of_variant(_field(reply, path, "variant"))


def parse_replies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reply`` (the fields that jobs use) and ``reason`` (NULL for a usable report)."""
    # Inside brackets, text after the object's end makes the whole malformed.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit("]")))
    out = df.withColumn("reply", whole)
    v = F.col("reply")
    is_object = _type(v, "$[0]").startswith("OBJECT") & _type(v, "$[1]").isNull()
    malformed = ~F.coalesce(is_object, F.lit(False))
    code = _field(v, "$[0].cod", "string")
    error = _type(v, "$[0].message").isNotNull() | (_type(v, "$[0].cod").isNotNull() & ~code.eqNullSafe("200"))
    complete = _type(v, "$[0].main.temp").rlike(NUMBER_TYPES) & (_type(v, "$[0].name") == "STRING")
    reason = (F.when(F.col(body).isNull(), "null").when(malformed, "malformed")
              .when(error, "error").when(~F.coalesce(complete, F.lit(False)), "incomplete"))
    main = [_field(v, f"$[0].main.{f}", "double").alias(f) for f in MAIN_FIELDS]
    used = F.struct(
        _field(v, "$[0].name", "string").alias("name"), _field(v, "$[0].message", "string").alias("message"),
        F.struct(*main).alias("main"), _field(v, "$[0].weather[0].description", "string").alias("description"))
    return out.withColumns({"reason": reason, "reply": used})


def flatten(parsed: DataFrame, keep: tuple[str, ...] = ("report_id", "received_at")) -> DataFrame:
    """Usable reports as flat columns: city, the main fields as doubles, description."""
    r = F.col("reply")
    return parsed.filter(F.col("reason").isNull()).select(
        *keep, r["name"].alias("city"), *[r["main"][f].alias(f) for f in MAIN_FIELDS],
        r["description"].alias("description"))


def rejects(parsed: DataFrame, key: str = "report_id") -> DataFrame:
    """Rejected replies: key, reason, and the reply's message field when present."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        key, "reason", F.col("reply")["message"].alias("message"))


def kelvin_to_fahrenheit(k: Column) -> Column:
    return (k - F.lit(273.15)) * 9 / 5 + 32


def _fahrenheit(label: str, kelvin: str) -> Column:
    degrees = F.round(kelvin_to_fahrenheit(F.col(kelvin)), 2)
    return F.concat(F.lit(f"{label}: "), F.format_string("%.2f", degrees), F.lit(" F"))


def report_lines(flat: DataFrame, key: str = "report_id", details: bool = False) -> DataFrame:
    """The text lines a user sees for each usable report.

    ``details`` adds the felt, lowest and highest temperature and the pressure;
    such a line is NULL where the reply lacks its value.
    """
    more = [
        F.when(F.col(c).isNotNull(), _fahrenheit(label, c)).alias(f"line_{c}")
        for c, label in (("feels_like", "Feels like"), ("temp_min", "Lowest"), ("temp_max", "Highest"))
    ] + [F.concat(F.lit("Pressure: "), F.col("pressure").cast("long").cast("string"), F.lit(" hPa")).alias("line_pressure")]
    return flat.select(
        key,
        F.concat(F.lit("City: "), F.col("city")).alias("line_city"),
        _fahrenheit("Temperature", "temp").alias("line_temp"),
        F.concat(F.lit("Humidity: "), F.col("humidity").cast("long").cast("string"), F.lit("%"))
        .alias("line_humidity"),
        F.concat(F.lit("Sky: "), F.col("description")).alias("line_sky"),
        *(more if details else []),
    )

"""Decoding of current-weather JSON documents, as ``Column -> Column`` functions.

A document is parsed once with ``from_json`` into a struct whose leaves are
read as text.  Spark's JSON reader keeps the raw text of a number read into a
string field, so ``"temp": 3.5`` and ``"temp": "3.5"`` both give ``"3.5"``;
``try_cast`` then converts either form and turns anything non-numeric into
NULL instead of failing the job.  A document that is not valid JSON parses to
a struct of NULLs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabweather.functions.trips import ntz_literal

# The five paths read from a document, plus the response code.
DOC_SCHEMA = (
    "weather array<struct<main: string>>, "
    "main struct<temp: string, humidity: string>, "
    "wind struct<speed: string>, "
    "dt string, "
    "cod string"
)

# Weather condition (first ``weather[].main``, exact, case- and
# space-sensitive) -> stored category.  Anything else, NULL included, is
# "Autre" (other).
CATEGORY_LABELS = {
    "Clear": "Clair",
    "Rain": "Pluvieux",
    "Thunderstorm": "Orageux",
}
OTHER_CATEGORY = "Autre"
# The four labels a stored category may take.
ALLOWED_CATEGORIES = ("Clair", "Pluvieux", "Orageux", "Autre")

_EPOCH = datetime.datetime(1970, 1, 1)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_document(content: Column | str) -> Column:
    """Parse a document's text into the :data:`DOC_SCHEMA` struct; NULL if it is not exactly one JSON value."""
    listed = F.from_json(_listed(content), f"array<struct<{DOC_SCHEMA}>>")
    return F.when(is_document(content), F.get(listed, F.lit(0)))


def is_document(content: Column | str) -> Column:
    """True if the text is exactly one JSON value.

    The parser ignores what follows a complete value.  So the text is put into an array, where a
    further value shows, and into an object, where a closing bracket is an error.
    """
    member = F.concat(F.lit('{"d":'), _c(content), F.lit("}"))
    one = F.size(F.from_json(_listed(content), "array<string>")) == 1
    return (F.try_parse_json(member).isNotNull() & F.try_parse_json(_listed(content)).isNotNull()
            & F.coalesce(one, F.lit(False)))


def _listed(content: Column | str) -> Column:
    return F.concat(F.lit("["), _c(content), F.lit("]"))


def _number(text: Column) -> Column:
    """``text`` if it is written as a JSON number, else NULL (``5d`` and ``NaN`` are none)."""
    return F.when(F.trim(text).rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"), text)


def to_double(text: Column) -> Column:
    """Numeric text (a JSON number or a number sent as text) as DOUBLE."""
    return _number(text).try_cast("double")


def to_int(text: Column) -> Column:
    """Numeric text as INT; a whole number written with a fraction (``81.0``) converts too."""
    return F.coalesce(_number(text).try_cast("int"), _whole(to_double(text)).try_cast("int"))


def to_epoch_seconds(text: Column) -> Column:
    """Numeric text as whole epoch seconds (``BIGINT``)."""
    return F.coalesce(_number(text).try_cast("long"), _whole(to_double(text)).try_cast("long"))


def _whole(d: Column) -> Column:
    return F.when(d == F.floor(d), d)


def observation_time(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """Epoch seconds as the zoneless clock time in ``zone`` (``TIMESTAMP_NTZ``).

    The default gives UTC clock time.  The result does not depend on the
    session time zone.  Seconds outside the years 1 to 9999 give NULL.
    """
    seconds = _c(epoch_seconds)
    seconds = F.when(seconds.between(-62135596800, 253402300799), seconds)
    utc = F.timestamp_add("SECOND", seconds, ntz_literal(_EPOCH))
    if zone == "UTC":
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def weather_category(condition: Column | str) -> Column:
    """Condition -> ``Clair``/``Pluvieux``/``Orageux``; anything else ``Autre``."""
    c = _c(condition)
    expr = None
    for k, label in CATEGORY_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise(OTHER_CATEGORY)


def weather_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_c(ts))


def weather_day_of_week(ts: Column | str) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_c(ts))


def decoded_fields(doc: Column, zone: str = "UTC") -> dict[str, Column]:
    """The eight observation columns from a parsed document struct, in order."""
    ts = observation_time(to_epoch_seconds(doc["dt"]), zone)
    condition = F.get(doc["weather"], 0)["main"]
    return {
        "temperature": to_double(doc["main"]["temp"]),
        "humidite": to_int(doc["main"]["humidity"]),
        "vent_speed": to_double(doc["wind"]["speed"]),
        "condition_meteo": condition,
        "meteo_timestamp": ts,
        "category_meteo": weather_category(condition),
        "heure": weather_hour(ts),
        "jour_semaine": weather_day_of_week(ts),
    }

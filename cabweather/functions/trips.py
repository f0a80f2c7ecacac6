"""Per-row trip measures, as ``Column -> Column`` functions.

Every function is a built-in Spark expression: no Python runs per row, the
expressions fuse into the scan's generated code, and none needs a shuffle.
Timestamps are zoneless (``TIMESTAMP_NTZ``), so hours, weekdays and durations
are wall-clock values that do not depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabweather.functions.numeric import hundredths, round_ratio

# Distance band labels, in band order (distances are not converted; the
# labels keep the project's historic "km" wording).
DISTANCE_BANDS = ("0-2 km", "2-5 km", ">5 km")

# Payment type code -> label.  Any other code, 5 included, and NULL are
# "Inconnu" (unknown).
PAYMENT_LABELS = {
    1: "Carte de crédit",
    2: "Cash",
    3: "Gratuit",
    4: "Litige",
    6: "Trip annulé",
}
UNKNOWN_PAYMENT = "Inconnu"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trip_duration(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between pick-up and drop-off, from whole epoch seconds.

    Rounded to two decimals, ties away from zero.  Negative when the drop-off
    precedes the pick-up; NULL when either time is NULL.  On zoneless
    timestamps this is the wall-clock difference.
    """
    seconds = F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))
    return round_ratio(seconds * 100, F.lit(60), wide=False) / 100.0


def distance_band(distance: Column | str) -> Column:
    """``0-2 km`` up to 2, ``2-5 km`` up to 5, otherwise (NULL too) ``>5 km``."""
    d = _c(distance)
    return (F.when(d <= 2, DISTANCE_BANDS[0])
            .when(d <= 5, DISTANCE_BANDS[1])
            .otherwise(DISTANCE_BANDS[2]))


def payment_label(code: Column | str) -> Column:
    """Payment type code as its label; unknown codes and NULL give ``Inconnu``."""
    c = _c(code)
    expr = None
    for k, label in PAYMENT_LABELS.items():
        expr = F.when(c == k, label) if expr is None else expr.when(c == k, label)
    return expr.otherwise(UNKNOWN_PAYMENT)


def tip_percent(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare, ``tip / fare * 100``.

    Computed exactly from the two-decimal amounts and rounded to two decimals,
    ties away from zero; uncapped.  0 when the fare is NULL, zero or negative;
    NULL when the fare is positive and the tip NULL.
    """
    t = hundredths(tip)
    f = hundredths(fare)
    exact = round_ratio(t * 10000, f, wide=False) / 100.0
    return F.when(f.isNull() | (f <= 0), F.lit(0.0)).otherwise(exact)


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_c(ts))


def pickup_day_of_week(ts: Column | str) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7."""
    return F.dayofweek(_c(ts))


def pickup_zone_id(location: Column | str) -> Column:
    """The pick-up zone; a copy of ``PULocationID`` (no zone lookup)."""
    return _c(location)


def hour_start(ts: Column | str) -> Column:
    """Start of the clock hour of a zoneless timestamp, as ``TIMESTAMP_NTZ``.

    Unlike ``date_trunc``, this never passes through the session time zone,
    so every wall-clock hour exists and none is merged with another.
    """
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def ntz_literal(value: datetime.datetime) -> Column:
    """A wall-clock time as a ``TIMESTAMP_NTZ`` literal.

    ``F.lit`` of a Python datetime makes a session-zone ``TIMESTAMP``, which
    shifts when cast; casting its text is independent of the session zone.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(_c(ts), "yyyy-MM")


def file_year_month(file_name: Column | str) -> Column:
    """``YYYY-MM`` from a monthly file name such as ``yellow_tripdata_2026-01.parquet``."""
    return F.regexp_extract(_c(file_name), r"(\d{4}-\d{2})", 1)


_EPOCH = datetime.datetime(1970, 1, 1)


def event_instant(ts_ntz) -> F.Column:
    """A zoneless timestamp as the instant of the same UTC wall-clock time."""
    c = F.col(ts_ntz) if isinstance(ts_ntz, str) else ts_ntz
    return F.timestamp_seconds(F.unix_timestamp(c))


def instant_to_ntz(ts) -> F.Column:
    """Inverse of :func:`event_instant`."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("SECOND", F.unix_timestamp(c), ntz_literal(_EPOCH))

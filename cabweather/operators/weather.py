"""Weather observation table, document selection and document audits.

``dim_weather`` turns landed documents into observation rows, one row per
document whatever its content: a bad document becomes NULLs and ``Autre``.
Each document is parsed once; the projection keeps the row count and needs
no shuffle, so the same function serves batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabweather.functions import weather as W
from cabweather.functions.trips import hour_start

# The eight observation columns, in table order.
WEATHER_COLUMNS = (
    "temperature", "humidite", "vent_speed", "condition_meteo", "meteo_timestamp",
    "category_meteo", "heure", "jour_semaine",
)

_DOC = "_doc"


def dim_weather(docs: DataFrame, zone: str = "UTC", keep: tuple[str, ...] = (),
                content: str = "content") -> DataFrame:
    """Decode documents (a ``content`` text column) into observation rows.

    ``keep`` names document columns (such as ``doc_id``) to carry before the
    eight observation columns.  ``zone`` is the clock the observation time
    is expressed in (UTC by default).
    """
    parsed = docs.select(*[F.col(k) for k in keep], W.parse_document(content).alias(_DOC))
    fields = W.decoded_fields(F.col(_DOC), zone)
    return parsed.select(*[F.col(k) for k in keep],
                         *[fields[c].alias(c) for c in WEATHER_COLUMNS])


def latest_per_hour(docs: DataFrame, time_col: str = "fetched_at",
                    tie_col: str = "doc_id", hour_col: str = "fetch_hour") -> DataFrame:
    """The last document of each clock hour of ``time_col``.

    Greatest ``time_col`` wins, ties to the greatest ``tie_col``.  One
    aggregation: each task keeps one candidate per hour before the shuffle,
    so a busy hour costs no more than a quiet one.
    """
    order_key = F.struct(F.col(time_col), F.col(tie_col))
    payload = F.struct(*[F.col(c) for c in docs.columns])
    best = (docs.where(F.col(time_col).isNotNull())
            .groupBy(hour_start(time_col).alias(hour_col))
            .agg(F.max_by(payload, order_key).alias("_best")))
    return best.select(hour_col, *[F.col("_best")[c].alias(c) for c in docs.columns])


def document_status(docs: DataFrame) -> DataFrame:
    """Why a document carries no usable observation, if it does not.

    ``status`` is ``invalid_json`` when the text does not parse,
    ``error_response`` when it carries a ``cod`` other than 200,
    ``incomplete`` when any of the five observation paths is missing or not
    convertible, and NULL for a usable document.  ``cod`` is kept as text.
    """
    d = F.col(_DOC)
    valid = F.col("_valid")
    cod = d["cod"]
    cod_num = cod.try_cast("double")
    error = cod.isNotNull() & (cod_num.isNull() | (cod_num != 200))
    fields = W.decoded_fields(d)
    incomplete = (fields["temperature"].isNull() | fields["humidite"].isNull()
                  | fields["vent_speed"].isNull() | fields["condition_meteo"].isNull()
                  | fields["meteo_timestamp"].isNull())
    status = (F.when(~valid, "invalid_json")
              .when(error, "error_response")
              .when(incomplete, "incomplete"))
    return (docs.select("*", W.parse_document("content").alias(_DOC),
                        W.is_document("content").alias("_valid"))
            .select(*docs.columns, status.alias("status"),
                    F.when(valid, cod).alias("cod"))
            )

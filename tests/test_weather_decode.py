"""Weather document decoding and checks on hand-built documents.

The documents below are made up for the tests, including deliberately
broken ones (an error body, truncated JSON, numbers sent as text).
"""

import datetime as dt

import pytest
from cabweather.operators.weather import WEATHER_COLUMNS, dim_weather, document_status

DOC = """{
  "weather": [{"main": "Rain"}, {"main": "Mist"}],
  "main": {"temp": 3.5, "humidity": 81},
  "wind": {"speed": 4.1},
  "dt": 1704650400
}"""


def _decode(spark, contents, zone="UTC"):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(contents)], "doc_id long, content string")
    return [tuple(r) for r in dim_weather(df, zone=zone, keep=("doc_id",)).orderBy("doc_id")
            .select(*WEATHER_COLUMNS).collect()]


def test_decode_document(spark):
    assert _decode(spark, [DOC]) == [
        (3.5, 81, 4.1, "Rain", dt.datetime(2024, 1, 7, 18, 0), "Pluvieux", 18, 1)]


def test_decode_in_new_york_clock(spark):
    r = _decode(spark, [DOC], zone="America/New_York")[0]
    assert r[4] == dt.datetime(2024, 1, 7, 13, 0) and r[6] == 13


def test_numbers_sent_as_text(spark):
    doc = DOC.replace("3.5", '"3.5"').replace("81", '"81"').replace("1704650400", '"1704650400"')
    assert _decode(spark, [doc])[0][:3] == (3.5, 81, 4.1)


@pytest.mark.parametrize("cond", ["Drizzle", "Snow", "clear", "Rain "])
def test_other_categories(spark, cond):
    assert _decode(spark, [DOC.replace('"Rain"', f'"{cond}"')])[0][5] == "Autre"


def test_empty_weather_array(spark):
    r = _decode(spark, [DOC.replace('[{"main": "Rain"}, {"main": "Mist"}]', "[]")])[0]
    assert r[3] is None and r[5] == "Autre"


def test_error_and_truncated_documents(spark):
    rows = _decode(spark, ['{"cod": 401, "message": "Invalid API key"}', DOC[:40], "not json"])
    assert rows == [(None,) * 5 + ("Autre", None, None)] * 3


def test_document_status(spark):
    docs = spark.createDataFrame(
        [(1, "a", DOC), (2, "b", '{"cod": 401}'), (3, "c", '{"cod": "404"}'), (4, "d", DOC[:40]),
         (5, "e", DOC.replace('"wind": {"speed": 4.1},', "")),
         (6, "f", DOC.replace('"dt": 1704650400', '"dt": 1704650400, "cod": 200'))],
        "doc_id long, file_name string, content string")
    got = {r.doc_id: (r.status, r.cod) for r in document_status(docs).collect()}
    assert got[1] == (None, None)
    assert got[2] == ("error_response", "401")
    assert got[3] == ("error_response", "404")
    assert got[4] == ("invalid_json", None)
    assert got[5] == ("incomplete", None)
    assert got[6][0] is None and got[6][1] == "200"


def test_decode_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = _decode(spark, [DOC])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0][4] == dt.datetime(2024, 1, 7, 18, 0) and rows[0][6] == 18


def test_malformed_documents_give_nulls(spark):
    """Made-up documents: an absurd time, trailing text, and texts that only look like numbers."""
    texts = ['{"dt": 100000000000000, "main": {"temp": 1}}', '{"dt": 0, "main": {"temp": 1}} xyz',
             '{"dt": 0, "main": {"temp": "5d"}}', '{"dt": 0, "main": {"temp": "NaN"}}']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, content string")
    rows = dim_weather(docs, keep=("doc_id",)).orderBy("doc_id").collect()
    assert [r.temperature for r in rows] == [1.0, None, None, None]
    assert [r.meteo_timestamp is None for r in rows] == [True, True, False, False]


@pytest.mark.parametrize("after", [',"e":{}', ",{}", ",null", "]", "],[1", " {}"])
def test_text_after_the_document_makes_it_invalid(spark, after):
    assert _decode(spark, [DOC + after]) == [(None,) * 5 + ("Autre", None, None)]
    docs = spark.createDataFrame([(1, "a", DOC + after)], "doc_id long, file_name string, content string")
    assert document_status(docs).first().status == "invalid_json"

"""Taxi-trip and weather analytics on Spark.

The package turns monthly taxi trip records and landed weather documents into
a trip fact table, a weather observation table and a small warehouse of
models and reports that relate mobility to weather.

Layout:

* ``functions`` - ``Column -> Column`` building blocks (derived trip measures,
  weather decoding, exact rounding).
* ``operators`` - ``DataFrame -> DataFrame`` steps (fact table, weather table,
  joins, aggregates, checks, data-quality audits).
* ``sources`` - reading and writing tables, files and JDBC targets.
* ``plans`` - runnable jobs ``job(spark, data_dir, ...)`` that read the input
  tables from a folder and return a result DataFrame.
* ``streaming`` - Structured Streaming versions of the weather and trip loads.
"""

__version__ = "0.1.0"

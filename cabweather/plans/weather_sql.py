"""DuckDB statements of what the weather jobs return.

Documents are decoded with DuckDB's JSON functions: ``->>`` gives a leaf as
text whether it was sent as a number or as a string, and ``TRY_CAST`` turns
non-numeric text into NULL; a document that is not valid JSON decodes to
NULLs.
"""

from cabweather.plans.sqlparts import avg2, hour_start, pct2

_J = "(CASE WHEN json_valid(content) THEN CAST(content AS JSON) END)"
_DT = (f"COALESCE(TRY_CAST({_J}->>'$.dt' AS BIGINT), "
       f"CAST(TRY_CAST({_J}->>'$.dt' AS DOUBLE) AS BIGINT))")
_TS = f"make_timestamp(CAST({_DT} AS BIGINT) * 1000000)"
_COND = f"({_J}->'$.weather[0]'->>'main')"

DECODED_COLUMNS = f"""TRY_CAST({_J}->>'$.main.temp' AS DOUBLE) AS temperature,
    TRY_CAST({_J}->>'$.main.humidity' AS INTEGER) AS humidite,
    TRY_CAST({_J}->>'$.wind.speed' AS DOUBLE) AS vent_speed,
    {_COND} AS condition_meteo,
    {_TS} AS meteo_timestamp,
    CASE {_COND} WHEN 'Clear' THEN 'Clair' WHEN 'Rain' THEN 'Pluvieux'
         WHEN 'Thunderstorm' THEN 'Orageux' ELSE 'Autre' END AS category_meteo,
    CAST(hour({_TS}) AS INTEGER) AS heure,
    CAST(dayofweek({_TS}) + 1 AS INTEGER) AS jour_semaine"""

WEATHER_COLUMNS = """temperature, humidite, vent_speed, condition_meteo, meteo_timestamp,
    category_meteo, heure, jour_semaine"""

DECODE_WEATHER_DOCS_SQL = f"SELECT doc_id, {DECODED_COLUMNS} FROM weather_docs"

INGEST_WEATHER_BATCH_SQL = f"SELECT {DECODED_COLUMNS} FROM weather_docs"

LOAD_WEATHER_FOLDER_SQL = f"SELECT doc_id || '.json' AS file_name, {DECODED_COLUMNS} FROM weather_docs"

CONSUME_WEATHER_FILES_ONCE_SQL = f"""SELECT {WEATHER_COLUMNS} FROM weather_history
UNION ALL SELECT {DECODED_COLUMNS} FROM weather_docs"""

_LATEST_DOCS = """(SELECT * FROM (
    SELECT date_trunc('hour', fetched_at) AS fetch_hour, doc_id, file_name, fetched_at, content,
           row_number() OVER (PARTITION BY date_trunc('hour', fetched_at)
                              ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM weather_docs) WHERE rn = 1)"""

LATEST_WEATHER_DOC_PER_HOUR_SQL = f"""SELECT fetch_hour, doc_id, file_name, fetched_at, content
FROM {_LATEST_DOCS}"""

HOURLY_WEATHER_LOAD_SQL = f"SELECT fetch_hour, {DECODED_COLUMNS} FROM {_LATEST_DOCS}"

WEATHER_UPSERT_BY_OBSERVATION_SQL = f"""SELECT {WEATHER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY meteo_timestamp
                               ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM (SELECT doc_id, fetched_at, {DECODED_COLUMNS} FROM weather_docs)
  WHERE meteo_timestamp IS NOT NULL) WHERE rn = 1"""

WEATHER_HISTORY_LOAD_LEDGER_SQL = f"""SELECT doc_id, file_name, fetched_at, {DECODED_COLUMNS} FROM weather_docs
UNION ALL SELECT NULL, NULL, NULL, {WEATHER_COLUMNS} FROM weather_history"""

MULTI_CITY_WEATHER_LOAD_SQL = f"""SELECT city_id, obs_hour, doc_id, {WEATHER_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, obs_hour ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM (SELECT *, date_trunc('hour', meteo_timestamp) AS obs_hour
        FROM (SELECT city_id, doc_id, fetched_at, {DECODED_COLUMNS} FROM city_weather_docs))
  WHERE obs_hour IS NOT NULL) WHERE rn = 1"""

WEATHER_CHECK_VIOLATIONS_SQL = f"""SELECT {WEATHER_COLUMNS},
    concat_ws(',', CASE WHEN category_meteo IS NOT NULL AND category_meteo NOT IN
                             ('Clair', 'Pluvieux', 'Orageux', 'Autre') THEN 'category' END,
                   CASE WHEN heure IS NOT NULL AND heure NOT BETWEEN 0 AND 23 THEN 'hour' END)
        AS violation
FROM weather_history
WHERE (category_meteo IS NOT NULL AND category_meteo NOT IN ('Clair', 'Pluvieux', 'Orageux', 'Autre'))
   OR (heure IS NOT NULL AND heure NOT BETWEEN 0 AND 23)"""

_COD = f"({_J}->>'$.cod')"
_INCOMPLETE = (f"TRY_CAST({_J}->>'$.main.temp' AS DOUBLE) IS NULL "
               f"OR TRY_CAST({_J}->>'$.main.humidity' AS INTEGER) IS NULL "
               f"OR TRY_CAST({_J}->>'$.wind.speed' AS DOUBLE) IS NULL "
               f"OR {_COND} IS NULL OR {_DT} IS NULL")

WEATHER_DOC_PARSE_ERRORS_SQL = f"""SELECT doc_id, file_name, status, cod FROM (
  SELECT doc_id, file_name, {_COD} AS cod,
    CASE WHEN NOT json_valid(content) THEN 'invalid_json'
         WHEN {_COD} IS NOT NULL AND COALESCE(TRY_CAST({_COD} AS DOUBLE) <> 200, TRUE)
              THEN 'error_response'
         WHEN {_INCOMPLETE} THEN 'incomplete' END AS status
  FROM weather_docs) WHERE status IS NOT NULL"""

_OBS_DOCS = f"""(SELECT doc_id, fetched_at, content, {_TS} AS meteo_timestamp
  FROM weather_docs WHERE {_DT} IS NOT NULL)"""

WEATHER_DOC_DUPLICATES_SQL = f"""SELECT meteo_timestamp, COUNT(*) AS n_docs,
    MIN(fetched_at) AS first_fetched, MAX(fetched_at) AS last_fetched,
    COUNT(DISTINCT content) = 1 AS same_content
FROM {_OBS_DOCS} GROUP BY meteo_timestamp HAVING COUNT(*) >= 2"""

LATE_WEATHER_DOCS_SQL = f"""SELECT doc_id, meteo_timestamp, fetched_at,
    (epoch_us(fetched_at) - epoch_us(meteo_timestamp)) / 60000000.0 AS delay_minutes
FROM {_OBS_DOCS} WHERE fetched_at > meteo_timestamp + INTERVAL 1 HOUR"""

WEATHER_HISTORY_DEDUPE_SQL = f"""SELECT {WEATHER_COLUMNS}, COUNT(*) AS n_copies
FROM weather_history GROUP BY ALL"""

WEATHER_COVERAGE_GAPS_SQL = f"""WITH hours AS (
  SELECT range AS hour_start, row_number() OVER (ORDER BY range) AS i
  FROM range(TIMESTAMP '2026-01-01', TIMESTAMP '2026-04-01', INTERVAL 1 HOUR)),
empty AS (
  SELECT hour_start, i FROM hours WHERE hour_start NOT IN (
    SELECT {hour_start('meteo_timestamp')} FROM weather_history
    WHERE meteo_timestamp IS NOT NULL)),
runs AS (SELECT hour_start, i - row_number() OVER (ORDER BY i) AS g FROM empty)
SELECT hour_start, CAST(COUNT(*) OVER (PARTITION BY g) AS INTEGER) AS run_hours FROM runs"""

_ALL_ORDER = ("temperature NULLS FIRST, humidite NULLS FIRST, vent_speed NULLS FIRST, "
              "condition_meteo NULLS FIRST, heure NULLS FIRST, jour_semaine NULLS FIRST")

WEATHER_CATEGORY_EPISODES_SQL = f"""WITH r AS (
  SELECT DISTINCT {WEATHER_COLUMNS} FROM weather_history WHERE meteo_timestamp IS NOT NULL),
s AS (SELECT *, CASE WHEN lag(category_meteo) OVER w IS NOT DISTINCT FROM category_meteo
                     THEN 0 ELSE 1 END AS st
      FROM r WINDOW w AS (ORDER BY meteo_timestamp, category_meteo, {_ALL_ORDER})),
e AS (SELECT *, SUM(st) OVER (ORDER BY meteo_timestamp, category_meteo, {_ALL_ORDER}
                              ROWS UNBOUNDED PRECEDING) AS ep FROM s)
SELECT first(category_meteo) AS category_meteo, MIN(meteo_timestamp) AS start_ts,
       MAX(meteo_timestamp) AS end_ts, COUNT(*) AS n_observations FROM e GROUP BY ep"""

WEATHER_DAILY_SUMMARY_SQL = f"""WITH w AS (SELECT * FROM weather_history WHERE meteo_timestamp IS NOT NULL),
d AS (SELECT CAST(meteo_timestamp AS DATE) AS obs_date, COUNT(*) AS nb_observations,
             MIN(temperature) AS temp_min, MAX(temperature) AS temp_max,
             {avg2('temperature')} AS temp_moyenne FROM w GROUP BY 1),
c AS (SELECT obs_date, category_meteo FROM (
        SELECT CAST(meteo_timestamp AS DATE) AS obs_date, category_meteo,
               row_number() OVER (PARTITION BY CAST(meteo_timestamp AS DATE)
                                  ORDER BY COUNT(*) DESC, category_meteo) AS rn
        FROM w GROUP BY 1, 2) WHERE rn = 1)
SELECT d.obs_date, nb_observations, temp_min, temp_max, temp_moyenne,
       c.category_meteo AS categorie_dominante
FROM d JOIN c ON d.obs_date = c.obs_date"""

CATEGORY_SHARE_BY_HOUR_SQL = f"""SELECT heure, category_meteo, nb_observations,
    {pct2('nb_observations', 'SUM(nb_observations) OVER (PARTITION BY heure)')} AS share_pct
FROM (SELECT heure, category_meteo, COUNT(*) AS nb_observations FROM weather_history
      WHERE heure IS NOT NULL GROUP BY 1, 2)"""

DEMAND_TEMPERATURE_CORRELATION_SQL = f"""WITH y AS (
  SELECT {hour_start('meteo_timestamp')} AS h, AVG(temperature) AS y FROM weather_history
  WHERE meteo_timestamp >= TIMESTAMP '2026-01-01' AND meteo_timestamp < TIMESTAMP '2026-04-01'
  GROUP BY 1 HAVING AVG(temperature) IS NOT NULL),
x AS (
  SELECT {hour_start('tpep_pickup_datetime')} AS h, COUNT(*) AS x FROM yellow_trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01'
    AND tpep_pickup_datetime < TIMESTAMP '2026-04-01' GROUP BY 1)
SELECT COUNT(*) AS n_hours, corr(CAST(COALESCE(x.x, 0) AS DOUBLE), y.y) AS correlation
FROM y LEFT JOIN x ON y.h = x.h"""

WEATHER_CATEGORY_COUNTS_SQL = f"""SELECT category_meteo, COUNT(*) AS nb_documents
FROM (SELECT {DECODED_COLUMNS} FROM weather_docs) GROUP BY category_meteo"""

WEATHER_LATEST_PER_HOUR_SQL = f"""SELECT obs_hour, doc_id, fetched_at, meteo_timestamp,
    category_meteo, temperature FROM (
  SELECT {hour_start('meteo_timestamp')} AS obs_hour, *,
         row_number() OVER (PARTITION BY {hour_start('meteo_timestamp')}
                            ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM (SELECT doc_id, fetched_at, {DECODED_COLUMNS} FROM weather_docs)
  WHERE meteo_timestamp IS NOT NULL) WHERE rn = 1"""

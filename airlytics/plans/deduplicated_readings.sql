-- Deduplicated readings from the raw table, written independently of the Spark
-- plan for use as a cross-check: parse, impute missing cities by a brute-force
-- 3-nearest-neighbour vote, keep value >= 0, and collapse equal readings keeping
-- the smallest record_id. The limit rules are not applied yet.
WITH missing_tokens(t) AS (
  VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
         ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'),
         ('nan'), ('null')
),
texts AS (
  SELECT
    record_id,
    CASE WHEN country_code IN (SELECT t FROM missing_tokens) THEN NULL ELSE country_code END AS country_code,
    CASE WHEN city IN (SELECT t FROM missing_tokens) THEN NULL ELSE city END AS city,
    CASE WHEN coordinates IN (SELECT t FROM missing_tokens) THEN NULL ELSE coordinates END AS coordinates,
    CASE WHEN pollutant IN (SELECT t FROM missing_tokens) THEN NULL ELSE pollutant END AS pollutant,
    CASE WHEN unit IN (SELECT t FROM missing_tokens) THEN NULL ELSE unit END AS unit,
    CASE WHEN "value" IN (SELECT t FROM missing_tokens) THEN NULL ELSE "value" END AS value_text,
    CASE WHEN last_updated IN (SELECT t FROM missing_tokens) THEN NULL ELSE last_updated END AS last_updated_text,
    CASE WHEN country_label IN (SELECT t FROM missing_tokens) THEN NULL ELSE country_label END AS country_label
  FROM air_readings
),
split AS (
  SELECT *,
    string_split(coordinates, ',') AS parts,
    regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS v
  FROM texts
),
typed AS (
  SELECT
    record_id, country_code, city, coordinates, pollutant, unit, last_updated_text, country_label,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(v AS DOUBLE) END AS "value",
    CASE WHEN len(parts) IN (1, 2)
          AND regexp_full_match(trim(parts[1], E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND (len(parts) = 1 OR regexp_full_match(trim(parts[2], E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN CAST(trim(parts[1], E' \t\n\r') AS DOUBLE) END AS latitude,
    CASE WHEN len(parts) = 2
          AND regexp_full_match(trim(parts[1], E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND regexp_full_match(trim(parts[2], E' \t\n\r'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(parts[2], E' \t\n\r') AS DOUBLE) END AS longitude,
    CASE WHEN regexp_full_match(last_updated_text,
           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(
           CASE WHEN regexp_matches(last_updated_text, '(Z|[+-][0-9]{2}:[0-9]{2})$')
                THEN last_updated_text ELSE last_updated_text || 'Z' END AS TIMESTAMPTZ)
    END AS last_updated
  FROM split
),
voters AS (
  SELECT record_id, latitude, longitude, city FROM typed
  WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
candidate_sites AS (
  SELECT DISTINCT latitude, longitude FROM typed
  WHERE city IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
ranked AS (
  SELECT q.latitude, q.longitude, v.city,
    row_number() OVER (
      PARTITION BY q.latitude, q.longitude
      ORDER BY sqrt((q.latitude - v.latitude) * (q.latitude - v.latitude)
                    + (q.longitude - v.longitude) * (q.longitude - v.longitude)), v.city, v.record_id
    ) AS rnk
  FROM candidate_sites q CROSS JOIN voters v
),
votes AS (
  SELECT latitude, longitude, city, count(*) AS n FROM ranked WHERE rnk <= 3
  GROUP BY latitude, longitude, city
),
predictions AS (
  SELECT latitude, longitude, city AS predicted_city FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY n DESC, city) AS pick FROM votes
  ) WHERE pick = 1
),
imputed AS (
  SELECT t.record_id, t.country_code,
    CASE WHEN t.city IS NULL AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
         THEN p.predicted_city ELSE t.city END AS city,
    t.coordinates, t.latitude, t.longitude, t.pollutant, t.unit, t."value",
    t.last_updated, t.last_updated_text, t.country_label
  FROM typed t
  LEFT JOIN predictions p ON t.latitude = p.latitude AND t.longitude = p.longitude
),
deduplicated AS (
  SELECT min(record_id) AS record_id, country_code, city, coordinates, latitude, longitude, pollutant,
         unit, "value", last_updated, country_label
  FROM imputed
  WHERE "value" >= 0
  GROUP BY country_code, city, coordinates, latitude, longitude, pollutant, unit, "value",
           last_updated_text, last_updated, country_label
)
SELECT * FROM deduplicated

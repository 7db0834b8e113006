-- Every delivery with its typed payload and the reason, if any, for refusing it. The leading object
-- is cut out by a pattern that allows three levels of nesting.
-- uses: utc_messages
WITH objects AS (
    SELECT value,
           regexp_extract(value, replace(
               '^[ \t\r\n]*\{(?:@|\{(?:@|\{(?:@)*\})*\})*\}', '@', '"(?:[^"\\]|\\.)*"|[^"{}]'
           )) AS object
    FROM (SELECT DISTINCT value FROM utc_messages)
),
well_formed AS MATERIALIZED (
    SELECT * FROM objects
    WHERE json_valid(object)
      AND NOT regexp_matches(
          regexp_replace(object, '"(?:[^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|[Ii]nf|nan|-NaN'
      )
),
members AS (
    SELECT w.value, m.key AS name, m.type, m.value ->> '$' AS text
    FROM well_formed w, json_each(w.object) m
    QUALIFY row_number() OVER (PARTITION BY w.value, m.key ORDER BY m.id DESC) = 1
),
fields(position, name) AS (
    VALUES (1, 'ride_id'), (2, 'point_idx'), (3, 'latitude'), (4, 'longitude'), (5, 'timestamp'),
           (6, 'meter_reading'), (7, 'meter_increment'), (8, 'ride_status'), (9, 'passenger_count')
),
judged AS (
    SELECT w.value, f.position, f.name, m.text,
           m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AS is_number,
           CASE
               WHEN f.name = 'ride_id' THEN is_number OR (m.type = 'VARCHAR' AND m.text <> '')
               WHEN f.name = 'ride_status' THEN is_number OR m.type = 'VARCHAR'
               WHEN f.name IN ('point_idx', 'passenger_count')
                   THEN m.type IN ('BIGINT', 'UBIGINT') AND try_cast(m.text AS INT) IS NOT NULL
               WHEN f.name = 'timestamp'
                   THEN try_cast(m.text AS TIMESTAMPTZ) IS NOT NULL AND regexp_full_match(
                       m.text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
                   )
               ELSE is_number
           END AS fits,
           CASE
               WHEN coalesce(m.type, 'NULL') = 'NULL' THEN 'missing field: ' || f.name
               WHEN NOT fits THEN 'bad value: ' || f.name
           END AS fault
    FROM (SELECT value, unnest(range(1, 10)) AS position FROM well_formed) w
    JOIN fields f USING (position)
    LEFT JOIN members m ON m.value = w.value AND m.name = f.name
),
payloads AS (
    SELECT value, arg_min(fault, position) AS fault, map_from_entries(list((name, text))) AS texts
    FROM judged
    GROUP BY value
)
SELECT message_id, received_at, watermark, m.value,
       date_trunc('millisecond', ts) AS ts,
       texts['ride_id'] AS ride_id,
       try_cast(texts['point_idx'] AS INT) AS point_idx,
       try_cast(texts['latitude'] AS DOUBLE) AS latitude,
       try_cast(texts['longitude'] AS DOUBLE) AS longitude,
       date_trunc(
           'millisecond', make_timestamp(epoch_us(try_cast(texts['timestamp'] AS TIMESTAMPTZ)))
       ) AS timestamp,
       try_cast(texts['meter_reading'] AS DOUBLE) AS meter_reading,
       try_cast(texts['meter_increment'] AS DOUBLE) AS meter_increment,
       texts['ride_status'] AS ride_status,
       try_cast(texts['passenger_count'] AS INT) AS passenger_count,
       CASE
           WHEN m.value IS NULL OR regexp_full_match(m.value, '[ \t\r\n]*') THEN 'empty message'
           WHEN p.value IS NULL THEN 'malformed JSON'
           ELSE fault
       END AS error_message
FROM utc_messages m
LEFT JOIN payloads p ON p.value = m.value

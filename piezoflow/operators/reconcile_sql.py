"""Reference SQL (DuckDB dialect) for the exploded readings of delivered batches
and the reports built on them, written with DuckDB's JSON path functions."""

from piezoflow.operators.messages_sql import (DECIDERS_SQL, MESSAGE_BURSTS_SQL,
                                             PHOTO_CANDIDATES_SQL)

_ID_TEXT = """CASE json_type(r, '$.id')
    WHEN 'VARCHAR' THEN json_extract_string(r, '$.id')
    WHEN 'BIGINT' THEN json_extract_string(r, '$.id')
    WHEN 'UBIGINT' THEN json_extract_string(r, '$.id')
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(r, '$.id')::DOUBLE = floor(json_extract(r, '$.id')::DOUBLE)
                            THEN CAST(CAST(json_extract(r, '$.id')::DOUBLE AS BIGINT) AS VARCHAR)
                            ELSE json_extract_string(r, '$.id') END
    ELSE NULL END"""

_CODE = """coalesce(CASE json_type(r, '$.CD_PIEZOMETRO')
    WHEN 'BIGINT' THEN json_extract(r, '$.CD_PIEZOMETRO')::BIGINT
    WHEN 'UBIGINT' THEN TRY_CAST(json_extract(r, '$.CD_PIEZOMETRO') AS BIGINT)
    WHEN 'DOUBLE' THEN CASE WHEN json_extract(r, '$.CD_PIEZOMETRO')::DOUBLE
                                 = floor(json_extract(r, '$.CD_PIEZOMETRO')::DOUBLE)
                            THEN CAST(json_extract(r, '$.CD_PIEZOMETRO')::DOUBLE AS BIGINT) END
    WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(r, '$.CD_PIEZOMETRO'),
                                                    '-?[0-9]+(\\.0*)?')
                             THEN TRY_CAST(regexp_replace(json_extract_string(r, '$.CD_PIEZOMETRO'),
                                                          '\\.0*$', '') AS BIGINT) END
    END, 0)"""

EXPLODED_SQL = f"""
WITH d AS ({DECIDERS_SQL}), b AS ({MESSAGE_BURSTS_SQL}),
bt AS (SELECT d.stream_id, d.seq AS batch_seq, d.payload, d.burst_first_seq, b.first_ts AS burst_first_ts,
              b.flush_ts FROM d
       JOIN b ON b.stream_id = d.stream_id AND b.first_seq = d.burst_first_seq
       WHERE d.outcome = 'batch'),
cats AS (SELECT stream_id, batch_seq, payload, burst_first_seq, burst_first_ts, flush_ts,
                unnest(json_keys(payload, '$.Campo')) AS category,
                unnest(range(len(json_keys(payload, '$.Campo'))::BIGINT)) AS cat_pos
         FROM bt),
lists AS (SELECT stream_id, batch_seq, burst_first_seq, burst_first_ts, flush_ts, category, cat_pos,
                 json_extract(payload, '$.Campo') -> category AS lst FROM cats),
rows AS (SELECT stream_id, batch_seq, burst_first_seq, burst_first_ts, flush_ts, category, cat_pos, lst,
                unnest(range(json_array_length(lst)::BIGINT)) AS pos
         FROM lists WHERE json_type(lst) = 'ARRAY'),
r AS (SELECT *, lst -> ('$[' || pos || ']') AS r FROM rows)
SELECT stream_id, batch_seq, burst_first_seq, burst_first_ts, flush_ts, category,
       cat_pos::INTEGER AS cat_pos, pos::INTEGER AS pos,
       {_ID_TEXT} AS reading_id,
       json_type(r, '$.caminho_imagem') = 'VARCHAR' AS own_is_text,
       {_CODE} AS instrument_code,
       json_extract_string(r, '$.caminho_imagem') AS own_image,
       json_type(r, '$.foto') IS NOT NULL AS has_inline_photo,
       CASE WHEN json_type(r, '$.id') IS NULL THEN 'missing'
            WHEN json_type(r, '$.id') = 'NULL' THEN 'null' END AS id_state
FROM r
"""

EXPLODE_READINGS_SQL = f"""
SELECT stream_id, batch_seq, category, cat_pos, pos, reading_id, instrument_code, own_image,
       has_inline_photo
FROM ({EXPLODED_SQL}) e
"""

PHOTO_URLS_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, reading_id || '.jpg' AS file_name,
       'http://fotos.exemplo.invalid:3001/ver-fotos/' || reading_id || '.jpg' AS url
FROM ({EXPLODED_SQL}) e WHERE reading_id IS NOT NULL
"""

READINGS_WITHOUT_ID_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, id_state FROM ({EXPLODED_SQL}) e
WHERE id_state IS NOT NULL
"""

UNKNOWN_INSTRUMENT_READINGS_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, instrument_code,
       CASE WHEN instrument_code = 0 THEN 'no_code' ELSE 'unknown_code' END AS reason
FROM ({EXPLODED_SQL}) e
WHERE instrument_code = 0
   OR instrument_code NOT IN (SELECT instrument_id FROM instruments)
"""


_URL = "'http://fotos.exemplo.invalid:3001/ver-fotos/'"

# Per (stream, id): uploads and readings ordered by burst, uploads first, then
# seq and position; a reading consumes the upload right before it.
EVENTS_SQL = f"""
WITH e AS ({EXPLODED_SQL}),
ph AS (SELECT c.seq, c.stream_id, c.ts, c.photo_id, c.burst_first_seq,
              octet_length(from_base64(c.b64))::INTEGER AS n_bytes
       FROM ({PHOTO_CANDIDATES_SQL}) c WHERE c.b64 IS NOT NULL),
bf AS (SELECT stream_id, first_seq AS burst_first_seq, first_ts AS burst_first_ts
       FROM ({MESSAGE_BURSTS_SQL}) b),
ev AS (
  SELECT ph.stream_id, ph.photo_id AS id, bf.burst_first_ts, ph.burst_first_seq, 0 AS side,
         ph.seq AS ev_seq, -1 AS cat_pos, -1 AS pos, NULL::BIGINT AS batch_seq
  FROM ph JOIN bf USING (stream_id, burst_first_seq)
  UNION ALL
  SELECT stream_id, reading_id, burst_first_ts, burst_first_seq, 1, 0, cat_pos, pos, batch_seq
  FROM e WHERE reading_id IS NOT NULL)
SELECT *, lag(side) OVER w AS prev_side, lag(ev_seq) OVER w AS prev_seq,
       lead(side) OVER w AS next_side
FROM ev
WINDOW w AS (PARTITION BY stream_id, id
             ORDER BY burst_first_ts, burst_first_seq, side, ev_seq, cat_pos, pos)
"""

MATCH_PHOTOS_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, id AS reading_id, prev_seq AS photo_seq
FROM ({EVENTS_SQL}) v WHERE side = 1 AND prev_side = 0
"""

RESOLVED_SQL = f"""
WITH e AS ({EXPLODED_SQL}), m AS ({MATCH_PHOTOS_SQL}),
mf AS (SELECT m.*, e.flush_ts FROM m JOIN e USING (stream_id, batch_seq, cat_pos, pos)),
j AS (
  SELECT e.*, m.photo_seq,
         (SELECT arg_min(x.photo_seq, (x.flush_ts, x.batch_seq, x.cat_pos, x.pos)) FROM mf x
           WHERE x.reading_id = e.reading_id
             AND (x.flush_ts, x.batch_seq, x.cat_pos, x.pos) < (e.flush_ts, e.batch_seq, e.cat_pos, e.pos))
           AS first_stored_seq,
         e.reading_id IN (SELECT photo_id FROM photo_store) AS in_store
  FROM e LEFT JOIN m USING (stream_id, batch_seq, cat_pos, pos))
SELECT *,
  CASE WHEN photo_seq IS NOT NULL THEN 'new'
       WHEN reading_id IS NOT NULL AND (in_store OR first_stored_seq IS NOT NULL) THEN 'stored'
       WHEN own_is_text AND own_image <> '' THEN 'carried' ELSE 'none' END AS source
FROM j
"""

RECONCILED_READINGS_SQL = f"""
SELECT stream_id, batch_seq, flush_ts, category, cat_pos, pos, reading_id, source, photo_seq,
       CASE WHEN source IN ('new', 'stored') THEN {_URL} || reading_id || '.jpg'
            WHEN source = 'carried' THEN own_image END AS image_url
FROM ({RESOLVED_SQL}) r
"""

RESOLVE_IMAGE_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, source, image_url FROM ({RECONCILED_READINGS_SQL}) r
"""

IMAGE_SOURCE_COUNTS_SQL = f"""
SELECT stream_id, CAST(timezone('UTC', flush_ts) AS DATE) AS day, source, count(*) AS readings
FROM ({RECONCILED_READINGS_SQL}) r GROUP BY ALL
"""

MATCH_STORED_PHOTOS_SQL = f"""
SELECT stream_id, batch_seq, cat_pos, pos, reading_id, first_stored_seq
FROM ({RESOLVED_SQL}) r WHERE source = 'stored'
"""

PENDING_PHOTOS_SQL = f"""
WITH v AS ({EVENTS_SQL}),
ph AS (SELECT c.seq, c.ts, octet_length(from_base64(c.b64))::INTEGER AS n_bytes
       FROM ({PHOTO_CANDIDATES_SQL}) c WHERE c.b64 IS NOT NULL)
SELECT v.stream_id, v.id AS photo_id, v.ev_seq AS photo_seq, ph.ts AS photo_ts, ph.n_bytes
FROM v JOIN ph ON ph.seq = v.ev_seq
WHERE v.side = 0 AND v.next_side IS NULL
"""

APPEND_PHOTO_CATALOG_SQL = f"""
WITH e AS ({EXPLODED_SQL}), m AS ({MATCH_PHOTOS_SQL})
SELECT m.photo_seq, e.instrument_code, m.reading_id || '.jpg' AS file_name,
       {_URL} || m.reading_id || '.jpg' AS full_url
FROM m JOIN e USING (stream_id, batch_seq, cat_pos, pos)
"""

PHOTO_MATCH_LATENCY_SQL = f"""
WITH e AS ({EXPLODED_SQL}), m AS ({MATCH_PHOTOS_SQL}),
ph AS (SELECT seq, ts, burst_first_seq FROM ({PHOTO_CANDIDATES_SQL}) c WHERE b64 IS NOT NULL)
SELECT m.photo_seq, m.stream_id, m.batch_seq, ph.ts AS upload_ts, e.flush_ts,
       floor((epoch_us(e.flush_ts) - epoch_us(ph.ts)) / 1000)::BIGINT AS wait_ms,
       ph.burst_first_seq = e.burst_first_seq AS same_burst
FROM m JOIN e USING (stream_id, batch_seq, cat_pos, pos) JOIN ph ON ph.seq = m.photo_seq
"""

PHOTO_OVERWRITES_SQL = f"""
WITH e AS ({EXPLODED_SQL}), m AS ({MATCH_PHOTOS_SQL}),
w AS (SELECT m.photo_seq, m.reading_id,
             lag(m.photo_seq) OVER (PARTITION BY m.reading_id
                                    ORDER BY e.flush_ts, e.batch_seq, e.cat_pos, e.pos) AS previous_seq
      FROM m JOIN e USING (stream_id, batch_seq, cat_pos, pos))
SELECT photo_seq, reading_id AS photo_id, previous_seq FROM w
WHERE previous_seq IS NOT NULL OR reading_id IN (SELECT photo_id FROM photo_store)
"""

STORE_PHOTOS_SQL = f"""
WITH e AS ({EXPLODED_SQL}), m AS ({MATCH_PHOTOS_SQL}),
w AS (SELECT m.reading_id AS photo_id,
             arg_max(m.photo_seq, (e.flush_ts, e.batch_seq, e.cat_pos, e.pos)) AS written_seq
      FROM m JOIN e USING (stream_id, batch_seq, cat_pos, pos) GROUP BY 1),
ph AS (SELECT seq, from_base64(b64) AS content FROM ({PHOTO_CANDIDATES_SQL}) c WHERE b64 IS NOT NULL)
SELECT w.photo_id, ph.content, w.written_seq FROM w JOIN ph ON ph.seq = w.written_seq
UNION ALL
SELECT photo_id, content, NULL FROM photo_store WHERE photo_id NOT IN (SELECT photo_id FROM w)
"""

EXPIRED_PENDING_PHOTOS_SQL = f"""
WITH p AS ({PENDING_PHOTOS_SQL}), r AS (SELECT max(ts) AS ref FROM messages)
SELECT stream_id, photo_id, photo_seq, photo_ts,
       floor((epoch_us(ref) - epoch_us(photo_ts)) / 86400000000)::INTEGER AS age_days
FROM p CROSS JOIN r
WHERE epoch_us(ref) - epoch_us(photo_ts) > 7 * 86400000000
"""

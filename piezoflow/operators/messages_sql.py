"""Reference SQL (DuckDB dialect) for the message stages.

Bursts are numbered here with ``lag`` and a running sum, a different form from
the chunked running scan of the DataFrame plan.
"""

ROUTED_SQL = """
SELECT seq, stream_id, ts, ingested_at, topic, payload,
       CASE WHEN contains(topic, 'leituras') THEN 'readings'
            WHEN contains(topic, 'fotos') THEN 'photo' END AS kind,
       CASE WHEN NOT contains(topic, 'leituras') AND contains(topic, 'fotos')
            THEN regexp_extract(topic, '[^/]*$') END AS photo_id
FROM messages
WHERE (topic = 'obra/campo/leituras' OR topic = 'obra/campo/fotos'
       OR starts_with(topic, 'obra/campo/fotos/'))
  AND NOT starts_with(topic, 'obra/saida/piezometro')
"""

PARSED_SQL = f"""
SELECT r.*, json_valid(payload) AS ok,
       CASE WHEN json_valid(payload) THEN
         CASE json_type(payload::JSON)
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END
       END AS value_type
FROM ({ROUTED_SQL}) r
"""

ACCEPTED_SQL = f"""
SELECT * FROM ({PARSED_SQL}) p WHERE ok AND NOT (kind = 'photo' AND value_type = 'null')
"""

SESSIONIZED_SQL = f"""
WITH g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 2 SECOND
                 THEN 1 ELSE 0 END AS starts
  FROM ({ACCEPTED_SQL}) a WINDOW w AS (PARTITION BY stream_id ORDER BY ts, seq)),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY stream_id ORDER BY ts, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no
  FROM g)
SELECT *, first_value(seq) OVER (PARTITION BY stream_id, burst_no ORDER BY ts, seq) AS burst_first_seq
FROM n
"""

MESSAGE_BURSTS_SQL = f"""
SELECT stream_id, min(burst_first_seq) AS first_seq, arg_max(seq, (ts, seq)) AS last_seq,
       min(ts) AS first_ts, max(ts) AS last_ts, max(ts) + INTERVAL 2 SECOND AS flush_ts,
       count(*) AS message_count, count(*) FILTER (WHERE kind = 'readings') AS readings_count,
       count(*) FILTER (WHERE kind = 'photo') AS photo_count
FROM ({SESSIONIZED_SQL}) s GROUP BY stream_id, burst_no
"""

READ_MESSAGES_SQL = """
SELECT seq, stream_id, ts, topic, payload FROM messages
WHERE topic = 'obra/campo/leituras' OR topic = 'obra/campo/fotos'
   OR starts_with(topic, 'obra/campo/fotos/')
"""

DROP_OWN_OUTPUT_SQL = """
SELECT seq, stream_id, ts, topic, payload FROM messages
WHERE NOT starts_with(topic, 'obra/saida/piezometro')
"""

ROUTE_MESSAGES_SQL = f"SELECT seq, stream_id, ts, kind, photo_id FROM ({ROUTED_SQL}) r"

PARSE_MESSAGES_SQL = f"SELECT seq, stream_id, ts, kind, photo_id, value_type FROM ({ACCEPTED_SQL}) a"

# The deciding readings message of each burst and its outcome.
DECIDERS_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}),
d AS (
  SELECT stream_id, burst_first_seq, max(seq) AS seq FROM s WHERE kind = 'readings'
  GROUP BY stream_id, burst_first_seq)
SELECT s.*, json_extract(s.payload, '$.Campo') AS campo,
  CASE
    WHEN s.value_type = 'null'
      OR (s.value_type = 'boolean' AND NOT s.payload::JSON::BOOLEAN)
      OR (s.value_type = 'number' AND s.payload::JSON::DOUBLE = 0)
      OR (s.value_type = 'string' AND json_extract_string(s.payload, '$') = '') THEN 'cancelled'
    WHEN s.value_type = 'object'
      AND json_type(s.payload::JSON, '$.Campo') = 'OBJECT'
      AND list_bool_and([
            json_type(json_extract(s.payload, '$.Campo') -> k) = 'NULL'
            OR (json_type(json_extract(s.payload, '$.Campo') -> k) = 'ARRAY'
                AND coalesce(list_bool_and([t = 'OBJECT' FOR t IN
                      json_type(json_extract(s.payload, '$.Campo') -> k, '$[*]')]), true))
            FOR k IN json_keys(s.payload, '$.Campo')]) IS NOT FALSE
      THEN 'batch'
    ELSE 'invalid' END AS outcome
FROM s JOIN d USING (stream_id, burst_first_seq, seq)
"""

BURST_BATCHES_SQL = f"""
WITH b AS ({MESSAGE_BURSTS_SQL}), d AS ({DECIDERS_SQL})
SELECT d.stream_id, d.seq AS batch_seq, d.burst_first_seq, b.flush_ts,
       len(json_keys(d.payload, '$.Campo'))::INTEGER AS category_count,
       coalesce(list_sum([coalesce(json_array_length(d.campo -> k), 0)
                          FOR k IN json_keys(d.payload, '$.Campo')]), 0)::INTEGER AS reading_count
FROM d JOIN b ON b.stream_id = d.stream_id AND b.first_seq = d.burst_first_seq
WHERE d.outcome = 'batch'
"""

LAST_PHOTO_PER_ID_SQL = f"""
SELECT stream_id, burst_first_seq, photo_id, max(seq) AS photo_seq, arg_max(ts, seq) AS photo_ts,
       count(*) AS upload_count
FROM ({SESSIONIZED_SQL}) s WHERE kind = 'photo'
GROUP BY stream_id, burst_first_seq, photo_id
"""

# Photo text as standard, padded base64 when it is valid base64 of either alphabet.
_B64 = "json_extract_string(payload, '$.fotoBase64')"
PHOTO_CANDIDATES_SQL = f"""
SELECT s.*,
  CASE WHEN value_type = 'object' AND json_type(payload::JSON, '$.fotoBase64') = 'VARCHAR'
        AND regexp_full_match({_B64}, '[A-Za-z0-9+/_-]*={{0,2}}')
        AND length(rtrim({_B64}, '=')) % 4 <> 1
        AND (NOT contains({_B64}, '=')
             OR length({_B64}) % 4 = 0)
       THEN translate(rtrim({_B64}, '='), '-_', '+/')
            || repeat('=', (4 - length(rtrim({_B64}, '=')) % 4) % 4)
  END AS b64
FROM ({SESSIONIZED_SQL}) s WHERE kind = 'photo'
"""

DECODE_PHOTOS_SQL = f"""
SELECT seq, stream_id, ts, photo_id, from_base64(b64) AS content,
       octet_length(from_base64(b64))::INTEGER AS n_bytes
FROM ({PHOTO_CANDIDATES_SQL}) c WHERE b64 IS NOT NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT seq, stream_id, ts, topic,
       CASE WHEN NOT ok THEN 'invalid_json' ELSE 'null_photo' END AS reason
FROM ({PARSED_SQL}) p WHERE NOT ok OR (kind = 'photo' AND value_type = 'null')
UNION ALL
SELECT seq, stream_id, ts, topic, 'invalid_photo' FROM ({PHOTO_CANDIDATES_SQL}) c WHERE b64 IS NULL
UNION ALL
SELECT seq, stream_id, ts, topic, 'invalid_batch' FROM ({DECIDERS_SQL}) d WHERE outcome = 'invalid'
"""

LATE_MESSAGES_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}),
b AS (SELECT stream_id, burst_no, max(ts) + INTERVAL 2 SECOND AS flush_ts FROM s GROUP BY ALL)
SELECT s.seq, s.stream_id, s.burst_first_seq, s.ts, s.ingested_at,
       floor((epoch_us(s.ingested_at) - epoch_us(b.flush_ts)) / 1000)::BIGINT AS lateness_ms
FROM s JOIN b USING (stream_id, burst_no)
WHERE s.ingested_at > b.flush_ts
"""

SUPERSEDED_BATCHES_SQL = f"""
WITH s AS ({SESSIONIZED_SQL}), d AS ({DECIDERS_SQL})
SELECT s.seq, s.stream_id, s.burst_first_seq, d.seq AS winner_seq,
       CASE d.outcome WHEN 'batch' THEN 'replaced' WHEN 'cancelled' THEN 'cancelled'
            ELSE 'invalid' END AS outcome
FROM s JOIN d ON s.stream_id = d.stream_id AND s.burst_first_seq = d.burst_first_seq
WHERE s.kind = 'readings' AND s.seq <> d.seq
"""

CANCELLED_BURSTS_SQL = f"""
WITH b AS ({MESSAGE_BURSTS_SQL}), d AS ({DECIDERS_SQL})
SELECT b.stream_id, b.first_seq, b.flush_ts,
       CASE WHEN d.outcome IS NULL THEN 'no_batch' WHEN d.outcome = 'cancelled' THEN 'cancelled'
            ELSE 'invalid_batch' END AS cause, b.photo_count
FROM b LEFT JOIN d ON d.stream_id = b.stream_id AND d.burst_first_seq = b.first_seq
WHERE d.outcome IS NULL OR d.outcome <> 'batch'
"""

REDELIVERED_MESSAGES_SQL = f"""
WITH s AS ({SESSIONIZED_SQL})
SELECT s.seq, s.stream_id,
       (SELECT min(e.seq) FROM s e WHERE e.stream_id = s.stream_id
          AND e.burst_first_seq = s.burst_first_seq AND e.topic = s.topic
          AND e.payload = s.payload) AS original_seq,
       s.topic
FROM s
WHERE EXISTS (SELECT 1 FROM s e WHERE e.stream_id = s.stream_id
                AND e.burst_first_seq = s.burst_first_seq AND e.topic = s.topic
                AND e.payload = s.payload AND e.seq < s.seq)
"""

STREAM_ACTIVITY_SQL = f"""
WITH r AS ({ROUTED_SQL}), rej AS ({REJECTED_MESSAGES_SQL}), b AS ({MESSAGE_BURSTS_SQL}),
bb AS ({BURST_BATCHES_SQL}),
a AS (
  SELECT r.stream_id, CAST(timezone('UTC', r.ts) AS DATE) AS day,
         count(*) FILTER (WHERE rej.seq IS NULL) AS accepted, count(rej.seq) AS rejected
  FROM r LEFT JOIN rej ON rej.seq = r.seq GROUP BY ALL)
SELECT a.stream_id, a.day, a.accepted, a.rejected,
       (SELECT count(*) FROM b WHERE b.stream_id = a.stream_id
          AND CAST(timezone('UTC', b.flush_ts) AS DATE) = a.day) AS bursts,
       (SELECT count(*) FROM bb WHERE bb.stream_id = a.stream_id
          AND CAST(timezone('UTC', bb.flush_ts) AS DATE) = a.day) AS batches
FROM a
"""

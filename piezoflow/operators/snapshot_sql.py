"""Reference SQL (DuckDB dialect) for the snapshot operators.

Each statement states what an operator returns in a different form from the
DataFrame plan (correlated subqueries, per-byte decoding) and is used by the
tests to cross-check the Spark results over the same tables.
"""

from piezoflow.functions.text import C1_AS_CP1252

# Code points of the Windows-1252 letters for bytes 0x80-0x9F, in byte order.
_C1_CODEPOINTS = ", ".join(str(ord(ch)) for ch in C1_AS_CP1252)

# Characters trimmed after decoding: tab, LF, VT, FF, CR, space, no-break space.
_TRIM_SQL = "chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160)"


def cp1252_sql(col: str) -> str:
    """DuckDB expression decoding a Windows-1252 blob and trimming blanks."""
    code = f"('0x' || substr(hex({col}), 2 * i + 1, 2))::INTEGER"
    char = (f"chr(CASE WHEN {code} BETWEEN 128 AND 159 "
            f"THEN [{_C1_CODEPOINTS}][{code} - 127] ELSE {code} END)")
    decoded = (f"array_to_string(list_transform(range(0, octet_length({col})), "
               f"lambda i: {char}), '')")
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN octet_length({col}) = 0 THEN '' "
            f"ELSE trim({decoded}, {_TRIM_SQL}) END")


ACTIVE_FILTER_SQL = (
    "rtrim(decode(status), ' ') = 'A' AND company_id = 18"
)

ACTIVE_INSTRUMENTS_SQL = f"""
SELECT DISTINCT instrument_id, tag, name, type, status, company_id
FROM instruments
WHERE {ACTIVE_FILTER_SQL}
"""

LATEST_INSPECTION_DATE_SQL = """
SELECT instrument_id, max(inspected_at) AS latest_at
FROM inspections WHERE inspected_at IS NOT NULL
GROUP BY instrument_id
"""

LATEST_READING_SQL = """
SELECT i.instrument_id, i.inspected_at, max(i.reading) AS reading
FROM inspections i
WHERE i.inspected_at = (SELECT max(s.inspected_at) FROM inspections s
                        WHERE s.instrument_id = i.instrument_id)
GROUP BY i.instrument_id, i.inspected_at
"""

ACTIVE_LATEST_READING_SQL = f"""
SELECT p.instrument_id, p.tag, p.name, p.type, p.status, p.company_id,
       max(i.inspected_at) AS inspected_at, max(i.reading) AS reading
FROM (SELECT DISTINCT * FROM instruments) p
LEFT JOIN inspections i
  ON i.instrument_id = p.instrument_id
 AND i.inspected_at = (SELECT max(s.inspected_at) FROM inspections s
                       WHERE s.instrument_id = p.instrument_id)
WHERE rtrim(decode(p.status), ' ') = 'A' AND p.company_id = 18
GROUP BY p.instrument_id, p.tag, p.name, p.type, p.status, p.company_id
"""

DECODE_LEGACY_TEXT_SQL = f"""
SELECT DISTINCT instrument_id, {cp1252_sql('tag')} AS tag, {cp1252_sql('name')} AS name,
       {cp1252_sql('type')} AS type, {cp1252_sql('status')} AS status, company_id
FROM instruments
"""

SNAPSHOT_ITEMS_SQL = f"""
WITH a AS ({ACTIVE_LATEST_READING_SQL})
SELECT instrument_id, {cp1252_sql('tag')} AS tag, {cp1252_sql('name')} AS name,
       {cp1252_sql('type')} AS type, {cp1252_sql('status')} AS status, company_id,
       inspected_at, reading,
       coalesce(nullif({cp1252_sql('type')}, ''), 'OUTROS') AS group_type
FROM a
"""

ALL_COMPANIES_SNAPSHOT_SQL = f"""
WITH a AS (
  SELECT p.instrument_id, p.tag, p.name, p.type, p.status, p.company_id,
         max(i.inspected_at) AS inspected_at, max(i.reading) AS reading
  FROM (SELECT DISTINCT * FROM instruments) p
  LEFT JOIN inspections i
    ON i.instrument_id = p.instrument_id
   AND i.inspected_at = (SELECT max(s.inspected_at) FROM inspections s
                         WHERE s.instrument_id = p.instrument_id)
  WHERE rtrim(decode(p.status), ' ') = 'A' AND p.company_id IS NOT NULL
  GROUP BY p.instrument_id, p.tag, p.name, p.type, p.status, p.company_id)
SELECT company_id, instrument_id, {cp1252_sql('tag')} AS tag, {cp1252_sql('name')} AS name,
       {cp1252_sql('type')} AS type, {cp1252_sql('status')} AS status,
       inspected_at, reading,
       coalesce(nullif({cp1252_sql('type')}, ''), 'OUTROS') AS group_type
FROM a
"""

SNAPSHOT_GROUPS_SQL = f"""
WITH s AS ({SNAPSHOT_ITEMS_SQL})
SELECT group_type, count(*) AS item_count, list_sort(list(instrument_id)) AS instrument_ids,
       count(*) FILTER (WHERE type IS NULL OR type = '') AS null_type_count
FROM s GROUP BY group_type
"""

INSTRUMENT_SNAPSHOT_SQL = f"""
WITH s AS ({SNAPSHOT_ITEMS_SQL})
SELECT 'obra/saida/piezometro/' || group_type AS topic, group_type,
       count(*) AS item_count,
       to_json(list(json_object(
         'CD_PIEZOMETRO', instrument_id, 'ID_PIEZOMETRO', tag, 'NM_PIEZOMETRO', name,
         'TP_PIEZOMETRO', type, 'CD_EMPRESA', company_id, 'FG_SITUACAO', status,
         'DT_INSPECAO', strftime(timezone('UTC', inspected_at), '%Y-%m-%dT%H:%M:%S.%gZ'),
         'QT_LEITURA', reading) ORDER BY instrument_id))::VARCHAR AS payload
FROM s GROUP BY group_type
"""

ORPHAN_INSPECTIONS_SQL = """
SELECT instrument_id, count(*) AS rows, min(inspected_at) AS first_at,
       max(inspected_at) AS last_at
FROM inspections i
WHERE NOT EXISTS (SELECT 1 FROM instruments p WHERE p.instrument_id = i.instrument_id)
GROUP BY instrument_id
"""

# Daily history for 2025-03-01 .. 2025-04-30: per day, the latest inspection at
# or before 06:00 America/Sao_Paulo of that day, by correlated subquery.
DAILY_SNAPSHOT_HISTORY_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS snapshot_day,
         timezone('America/Sao_Paulo', CAST(d AS TIMESTAMP) + INTERVAL 6 HOUR) AS cutoff
  FROM range(DATE '2025-03-01', DATE '2025-05-01', INTERVAL 1 DAY) t(d)),
a AS (SELECT DISTINCT instrument_id, type FROM instruments WHERE {ACTIVE_FILTER_SQL})
SELECT days.snapshot_day, a.instrument_id,
       coalesce(nullif({cp1252_sql('a.type')}, ''), 'OUTROS') AS group_type,
       (SELECT max(i.inspected_at) FROM inspections i
         WHERE i.instrument_id = a.instrument_id AND i.inspected_at <= days.cutoff) AS inspected_at,
       (SELECT max(i.reading) FROM inspections i
         WHERE i.instrument_id = a.instrument_id
           AND i.inspected_at = (SELECT max(j.inspected_at) FROM inspections j
                                 WHERE j.instrument_id = a.instrument_id
                                   AND j.inspected_at <= days.cutoff)) AS reading
FROM a, days
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH h AS ({DAILY_SNAPSHOT_HISTORY_SQL}),
l AS (SELECT *, lag(inspected_at) OVER w AS prev_inspected_at, lag(reading) OVER w AS prev_reading,
             lag(snapshot_day) OVER w AS prev_day
      FROM h WINDOW w AS (PARTITION BY instrument_id ORDER BY snapshot_day))
SELECT snapshot_day, instrument_id, prev_inspected_at, prev_reading, inspected_at, reading
FROM l WHERE prev_day IS NOT NULL
  AND (inspected_at IS DISTINCT FROM prev_inspected_at OR reading IS DISTINCT FROM prev_reading)
"""

LOAD_INSTRUMENTS_SQL = """
SELECT DISTINCT instrument_id, tag, name, type, status, company_id
FROM instruments WHERE instrument_id IS NOT NULL
"""

LOAD_INSPECTIONS_SQL = """
SELECT instrument_id, inspected_at, reading, count(*) AS copies
FROM inspections GROUP BY ALL
"""

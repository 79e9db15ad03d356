"""Reference SQL (DuckDB dialect) for the audits."""

from piezoflow.operators.snapshot_sql import cp1252_sql

DELIVERY_OUTCOMES_SQL = """
SELECT stream_id, batch_seq, count(*) AS attempts,
       bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS delivered,
       min(attempted_at) FILTER (WHERE http_status BETWEEN 200 AND 299) AS first_success_at,
       arg_max({'s': http_status, 'e': error}, (attempted_at, attempt_id)).s AS last_status,
       arg_max({'s': http_status, 'e': error}, (attempted_at, attempt_id)).e AS last_error
FROM webhook_log GROUP BY stream_id, batch_seq
"""

WEBHOOK_FAILURE_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', attempted_at) AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE http_status IS NOT NULL AND NOT http_status BETWEEN 200 AND 299)
         AS http_errors,
       count(*) FILTER (WHERE http_status IS NULL) AS no_response
FROM webhook_log GROUP BY 1
"""

CATALOG_STORE_AUDIT_SQL = """
WITH c AS (SELECT regexp_replace(file_name, '\\.jpg$', '') AS photo_id, count(*) AS n
           FROM photo_catalog GROUP BY 1)
SELECT photo_id, 'missing_file' AS issue, n AS catalog_rows FROM c
WHERE photo_id NOT IN (SELECT photo_id FROM photo_store)
UNION ALL
SELECT photo_id, 'uncatalogued', 0 FROM photo_store
WHERE photo_id NOT IN (SELECT photo_id FROM c)
"""

CATALOG_REUPLOADS_SQL = """
SELECT file_name, count(*) AS rows, list_sort(list(DISTINCT instrument_code)) AS codes,
       count(DISTINCT instrument_code) FILTER (WHERE instrument_code <> 0) > 1 AS conflicting
FROM photo_catalog GROUP BY file_name HAVING count(*) >= 2
"""

STORED_PHOTO_IDS_SQL = """
SELECT photo_id, stored_at, octet_length(content) AS n_bytes FROM photo_store
"""

INSTRUMENT_PHOTO_COUNTS_SQL = f"""
SELECT c.instrument_code, count(*) AS photo_rows, count(DISTINCT c.file_name) AS distinct_files,
       c.instrument_code IN (SELECT instrument_id FROM instruments) AS in_register,
       (SELECT any_value({cp1252_sql('i.name')}) FROM instruments i
         WHERE i.instrument_id = c.instrument_code) AS name
FROM photo_catalog c GROUP BY c.instrument_code
"""

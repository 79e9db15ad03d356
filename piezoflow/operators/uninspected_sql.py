"""Reference SQL (DuckDB dialect) for the periods without an inspection: every
inspection inside a stay divides it, without leaving any out beforehand."""

UNINSPECTED_PERIODS_SQL = """
WITH states AS (
  SELECT instrument_id, changed_at,
         arg_max(coalesce(rtrim(decode(status), ' ') = 'A' AND company_id = 18, false), change_id) AS published
  FROM instrument_changes WHERE changed_at < TIMESTAMPTZ '2025-05-01 00:00:00+00' GROUP BY ALL),
turns AS (
  SELECT * FROM states
  QUALIFY published IS DISTINCT FROM lag(published) OVER (PARTITION BY instrument_id ORDER BY changed_at)),
stays AS (
  SELECT *, lead(changed_at, 1, TIMESTAMPTZ '2025-05-01 00:00:00+00')
              OVER (PARTITION BY instrument_id ORDER BY changed_at) AS stay_end
  FROM turns),
points AS (
  SELECT instrument_id, changed_at, stay_end, changed_at AS from_at FROM stays WHERE published
  UNION
  SELECT s.instrument_id, changed_at, stay_end, inspected_at
  FROM stays s JOIN inspections i ON i.instrument_id = s.instrument_id
   AND i.inspected_at > changed_at AND i.inspected_at < stay_end
  WHERE published),
pieces AS (
  SELECT instrument_id, from_at,
         lead(from_at, 1, stay_end) OVER (PARTITION BY instrument_id, changed_at ORDER BY from_at) AS to_at
  FROM points)
SELECT instrument_id, from_at, to_at, ((epoch_us(to_at) - epoch_us(from_at)) // 86400000000)::INTEGER AS days,
       to_at = TIMESTAMPTZ '2025-05-01 00:00:00+00' AS still_open
FROM pieces WHERE epoch_us(to_at) - epoch_us(from_at) > 90 * 86400000000
"""

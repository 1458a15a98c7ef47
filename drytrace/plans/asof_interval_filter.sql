-- Readings at or before the non-null end of their as-of run.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time
  FROM run_protocols
), rec AS (
  SELECT machine, source_file, line_no, Timestamp, row_number() OVER () AS rid FROM recorder_readings
), cand AS (
  SELECT r.rid, r.machine, r.source_file, r.line_no, r.Timestamp, u.end_time
  FROM rec r JOIN runs u ON u.machine = r.machine AND u.start_time <= r.Timestamp
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
)
SELECT machine, source_file, line_no, Timestamp FROM cand WHERE end_time IS NOT NULL AND Timestamp <= end_time

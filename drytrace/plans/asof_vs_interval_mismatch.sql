-- Readings inside some run that the as-of run test drops.
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time
  FROM run_protocols
), rec AS (
  SELECT machine, source_file, line_no, Timestamp, row_number() OVER () AS rid FROM recorder_readings
), cover AS (
  SELECT r.rid, count(*) AS covering_runs
  FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
  GROUP BY r.rid
), asof_run AS (
  SELECT r.rid, u.run_source_file, u.run_line_no, u.end_time
  FROM rec r JOIN runs u ON u.machine = r.machine AND u.start_time <= r.Timestamp
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
)
SELECT r.machine, r.source_file, r.line_no, r.Timestamp, c.covering_runs,
       a.run_source_file AS asof_source_file, a.run_line_no AS asof_line_no
FROM rec r JOIN cover c ON c.rid = r.rid LEFT JOIN asof_run a ON a.rid = r.rid
WHERE NOT coalesce(a.end_time IS NOT NULL AND r.Timestamp <= a.end_time, false)

-- In-run readings tagged with the latest-started containing run (ties: greater source_file, line_no).
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT machine, source_file, line_no, Timestamp, row_number() OVER () AS rid FROM recorder_readings
)
SELECT r.machine, r.source_file, r.line_no, r.Timestamp, u.run_source_file, u.run_line_no,
       u.start_time, u.end_time, u.n_UL, u.T_drying, u.t_duration
FROM rec r JOIN runs u ON u.machine = r.machine AND r.Timestamp BETWEEN u.start_time AND u.end_time
QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1

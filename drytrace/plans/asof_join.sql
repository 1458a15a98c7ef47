-- Every reading with the run of greatest start <= Timestamp (ties: greater source_file, line_no).
WITH runs AS (
  SELECT machine, source_file AS run_source_file, line_no AS run_line_no,
         strptime(NULLIF(trim(start_time), ''), '%d.%m.%Y %H:%M') AS start_time,
         strptime(NULLIF(trim(end_time), ''), '%d.%m.%Y %H:%M') AS end_time,
         n_UL, T_drying, t_duration
  FROM run_protocols
), rec AS (
  SELECT machine, source_file, line_no, Timestamp, row_number() OVER () AS rid FROM recorder_readings
), cand AS (
  SELECT r.rid, u.*
  FROM rec r JOIN runs u ON u.machine = r.machine AND u.start_time <= r.Timestamp
  QUALIFY row_number() OVER (PARTITION BY r.rid ORDER BY u.start_time DESC, u.run_source_file DESC, u.run_line_no DESC) = 1
)
SELECT r.machine, r.source_file, r.line_no, r.Timestamp, c.run_source_file, c.run_line_no,
       c.start_time, c.end_time, c.n_UL, c.T_drying, c.t_duration
FROM rec r LEFT JOIN cand c ON c.rid = r.rid
